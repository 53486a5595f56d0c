"""Station-year climate: projection and clusters against a plain computation on the same table."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.plans import climate

FEATURES_SQL = """
SELECT o.station, o.date // 10000 AS year, o.observation, o.date // 100 % 100 AS month, avg(o.value) AS mean
FROM (SELECT * REPLACE (CAST(date AS INTEGER) AS date) FROM weather_obs) o
JOIN (SELECT DISTINCT station FROM weather_stations) s USING (station)
WHERE o.qflag IS NULL AND o.observation IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def features(duck):
    """Sixty monthly means for each station and year, gaps filled with the feature's mean."""
    table = duck.sql(FEATURES_SQL).df().pivot(index=["station", "year"], columns=["observation", "month"], values="mean")
    return table.astype(float).fillna(table.mean()).sort_index()


def test_projection_follows_the_leading_axes(spark, sf, features):
    x = features.to_numpy()
    spread = np.ptp(x, axis=0)
    x = (x - x.min(axis=0)) / np.where(spread > 0, spread, 1)
    x = x - x.mean(axis=0)
    axes = np.linalg.eigh(x.T @ x)[1][:, :-3:-1]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])
    got = climate.pca_project(spark, sf).toPandas().set_index(["station", "year"]).sort_index()
    assert got.index.tolist() == features.index.tolist()
    assert np.allclose(got[["pc1", "pc2"]], x @ axes, atol=1e-6)


def test_clusters_hold_the_station_years_nearest_to_their_mean(spark, sf, features):
    got = climate.kmeans_clusters(spark, sf).toPandas().set_index(["station", "year"]).sort_index()
    assert got.index.tolist() == features.index.tolist() and got.cluster.between(0, 8).all()
    x, cluster = features.to_numpy(), got.cluster.to_numpy()
    names = np.unique(cluster)
    centres = np.stack([x[cluster == name].mean(axis=0) for name in names])
    nearest = names[((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)]
    assert (nearest == cluster).mean() > 0.99


def test_profile_counts_every_station_year_once(spark, sf):
    profile = climate.cluster_profile(spark, sf).toPandas()
    years = climate.station_years(spark, sf).groupBy("city").count().toPandas()
    assert (profile.groupby("city", dropna=False).size() == 9).all()
    counts = profile.groupby("city", dropna=False)["count"].sum()
    assert sorted(counts) == sorted(years["count"]) and len(profile) == 9 * len(years)
