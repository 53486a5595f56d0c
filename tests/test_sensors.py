"""Sensor series: targets, regression, scaling and both smoothers against
independent single-machine computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.kalman import Model, kalman_smooth, sequential_smooth
from quarry.operators.lowess import lowess
from quarry.plans import sensors
from tests.compare import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (sensors.next_temperature_target, sensors.NEXT_TEMPERATURE_TARGET_SQL),
    (sensors.standard_scale_sensors, sensors.STANDARD_SCALE_SENSORS_SQL),
], ids=["next_temperature_target", "standard_scale_sensors"])
def test_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck, sql)


def test_coefficients_match_least_squares(spark, sf, duck):
    rows = duck.sql(sensors.NEXT_TEMPERATURE_TARGET_SQL).df().dropna()
    x = rows[sensors.FEATURES].to_numpy(float)
    want = np.linalg.lstsq(x, rows["next_temperature"].to_numpy(float), rcond=None)[0]
    got = {r.feature: r.coefficient for r in sensors.fit_next_temperature(spark, sf).collect()}
    assert np.allclose([got[f] for f in sensors.FEATURES], want, rtol=1e-6, atol=1e-9)
    r2 = sensors.forecast_r2(spark, sf).first()
    resid = rows["next_temperature"].to_numpy() - x @ want
    y = rows["next_temperature"].to_numpy()
    assert r2.n == len(rows)
    assert r2.r2 == pytest.approx(1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-6)


def test_chunked_kalman_equals_sequential(spark, sf):
    model = Model(sensors.CPU_TRANSITION, sensors.CPU_OBS_SD, sensors.CPU_TRANS_SD)
    rows = sensors.readings(spark, sf).dropna(subset=sensors.CPU_STATE)
    # Ten-minute chunks force many chunk boundaries per host.
    chunk = F.floor(F.unix_micros(F.col("timestamp").cast("timestamp")) / F.lit(600_000_000))
    got = kalman_smooth(rows, ["host"], "timestamp", sensors.CPU_STATE, model, chunk).toPandas()
    raw = rows.select("host", "timestamp", *sensors.CPU_STATE).toPandas()
    for host, part in raw.groupby("host"):
        part = part.sort_values("timestamp")
        want = sequential_smooth(part[sensors.CPU_STATE].to_numpy(float), model)
        g = got[got.host == host].sort_values("timestamp")[sensors.CPU_STATE].to_numpy(float)
        assert np.allclose(g, want, rtol=1e-7, atol=1e-6)


def _most_likely_states(zs, model):
    """Smoothed means from one linear system over all states at once."""
    n, d = zs.shape
    weights, target = np.zeros((n * d, n * d)), np.zeros(n * d)
    prior = [next((v for v in channel if not np.isnan(v)), 0.0) for channel in zs.T]
    r, q = np.linalg.inv(model.R), np.linalg.inv(model.Q)
    weights[:d, :d] += r
    target[:d] += r @ prior
    for t in range(n):
        now = slice(t * d, t * d + d)
        seen = np.diag(~np.isnan(zs[t])).astype(float)
        weights[now, now] += seen @ r
        target[now] += seen @ r @ np.nan_to_num(zs[t])
        if t:
            both, move = slice(t * d - d, t * d + d), np.hstack([-model.A, np.eye(d)])
            weights[both, both] += move.T @ q @ move
    return np.linalg.solve(weights, target).reshape(n, d)


@pytest.mark.parametrize("rows_per_chunk", [7, 1000])
def test_partial_readings_count(spark, rows_per_chunk):
    draw = np.random.default_rng(8)
    model = Model([[1, 0.1, 0], [0, 0.9, 0.2], [0, 0, 1]], [0.5, 1, 2], [0.3, 0.4, 0.5])
    series = {key: draw.normal(size=(40, 3)).cumsum(axis=0) for key in "abc"}
    for zs in series.values():
        zs[draw.random(zs.shape) < 0.4] = np.nan
    series["a"][0] = np.nan
    series["c"][:, 2] = np.nan
    rows = [(key, t, *(None if np.isnan(v) else float(v) for v in z)) for key, zs in series.items() for t, z in enumerate(zs)]
    df = spark.createDataFrame(rows, "key string, t int, x double, y double, z double")
    got = kalman_smooth(df, ["key"], "t", ["x", "y", "z"], model, F.floor(F.col("t") / rows_per_chunk)).toPandas()
    for key, zs in series.items():
        want = _most_likely_states(zs, model)
        if key == "c":
            want[:, 2] = np.nan
        part = got[got.key == key].sort_values("t")[["x", "y", "z"]].to_numpy(float)
        assert np.allclose(part, want, rtol=1e-7, atol=1e-7, equal_nan=True)
    assert df.limit(0).transform(lambda none: kalman_smooth(none, ["key"], "t", ["x", "y", "z"], model, F.lit(0))).count() == 0


def _brute_lowess(x, y, frac, iters):
    n = len(x)
    r = max(2, int(np.floor(frac * n)))
    rw = np.ones(n)
    fit = np.zeros(n)
    for it in range(iters + 1):
        for i in range(n):
            d = np.abs(x - x[i])
            idx = np.argsort(d, kind="stable")[:r]
            dmax = d[idx].max()
            w = (1 - (d[idx] / dmax) ** 3) ** 3 if dmax > 0 else np.ones(r)
            w = np.clip(w, 0, None) * rw[idx]
            mx, my = np.average(x[idx], weights=w), np.average(y[idx], weights=w)
            vx = (w * (x[idx] - mx) ** 2).sum()
            fit[i] = my + ((w * (x[idx] - mx) * (y[idx] - my)).sum() / vx) * (x[i] - mx)
        if it < iters:
            e = np.abs(y - fit)
            s = np.median(e)
            u = np.minimum(1, e / (6 * s))
            rw = (1 - u ** 2) ** 2
    return fit


def test_lowess_matches_brute_force_across_blocks(spark, monkeypatch):
    import quarry.operators.lowess as lw
    monkeypatch.setattr(lw, "MIN_BLOCK", 37)
    rng = np.random.default_rng(5)
    frames = []
    for host, n in (("a", 400), ("b", 151)):
        x = np.sort(rng.uniform(0, 1000, n)) + np.arange(n) * 1e-3
        y = np.sin(x / 80) * 10 + rng.normal(0, 1, n)
        y[n // 3] += 60  # an outlier the robust passes should discount
        frames.append(pd.DataFrame({"host": host, "x": x, "y": y}))
    pdf = pd.concat(frames)
    got = lowess(spark.createDataFrame(pdf), ["host"], "x", "y", 0.3, 3,
                 chunk=F.floor(F.col("x") / 100)).toPandas()
    for host, part in pdf.groupby("host"):
        want = _brute_lowess(part.x.to_numpy(), part.y.to_numpy(), 0.3, 3)
        g = got[got.host == host].sort_values("x")["smoothed"].to_numpy()
        assert np.allclose(g, want, rtol=1e-8, atol=1e-8)


def test_registered_smoothing_fits_lines_to_real_timestamps(spark, sf):
    got = sensors.lowess_smooth(spark, sf).toPandas()
    value = [c for c in got.columns if c not in ("host", "timestamp", "temperature")][0]
    host, part = min(got.groupby("host"), key=lambda item: len(item[1]) if len(item[1]) > 150 else 10**9)
    part = part.sort_values("timestamp")
    seconds = (part.timestamp - part.timestamp.iloc[0]).dt.total_seconds().to_numpy()
    want = _brute_lowess(seconds, part.temperature.to_numpy(), 0.02, 3)
    assert np.allclose(part[value], want, rtol=1e-6, atol=1e-6)


def test_saved_model_scores_like_the_coefficients(spark, sf):
    import tempfile
    path = tempfile.mkdtemp(prefix="model-", dir="/tmp") + "/m"
    coefs = {r.feature: r.coefficient for r in sensors.fit_next_temperature_job(spark, sf, path).collect()}
    rows = sensors.training_rows(sensors.readings(spark, sf)).limit(50)
    scored = sensors.score_with_saved(spark, rows, path).collect()
    for r in scored:
        want = sum(r[f] * coefs[f] for f in sensors.FEATURES)
        assert r.prediction == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_single_chunk_kalman_equals_sequential(spark, sf):
    model = Model(sensors.CPU_TRANSITION, sensors.CPU_OBS_SD, sensors.CPU_TRANS_SD)
    rows = sensors.readings(spark, sf).dropna(subset=sensors.CPU_STATE)
    got = kalman_smooth(rows, ["host"], "timestamp", sensors.CPU_STATE, model, F.lit(0)).toPandas()
    raw = rows.select("host", "timestamp", *sensors.CPU_STATE).toPandas()
    for host, part in raw.groupby("host"):
        want = sequential_smooth(part.sort_values("timestamp")[sensors.CPU_STATE].to_numpy(float), model)
        g = got[got.host == host].sort_values("timestamp")[sensors.CPU_STATE].to_numpy(float)
        assert np.allclose(g, want, rtol=1e-9, atol=1e-9)


@pytest.fixture(scope="module")
def forecast(duck):
    """Training rows and least-squares coefficients of the next temperature."""
    rows = duck.sql(sensors.NEXT_TEMPERATURE_TARGET_SQL).df().dropna()
    return rows, np.linalg.lstsq(rows[sensors.FEATURES].to_numpy(float), rows["next_temperature"].to_numpy(float), rcond=None)[0]


def test_residual_profile_is_their_histogram(spark, sf, forecast):
    rows, coefficients = forecast
    counts, edges = np.histogram(rows["next_temperature"] - rows[sensors.FEATURES].to_numpy(float) @ coefficients, 100)
    got = sensors.residual_profile(spark, sf).toPandas().sort_values("bin")
    assert got.bin.tolist() == list(range(100)) and got["count"].sum() == len(rows)
    assert np.allclose(got.lower, edges[:-1], atol=1e-6) and np.allclose(got.upper, edges[1:], atol=1e-6)
    assert np.abs(got["count"].cumsum().to_numpy() - counts.cumsum()).max() <= 2  # residuals on an edge may round either way


def test_learned_smoother_moves_by_the_forecast(spark, sf, forecast):
    state = sensors.LEARNED_STATE
    moves = np.eye(len(state))
    moves[0] = [dict(zip(sensors.FEATURES, forecast[1]))[name] for name in state]
    model = Model(moves, sensors.LEARNED_OBS_SD, sensors.LEARNED_TRANS_SD)
    raw = sensors.readings(spark, sf).dropna(subset=state).select("host", "timestamp", *state).toPandas()
    got = sensors.learned_kalman(spark, sf).toPandas()
    assert len(got) == len(raw)
    for host, part in raw.groupby("host"):
        want = sequential_smooth(part.sort_values("timestamp")[state].to_numpy(float), model)
        assert np.allclose(got[got.host == host].sort_values("timestamp")[state].to_numpy(float), want, rtol=1e-5, atol=1e-5)
