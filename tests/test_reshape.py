"""Reshaping operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import reshape


def test_melt_and_crosstab(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 4.0, None)], "id int, a double, b double")
    got = sorted(tuple(r) for r in reshape.melt(df, ["id"], ["a", "b"]).collect())
    assert got == [(1, "a", 2.0), (1, "b", 3.0), (2, "a", 4.0), (2, "b", None)]
    labels = spark.createDataFrame([("x", 0), ("x", 1), ("y", 1), ("y", 1), (None, 2)], "city string, cluster int")
    tab = sorted((tuple(r) for r in reshape.crosstab(labels, "city", "cluster", [0, 1, 2]).collect()), key=str)
    assert tab == sorted([("x", 0, 1), ("x", 1, 1), ("x", 2, 0), ("y", 0, 0), ("y", 1, 2), ("y", 2, 0),
                          (None, 0, 0), (None, 1, 0), (None, 2, 1)], key=str)


def test_pooled_mean_is_not_mean_of_means(spark):
    cells = spark.createDataFrame([("s1", "01", 10, 1), ("s1", "02", 0, 9), ("s2", "01", 5, 5)],
                                  "station string, month string, total long, n long")
    got = {r.station: r.pooled_mean for r in reshape.pooled_mean(cells, "station").collect()}
    assert got == {"s1": 1.0, "s2": 1.0}
    low = reshape.lowest_total(cells, "station", "total").first()
    assert (low.station, low.total) == ("s2", 5)


def test_zip_by_position_truncates(spark):
    a = spark.createDataFrame([("u", t, t * 10) for t in range(5)], "k string, ta int, va int")
    b = spark.createDataFrame([("u", t, t * 100) for t in range(3)], "k string, tb int, vb int")
    got = reshape.zip_by_position(a, b, ["k"], "ta", "tb", F.floor(F.col("ta") / 2), F.floor(F.col("tb") / 2))
    assert sorted((r.va, r.vb) for r in got.collect()) == [(0, 0), (10, 100), (20, 200)]
