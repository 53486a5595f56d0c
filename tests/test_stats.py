"""Hypothesis tests: tail probabilities against closed forms, and statistics
against direct computation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import distributions as D
from quarry.operators import stats


def test_t_tail_closed_forms():
    for t in (0.3, 1.0, 2.5, 7.0):
        assert D.t_two_sided(t, 1) == pytest.approx(1 - 2 / math.pi * math.atan(t), rel=1e-10)
        assert D.t_two_sided(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-10)


def test_chi2_and_f_closed_forms():
    for x in (0.5, 2.0, 9.0):
        assert D.chi2_upper(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-10)
        assert D.chi2_upper(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-12)
    for t, df in ((1.3, 7), (2.2, 30)):
        assert D.f_upper(t * t, 1, df) == pytest.approx(D.t_two_sided(t, df), rel=1e-9)


def test_studentized_range_two_groups_is_scaled_t():
    for t, df in ((1.0, 10), (2.5, 40), (0.4, 200)):
        assert D.studentized_range_sf(math.sqrt(2) * t, 2, df) == pytest.approx(D.t_two_sided(t, df), rel=1e-5)
    assert D.studentized_range_ppf(0.95, 3, 1e6) == pytest.approx(3.314, abs=2e-3)


def test_normality_needs_eight_and_matches_formula(spark):
    rng = np.random.default_rng(1)
    vals = rng.exponential(size=60)
    df = spark.createDataFrame([(float(v), "g") for v in vals] + [(1.0, "small")] * 5, "v double, k string")
    got = {r.k: r for r in stats.dagostino_k2(df, "k", "v").collect()}
    assert got["small"].p_value is None and got["small"].n == 5
    n = len(vals)
    m = vals.mean()
    g1 = ((vals - m) ** 3).mean() / ((vals - m) ** 2).mean() ** 1.5
    b2 = ((vals - m) ** 4).mean() / ((vals - m) ** 2).mean() ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (beta2 - 1)) - 1
    zs = math.asinh(y * math.sqrt((w2 - 1) / 2)) / math.sqrt(math.log(w2) / 2)
    x = (b2 - 3 * (n - 1) / (n + 1)) / math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))
    c = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + (8 / c) * (2 / c + math.sqrt(1 + 4 / (c * c)))
    zk = (1 - 2 / (9 * a) - np.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))) / math.sqrt(2 / (9 * a))
    assert got["g"].statistic == pytest.approx(zs * zs + zk * zk, rel=1e-9)


def test_mann_whitney_with_ties_matches_direct(spark):
    a = [1, 2, 2, 3, 5, 5, 5, 8]
    b = [2, 3, 3, 4, 6, 9, 9, 10, 11]
    df = spark.createDataFrame([(float(v), True) for v in a] + [(float(v), False) for v in b], "v double, f boolean")
    got = stats.mann_whitney(df, F.col("f"), "v").first()
    allv = np.array(a + b, float)
    order = allv.argsort(kind="stable")
    ranks = np.empty(len(allv))
    sv = allv[order]
    i = 0
    while i < len(sv):
        j = i
        while j + 1 < len(sv) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    n1, n2, n = len(a), len(b), len(allv)
    u = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    _, t = np.unique(allv, return_counts=True)
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    assert got.u == pytest.approx(u) and got.p_value == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-9)


def test_anova_and_levene_edge_cases(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0)], "g string, v double")
    assert stats.anova(df, "g", "v").first().f is None
    two = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0), ("b", 6.0), ("b", 7.0)], "g string, v double")
    r = stats.anova(two, "g", "v").first()
    t = stats.two_sample_t(two, F.col("g") == "a", "v").first()
    assert r.f == pytest.approx(t.t ** 2) and r.p_value == pytest.approx(t.p_value)


def test_chi_square_yates(spark):
    cells = spark.createDataFrame([(10, 20, 30, 40)], "a long, b long, c long, d long")
    r = stats.chi_square_2x2(cells, [], "a", "b", "c", "d").first()
    o = np.array([10, 20, 30, 40.0])
    e = np.array([30 * 40, 30 * 60, 70 * 40, 70 * 60]) / 100.0
    want = (np.maximum(0, np.abs(o - e) - 0.5) ** 2 / e).sum()
    assert r.chi2 == pytest.approx(want) and r.p_value == pytest.approx(math.erfc(math.sqrt(want / 2)))


def test_keyed_rank_sum_equals_separate_calls(spark):
    rng = np.random.default_rng(9)
    rows = [(k, float(v), bool(f)) for k in ("p", "q") for v, f in
            zip(rng.integers(0, 30, 400), rng.integers(0, 2, 400))]
    df = spark.createDataFrame(rows, "k string, v double, f boolean")
    keyed = {r.k: (r.u, r.p_value) for r in stats.mann_whitney(df, F.col("f"), "v", by=["k"]).collect()}
    for k in ("p", "q"):
        one = stats.mann_whitney(df.filter(F.col("k") == k), F.col("f"), "v").first()
        assert keyed[k][0] == pytest.approx(one.u) and keyed[k][1] == pytest.approx(one.p_value)


@pytest.mark.parametrize("limit", [0, 10])
def test_exact_median_odd_even_ties_and_keys(spark, monkeypatch, limit):
    # Limit 0 forces the distributed ranking path, 10 the buffered aggregate.
    monkeypatch.setattr(stats, "MEDIAN_BUFFER_ROWS", limit)
    rows = [("a", v) for v in (5.0, 1.0, 3.0)] + [("b", v) for v in (4.0, 1.0, 2.0, 2.0)] + [("c", 7.0), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in stats.exact_median(df, ["k"], "v").collect()}
    assert got == {"a": 3.0, "b": 2.0, "c": 7.0}
    assert stats.exact_median(df, [], "v").first().median == pytest.approx(np.median([5, 1, 3, 4, 1, 2, 2, 7]))


def test_weekend_normality_matches_sql(spark, sf, duck):
    from quarry.plans import weekend
    from tests.compare import assert_same_rows
    assert_same_rows(weekend.weekend_normality(spark, sf), duck, weekend.WEEKEND_NORMALITY_SQL)


def test_weekend_study_reports_every_test(spark, sf):
    from quarry.plans import weekend
    names = {r.test for r in weekend.weekend_study(spark, sf).collect()}
    want = {"t_raw", "t_weekly", "mann_whitney"}
    for suffix in ("", "_sqrt", "_log", "_square"):
        want |= {f"normal_weekday{suffix}", f"normal_weekend{suffix}"}
    want |= {f"levene_{k}" for k in ("raw", "sqrt", "log", "square")}
    assert names == want


def test_tails_keep_their_digits_at_any_size():
    for dof in (1.0, 3.0, 40.0, 5001.0, 1e6, 1e11):
        for x in (0.01, 0.7, 2.0, 9.0, 30.0):
            assert D.f_upper(x, 2, dof) == pytest.approx(math.exp(-dof / 2 * math.log1p(2 * x / dof)), rel=1e-9)
            assert D.f_upper(x, dof, 2) == pytest.approx(-math.expm1(dof / 2 * -math.log1p(2 / (dof * x))), rel=1e-9)
    assert D.t_two_sided(2.0, 1e11) == pytest.approx(math.erfc(math.sqrt(2)), rel=1e-9)
    for x in (0.1, 4.0, 60.0):
        assert D.chi2_upper(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-9)


def test_range_tail_is_continuous_in_degrees_of_freedom():
    assert D.studentized_range_sf(3.5, 5, 5001) == pytest.approx(D.studentized_range_sf(3.5, 5, 5000), rel=1e-5)
    assert D.studentized_range_sf(3.5, 5, 5001) == pytest.approx(0.09651, abs=1e-5)
    assert D.studentized_range_sf(3.5, 2, 1e11) == pytest.approx(math.erfc(3.5 / 2), rel=1e-6)


def test_tukey_agrees_with_t_for_two_groups_and_needs_spare_readings(spark):
    rows = [("a", v) for v in (1.0, 2.0, 4.0)] + [("b", v) for v in (2.0, 5.0, 6.0, 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    tukey, t = stats.tukey_hsd(df, "g", "v").first(), stats.pairwise_t(df, "g", "v").first()
    assert tukey.p_adj == pytest.approx(t.p_value, rel=1e-6) and tukey.lower < tukey.meandiff < tukey.upper
    single = stats.tukey_hsd(df.dropDuplicates(["g"]), "g", "v").first()
    assert single.p_adj is None and single.lower is None and single.reject is None


def test_levene_centres_on_medians(spark):
    rows = {"a": [1.0, 2.0, 9.0], "b": [4.0, 4.5, 5.0, 7.0]}
    df = spark.createDataFrame([(g, v) for g, vs in rows.items() for v in vs], "g string, v double")
    from statistics import median
    off = [(g, abs(v - median(vs))) for g, vs in rows.items() for v in vs]
    want = stats.anova(spark.createDataFrame(off, "g string, v double"), "g", "v").first()
    got = stats.brown_forsythe(df, "g", "v").first()
    assert (got.statistic, got.p_value) == pytest.approx((want.f, want.p_value))


def test_rank_sum_without_a_second_group_or_spread_is_null(spark):
    rows = [("empty", True, 1.0), ("empty", True, 2.0), ("equal", True, 3.0), ("equal", False, 3.0), ("single", True, 1.0),
            ("fine", True, 1.0), ("fine", False, 2.0), ("fine", False, 3.0)]
    df = spark.createDataFrame(rows, "g string, f boolean, v double")
    from pyspark.sql import functions as F
    got = {r.g: r for r in stats.mann_whitney(df, F.col("f"), "v", ["g"]).collect()}
    assert all(got[g].u is None and got[g].p_value is None for g in ("empty", "equal", "single"))
    assert got["fine"].u == 0 and 0 < got["fine"].p_value < 1
    assert stats.mann_whitney(df.filter("f"), F.col("f"), "v").first().p_value is None


def test_many_range_tails_take_few_integrals(monkeypatch):
    calls, single = [], D.studentized_range_sf
    monkeypatch.setattr(D, "studentized_range_sf", lambda *args: calls.append(args) or single(*args))
    q = np.concatenate([np.linspace(0.01, 9.0, 3000), [50.0, 300.0, np.nan]])
    got = D.studentized_range_tails(q, 6, 15044.0)
    assert len(calls) < 600 and np.isnan(got[-1]) and got[-2] == 0.0
    for i in range(0, 3002, 150):
        assert abs(got[i] - single(q[i], 6, 15044.0)) < 1e-12
