"""Hypothesis tests and correlation as aggregates.

Each test reduces its rows to sufficient statistics with partial-then-final
aggregates (counts, sums, moments, medians, rank sums); the closed-form
statistic is evaluated on the aggregated row, and only that row reaches the
Arrow UDF that looks up the tail probability.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import (chi2_p_value, f_p_value, normal_p_value, range_p_value,
                                            range_quantile, t_p_value)


def _ok(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


# ---------------------------------------------------------------- correlation

def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r and r² of two columns; NULL with fewer than two rows or a constant column."""
    s = df.agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("c"),
               F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"))
    good = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = _ok(good, F.col("c") / (F.col("sx") * F.col("sy")))
    return s.select(r.alias("r"), (r * r).alias("r2"))


# ---------------------------------------------------------------- t tests

def _pooled_t(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column) -> tuple[Column, Column]:
    dof = n1 + n2 - 2
    sp2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / dof
    good = (n1 >= 2) & (n2 >= 2) & ((v1 > 0) | (v2 > 0))
    t = _ok(good, (m1 - m2) / F.sqrt(sp2 * (1.0 / n1 + 1.0 / n2)))
    return t, _ok(good, t_p_value(t, dof))


def two_sample_t(df: DataFrame, flag: Column, value: str) -> DataFrame:
    """Pooled-variance Student t of rows where ``flag`` is true (group 1) against false.

    One aggregate pass; columns n1, n2, mean1, mean2, t, p_value.
    """
    v = F.col(value).cast("double")
    s = df.agg(
        F.count(F.when(flag, v)).cast("double").alias("n1"), F.avg(F.when(flag, v)).alias("mean1"),
        F.var_samp(F.when(flag, v)).alias("v1"),
        F.count(F.when(~flag, v)).cast("double").alias("n2"), F.avg(F.when(~flag, v)).alias("mean2"),
        F.var_samp(F.when(~flag, v)).alias("v2"))
    t, p = _pooled_t(F.col("n1"), F.col("mean1"), F.col("v1"), F.col("n2"), F.col("mean2"), F.col("v2"))
    return s.select(F.col("n1").cast("bigint").alias("n1"), F.col("n2").cast("bigint").alias("n2"),
                    "mean1", "mean2", t.alias("t"), p.alias("p_value"))


def group_moments(df: DataFrame, group: str | list[str], value: str) -> DataFrame:
    """Per group: n, mean, sample variance and sum of squared deviations."""
    v = F.col(value).cast("double")
    keys = [group] if isinstance(group, str) else group
    return (df.filter(v.isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg(v).alias("mean"),
                 F.var_samp(v).alias("var"), (F.var_pop(v) * F.count(F.lit(1))).alias("ss")))


def _all_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of two tables of groups with group1 < group2; the first is dealt to all cores, since pairs grow with its square."""
    spread = a.repartition(a.sparkSession.sparkContext.defaultParallelism)
    return spread.join(F.broadcast(b), F.col("group1") < F.col("group2"))


def pairwise_t(df: DataFrame, group: str, value: str, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Uncorrected pooled t-tests for every pair of groups g1 < g2 (or the given pairs).

    The per-group moments are computed once; pairs come from joining that
    k-row table with itself, so the work is independent of the row count.
    """
    m = group_moments(df, group, value)
    a = m.select(*[F.col(c).alias(f"{c}1") for c in ["n", "mean", "var"]], F.col(group).alias("group1"))
    b = m.select(*[F.col(c).alias(f"{c}2") for c in ["n", "mean", "var"]], F.col(group).alias("group2"))
    joined = _all_pairs(a, b)
    if pairs is not None:
        wanted = F.lit(False)
        for g1, g2 in pairs:
            wanted = wanted | ((F.col("group1") == min(g1, g2)) & (F.col("group2") == max(g1, g2)))
        joined = joined.filter(wanted)
    v1 = F.coalesce(F.col("var1"), F.lit(0.0))
    v2 = F.coalesce(F.col("var2"), F.lit(0.0))
    t, p = _pooled_t(F.col("n1"), F.col("mean1"), v1, F.col("n2"), F.col("mean2"), v2)
    return joined.select("group1", "group2", t.alias("t"), p.alias("p_value"))


# ---------------------------------------------------------------- analysis of variance

def _anova_from_moments(m: DataFrame, by: list[str]) -> DataFrame:
    """F test from per-(by, group) moments; SSB from deviations of group means."""
    agg = [F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
           (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"), F.sum("ss").alias("ssw")]
    tot = m.groupBy(*by).agg(*agg) if by else m.agg(*agg)
    if by:
        joined = m.join(tot.select(*by, "grand"), by)
        ssb = joined.groupBy(*by).agg(
            F.sum(F.col("n") * (F.col("mean") - F.col("grand")) * (F.col("mean") - F.col("grand"))).alias("ssb"))
        s = tot.join(ssb, by)
    else:
        grand = tot.select("grand").scalar()
        ssb = m.agg(F.sum(F.col("n") * (F.col("mean") - grand) * (F.col("mean") - grand)).alias("ssb"))
        s = tot.select("k", "N", "ssw", ssb.select("ssb").scalar().alias("ssb"))
    k, n = F.col("k").cast("double"), F.col("N")
    good = (F.col("k") >= 2) & (n > k) & (F.col("ssw") > 0)
    f = _ok(good, (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    return s.select(*by, F.col("k").cast("bigint").alias("k"), F.coalesce(n, F.lit(0.0)).cast("bigint").alias("n"),
                    f.alias("f"), _ok(good, f_p_value(f, k - 1, n - k)).alias("p_value"))


def anova(df: DataFrame, group: str, value: str, by: list[str] | None = None) -> DataFrame:
    """One-way ANOVA: k, n, F and its upper-tail p (NULL when undefined), per ``by`` key."""
    by = by or []
    return _anova_from_moments(group_moments(df, [*by, group], value), by)


def brown_forsythe(df: DataFrame, group: str, value: str, by: list[str] | None = None) -> DataFrame:
    """Levene's test centred on exact group medians: statistic F and p, per ``by`` key."""
    by = by or []
    v = F.col(value).cast("double")
    rows = df.filter(v.isNotNull()).select(*by, group, v.alias("v"))
    med = exact_median(rows, [*by, group], "v", "med")
    dev = rows.join(med, [*by, group]).select(*by, group, F.abs(F.col("v") - F.col("med")).alias("d"))
    out = anova(dev, group, "d", by)
    return out.select(*by, F.col("f").alias("statistic"), "p_value")


def tukey_hsd(df: DataFrame, group: str, value: str, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer comparisons of every pair g1 < g2 of group means."""
    m = group_moments(df, group, value)
    tot = m.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"), F.sum("ss").alias("ssw"))
    k_col, n_col, ssw = tot.select("k").scalar(), tot.select("N").scalar(), tot.select("ssw").scalar()
    # One critical value serves all pairs.
    dof = F.col("N") - F.col("k")
    critical = tot.select(_ok(dof > 0, range_quantile(F.lit(1.0 - alpha), F.col("k"), dof)).alias("q")).scalar()
    a = m.select(F.col(group).alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("m1"))
    b = m.select(F.col(group).alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("m2"))
    pairs = _all_pairs(a, b)
    pairs = pairs.withColumn("k", k_col).withColumn("dfw", n_col - k_col).withColumn("mse", F.try_divide(ssw, n_col - k_col))
    diff = F.col("m2") - F.col("m1")
    se = F.sqrt(F.col("mse") / 2.0 * (1.0 / F.col("n1") + 1.0 / F.col("n2")))
    good = (F.col("dfw") > 0) & (F.col("mse") > 0)
    pairs = pairs.withColumn("meandiff", diff).withColumn("se", _ok(good, se))
    pairs = pairs.withColumn("q", F.abs(F.col("meandiff")) / F.col("se"))
    pairs = pairs.withColumn("p_adj", _ok(good, range_p_value(F.col("q"), F.col("k"), F.col("dfw"))))
    pairs = pairs.withColumn("qcrit", _ok(good, critical))
    return pairs.select("group1", "group2", "meandiff", "p_adj",
                        (F.col("meandiff") - F.col("qcrit") * F.col("se")).alias("lower"),
                        (F.col("meandiff") + F.col("qcrit") * F.col("se")).alias("upper"),
                        (F.col("p_adj") < alpha).alias("reject"))


# ---------------------------------------------------------------- normality

def dagostino_k2(df: DataFrame, group: str | None, value: str) -> DataFrame:
    """D'Agostino-Pearson omnibus normality test per group.

    Uses population skewness g1 and kurtosis b2 (Spark's ``kurtosis`` is
    b2 - 3). Columns: [group], n, statistic, p_value; NULL below 8 values.
    """
    v = F.col(value).cast("double")
    aggs = [F.count(v).cast("double").alias("n"), F.skewness(v).alias("g1"), (F.kurtosis(v) + 3.0).alias("b2")]
    s = df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)
    n, g1, b2 = F.col("n"), F.col("g1"), F.col("b2")
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1.0
    delta = 1.0 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1.0))
    yy = F.when(y == 0, F.lit(1.0)).otherwise(y / alpha)
    zs = F.when(y == 0, F.lit(0.0)).otherwise(delta * F.log(yy + F.sqrt(yy * yy + 1.0)))
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sqrtbeta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + F.sqrt(1.0 + 4.0 / (sqrtbeta1 * sqrtbeta1)))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * F.sqrt(2.0 / (a - 4.0))
    ratio = (1.0 - 2.0 / a) / denom
    term2 = F.signum(ratio) * F.pow(F.abs(ratio), 1.0 / 3.0)
    zk = (term1 - term2) / F.sqrt(2.0 / (9.0 * a))
    k2 = zs * zs + zk * zk
    good = (n >= 8) & g1.isNotNull() & b2.isNotNull()
    cols = ([group] if group else []) + [n.cast("bigint").alias("n"), _ok(good, k2).alias("statistic"),
                                         _ok(good, F.exp(-k2 / 2.0)).alias("p_value")]
    return s.select(*cols)


# ---------------------------------------------------------------- rank sum

def value_prefix_counts(counts: DataFrame, value: str, weight: str, buckets: int = 64,
                        by: list[str] | None = None) -> DataFrame:
    """For a table of distinct values with weights, add ``before`` = total weight of smaller values
    (within each ``by`` key).

    Distributed prefix sum: values are cut into ``buckets`` ranges at
    approximate quantiles; a window inside each (key, range) gives local
    prefixes and the small table of range totals (at most ``buckets`` rows per
    key) gives their offsets. No window runs over a whole key in one task.
    """
    by = by or []
    probs = [i / buckets for i in range(1, buckets)]
    # The range bounds are a fixed-size list (buckets - 1 values).
    found = counts.agg(F.percentile_approx(value, probs, 10000).alias("b")).first()
    bounds = sorted(set(found["b"] or [0.0]))
    # Binary search over the sorted bounds, inside the JVM.
    splits = [float("-inf"), *[float(b) for b in bounds], float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=value, outputCol="__bucket", handleInvalid="keep")
    t = bucketizer.transform(counts.withColumn(value, F.col(value).cast("double")))
    t = t.withColumn("__bucket", F.col("__bucket").cast("int"))
    w = Window.partitionBy(*by, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("__local", F.coalesce(F.sum(weight).over(w), F.lit(0)))
    totals = t.groupBy(*by, "__bucket").agg(F.sum(weight).alias("__tot"))
    ow = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__tot").over(ow), F.lit(0))).select(*by, "__bucket", "__off")
    return (t.join(offsets, [*by, "__bucket"])
            .withColumn("before", F.col("__off") + F.col("__local"))
            .drop("__bucket", "__local", "__off"))


# Groups up to this many rows take Spark's exact median aggregate, whose
# buffer is bounded by the group's size; larger groups are ranked across tasks.
MEDIAN_BUFFER_ROWS = 1_000_000


def exact_median(df: DataFrame, by: list[str], value: str, name: str = "median",
                 largest_group: int | None = None) -> DataFrame:
    """Exact median of ``value`` per ``by`` key (mean of the two middle values for even counts).

    When the largest group (``largest_group``, or counted here) has at most
    ``MEDIAN_BUFFER_ROWS`` rows, Spark's exact ``median`` aggregate is used.
    Otherwise distinct values are counted, ranked with
    :func:`value_prefix_counts`, and the value(s) covering the middle rank(s)
    picked by a filter, so no group's values are held in one buffer.
    """
    v = F.col(value).cast("double")
    if largest_group is None:
        sizes = df.groupBy(*by).agg(F.count(v).alias("__n")) if by else df.agg(F.count(v).alias("__n"))
        largest_group = sizes.agg(F.max("__n")).first()[0] or 0
    if largest_group <= MEDIAN_BUFFER_ROWS:
        agg = [F.median(v).alias(name)]
        return df.groupBy(*by).agg(*agg) if by else df.agg(*agg)
    counts = df.filter(v.isNotNull()).groupBy(*by, v.alias("__v")).agg(F.count(F.lit(1)).alias("__t"))
    ranked = value_prefix_counts(counts, "__v", "__t", buckets=1024, by=by)
    sizes = counts.groupBy(*by).agg(F.sum("__t").alias("__n"))
    ranked = ranked.join(sizes, by) if by else ranked.withColumn("__n", sizes.select("__n").scalar())
    lo_k = F.floor((F.col("__n") - 1) / 2)
    hi_k = F.floor(F.col("__n") / 2)

    def covers(k):
        return (F.col("before") <= k) & (k < F.col("before") + F.col("__t"))

    picked = ranked.select(*by, F.when(covers(lo_k), F.col("__v")).alias("__lo"),
                           F.when(covers(hi_k), F.col("__v")).alias("__hi"))
    agg = [((F.max("__lo") + F.max("__hi")) / 2).alias(name)]
    return picked.groupBy(*by).agg(*agg) if by else picked.agg(*agg)


def mann_whitney(df: DataFrame, flag: Column, value: str, by: list[str] | None = None) -> DataFrame:
    """Two-sided rank-sum test of rows with ``flag`` true (group 1) against false.

    Mid-ranks over all values, tie-corrected normal approximation with
    continuity correction. Columns: [by...], n1, n2, u, p_value; u and p_value
    are NULL where a group is empty or all values are equal.
    """
    by = by or []
    v = F.col(value).cast("double")
    base = df.filter(v.isNotNull()).select(*by, v.alias("v"), flag.alias("f"))
    counts = base.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("t"),
                                        F.count(F.when(F.col("f"), 1)).alias("t1"))
    ranked = value_prefix_counts(counts, "v", "t", by=by)
    mid = F.col("before") + (F.col("t") + 1) / 2.0
    agg = [F.sum(F.col("t1") * mid).alias("r1"), F.sum("t1").cast("double").alias("n1"),
           F.sum("t").cast("double").alias("N"), F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties")]
    s = ranked.groupBy(*by).agg(*agg) if by else ranked.agg(*agg)
    n1, big_n = F.col("n1"), F.col("N")
    n2 = big_n - n1
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    sigma2 = n1 * n2 / 12.0 * (big_n + 1 - F.try_divide("ties", big_n * (big_n - 1)))
    good = (n1 > 0) & (n2 > 0) & (sigma2 > 0)
    z = _ok(good, (F.abs(u - n1 * n2 / 2.0) - 0.5) / F.sqrt(sigma2))  # the tail function sees every row
    return s.select(*by, n1.cast("bigint").alias("n1"), n2.cast("bigint").alias("n2"),
                    _ok(good, u).alias("u"), _ok(good, normal_p_value(z)).alias("p_value"))


# ---------------------------------------------------------------- contingency

def chi_square_2x2(cells: DataFrame, by: list[str], a: str, b: str, c: str, d: str) -> DataFrame:
    """Yates-corrected chi-square test of a 2x2 table held as four count columns.

    Table layout: row 1 = (a, b), row 2 = (c, d). Adds chi2, dof, p_value and
    the expected counts e_a, e_b, e_c, e_d. NULL statistic when an expected
    count is 0.
    """
    A, B, C, D = (F.col(x).cast("double") for x in (a, b, c, d))
    n = A + B + C + D
    ea, eb = (A + B) * (A + C) / n, (A + B) * (B + D) / n
    ec, ed = (C + D) * (A + C) / n, (C + D) * (B + D) / n
    df = cells.select(*by, A.alias("_a"), B.alias("_b"), C.alias("_c"), D.alias("_d"),
                      F.when(n > 0, ea).alias("e_a"), F.when(n > 0, eb).alias("e_b"),
                      F.when(n > 0, ec).alias("e_c"), F.when(n > 0, ed).alias("e_d"))
    good = (F.col("e_a") > 0) & (F.col("e_b") > 0) & (F.col("e_c") > 0) & (F.col("e_d") > 0)

    def term(o, e):
        adj = F.greatest(F.lit(0.0), F.abs(F.col(o) - F.col(e)) - 0.5)
        return adj * adj / F.col(e)

    chi2 = _ok(good, term("_a", "e_a") + term("_b", "e_b") + term("_c", "e_c") + term("_d", "e_d"))
    return df.select(*by, chi2.alias("chi2"), F.lit(1).alias("dof"),
                     _ok(good, chi2_p_value(chi2, F.lit(1))).alias("p_value"),
                     "e_a", "e_b", "e_c", "e_d")
