"""Do weekdays and weekends differ in daily comment counts for one community?

The daily counts of one community over 2012-2013 are tested weekday against
weekend: pooled t, D'Agostino-Pearson normality, Brown-Forsythe equal
variance, the same after square-root, log and square transforms, a t-test on
ISO-week means, and a rank-sum test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.reshape import with_every
from quarry.operators.stats import brown_forsythe, dagostino_k2, mann_whitney, two_sample_t
from quarry.plans.forum import comments, community_daily_counts, weekly_means_of
from quarry.session import reliable_checkpoint

TRANSFORMS = {
    "raw": lambda c: c,
    "sqrt": F.sqrt,
    "log": F.log,
    "square": lambda c: c * c,
}


def _daily(spark: SparkSession, folder: str, community: str) -> DataFrame:
    return community_daily_counts(comments(spark, folder), community)


def t_test_of(daily: DataFrame) -> DataFrame:
    t = two_sample_t(daily, ~F.col("weekend"), "count")
    return t.select(F.col("n1").alias("n_weekday"), F.col("n2").alias("n_weekend"),
                    F.col("mean1").alias("mean_weekday"), F.col("mean2").alias("mean_weekend"), "t", "p_value")


def weekend_t_test(spark: SparkSession, folder: str, community: str = "canada") -> DataFrame:
    """Pooled two-sample t-test of weekday against weekend daily counts."""
    return t_test_of(_daily(spark, folder, community))


def normality_of(daily: DataFrame) -> DataFrame:
    labelled = daily.withColumn("group", F.when(F.col("weekend"), "weekend").otherwise("weekday"))
    tested = with_every(dagostino_k2(labelled, "group", "count"), "group", ["weekday", "weekend"])
    return tested.withColumn("n", F.coalesce("n", F.lit(0)))


def weekend_normality(spark: SparkSession, folder: str, community: str = "canada") -> DataFrame:
    """Normality test of daily counts for weekdays and for weekends."""
    return normality_of(_daily(spark, folder, community))


WEEKEND_NORMALITY_SQL = """
WITH d AS (
  SELECT date '1970-01-01' + CAST(floor(CAST(created_utc AS BIGINT) / 86400) AS INTEGER) AS day,
         CAST(count(*) AS DOUBLE) AS c
  FROM forum_comments WHERE subreddit = 'canada' GROUP BY 1),
g AS (SELECT CASE WHEN isodow(day) >= 6 THEN 'weekend' ELSE 'weekday' END AS grp, c FROM d
      WHERE year(day) BETWEEN 2012 AND 2013),
m AS (SELECT grp, count(*)::DOUBLE AS n, avg(c) AS mu FROM g GROUP BY grp),
k AS (SELECT g.grp, m.n, avg(power(c - mu, 2)) AS m2, avg(power(c - mu, 3)) AS m3, avg(power(c - mu, 4)) AS m4
      FROM g JOIN m USING (grp) GROUP BY g.grp, m.n),
s AS (SELECT grp, n, m3 / power(m2, 1.5) AS g1, m4 / (m2 * m2) AS b2 FROM k),
z AS (SELECT grp, n,
        g1 * sqrt((n + 1) * (n + 3) / (6.0 * (n - 2))) AS y,
        sqrt(2.0 * (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) - 1)) - 1 AS w2,
        (b2 - 3.0 * (n - 1) / (n + 1)) / sqrt(24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))) AS x,
        6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS sb
      FROM s),
t AS (SELECT grp, n,
        CASE WHEN y = 0 THEN 0.0 ELSE asinh(y / sqrt(2.0 / (w2 - 1))) / sqrt(0.5 * ln(w2)) END AS zs,
        6.0 + 8.0 / sb * (2.0 / sb + sqrt(1.0 + 4.0 / (sb * sb))) AS a, x FROM z),
u AS (SELECT grp, n, zs,
        ((1.0 - 2.0 / (9.0 * a)) - cbrt((1.0 - 2.0 / a) / (1.0 + x * sqrt(2.0 / (a - 4.0))))) / sqrt(2.0 / (9.0 * a)) AS zk
      FROM t)
SELECT grp AS "group", CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 8 THEN zs * zs + zk * zk END AS statistic,
       CASE WHEN n >= 8 THEN exp(-(zs * zs + zk * zk) / 2.0) END AS p_value
FROM u
"""


def levene_of(daily: DataFrame) -> DataFrame:
    return brown_forsythe(daily, "weekend", "count")


def weekend_levene(spark: SparkSession, folder: str, community: str = "canada") -> DataFrame:
    """Brown-Forsythe equal-variance test of weekday against weekend counts."""
    return levene_of(_daily(spark, folder, community))


def rank_sum_of(daily: DataFrame) -> DataFrame:
    return mann_whitney(daily, ~F.col("weekend"), "count").select("u", "p_value")


def weekend_mann_whitney(spark: SparkSession, folder: str, community: str = "canada") -> DataFrame:
    """Rank-sum test of weekday against weekend daily counts."""
    return rank_sum_of(_daily(spark, folder, community))


def _transformed(daily: DataFrame) -> DataFrame:
    kinds = F.array(*[F.struct(F.lit(name).alias("transform"), fn(F.col("count")).alias("value"))
                      for name, fn in TRANSFORMS.items()])
    return daily.select("weekend", F.explode(kinds).alias("t")).select("weekend", "t.transform", "t.value")


def transform_screen_of(daily: DataFrame) -> DataFrame:
    long = _transformed(daily).withColumn("group", F.when(F.col("weekend"), "weekend").otherwise("weekday"))
    norm = dagostino_k2(long.withColumn("tg", F.concat_ws("|", "transform", "group")), "tg", "value")
    norm = norm.select(F.split("tg", r"\|").getItem(0).alias("transform"),
                       F.split("tg", r"\|").getItem(1).alias("group"), "p_value")
    wide = norm.groupBy("transform").agg(
        F.max(F.when(F.col("group") == "weekday", F.col("p_value"))).alias("p_normal_weekday"),
        F.max(F.when(F.col("group") == "weekend", F.col("p_value"))).alias("p_normal_weekend"))
    lev = brown_forsythe(long, "weekend", "value", by=["transform"]).select(
        "transform", F.col("p_value").alias("p_levene"))
    return (with_every(wide.join(lev, "transform", "full"), "transform", list(TRANSFORMS))
            .select("transform", "p_normal_weekday", "p_normal_weekend", "p_levene"))


def transform_screen(spark: SparkSession, folder: str, community: str = "canada") -> DataFrame:
    """Normality and equal-variance p-values for raw, sqrt, log and squared counts."""
    return transform_screen_of(_daily(spark, folder, community))


def weekly_t_of(daily: DataFrame) -> DataFrame:
    weeks = weekly_means_of(daily)
    t = two_sample_t(weeks, ~F.col("weekend"), "mean_count")
    return t.select(F.col("n1").alias("n_weekday_weeks"), F.col("n2").alias("n_weekend_weeks"), "t", "p_value")


def weekly_t_test(spark: SparkSession, folder: str, community: str = "canada") -> DataFrame:
    """Pooled t-test of weekday against weekend ISO-week means of daily counts."""
    return weekly_t_of(_daily(spark, folder, community))


def weekend_study(spark: SparkSession, folder: str, community: str = "canada") -> DataFrame:
    """Every test of the study with its statistic and p-value, one row per test.

    The daily counts (at most a few hundred rows per community) are
    checkpointed once; normality for every transform and group is one
    grouped aggregate and Brown-Forsythe for every transform one keyed pass,
    so the study is five small aggregations.
    """
    daily = reliable_checkpoint(_daily(spark, folder, community))
    long = _transformed(daily).withColumn("group", F.when(F.col("weekend"), "weekend").otherwise("weekday"))
    suffix = F.when(F.col("transform") == "raw", F.lit("")).otherwise(F.concat(F.lit("_"), F.col("transform")))
    keyed = long.withColumn("tg", F.concat_ws("|", "transform", "group"))
    norm = dagostino_k2(keyed, "tg", "value").select(
        F.split("tg", r"\|").getItem(0).alias("transform"), F.split("tg", r"\|").getItem(1).alias("group"),
        "statistic", "p_value")
    norm = norm.select(F.concat(F.lit("normal_"), F.col("group"), suffix).alias("test"), "statistic", "p_value")
    lev = brown_forsythe(long, "weekend", "value", by=["transform"]).select(
        F.concat(F.lit("levene_"), F.col("transform")).alias("test"), "statistic", "p_value")
    t_raw = t_test_of(daily).select(F.lit("t_raw").alias("test"), F.col("t").alias("statistic"), "p_value")
    t_week = weekly_t_of(daily).select(F.lit("t_weekly").alias("test"), F.col("t").alias("statistic"), "p_value")
    mw = rank_sum_of(daily).select(F.lit("mann_whitney").alias("test"), F.col("u").alias("statistic"), "p_value")
    endings = ["" if name == "raw" else f"_{name}" for name in TRANSFORMS]
    tests = ["t_raw", *(f"normal_{group}{end}" for group in ("weekday", "weekend") for end in endings),
             *(f"levene_{name}" for name in TRANSFORMS), "t_weekly", "mann_whitney"]
    return with_every(t_raw.unionByName(norm).unionByName(lev).unionByName(t_week).unionByName(mw), "test", tests)


def weekly_assumptions(spark: SparkSession, folder: str, community: str = "canada") -> DataFrame:
    """Are the weekly means that the weekly t-test compares normal and equally spread?"""
    weeks = weekly_means_of(_daily(spark, folder, community)).withColumn(
        "test", F.when(F.col("weekend"), "normal_weekend").otherwise("normal_weekday"))
    spread = (brown_forsythe(weeks, "weekend", "mean_count")
              .select(F.lit("levene").alias("test"), weeks.select(F.count("mean_count")).scalar().alias("n"),
                      "statistic", "p_value"))
    tests = dagostino_k2(weeks, "test", "mean_count").unionByName(spread)
    return (with_every(tests, "test", ["normal_weekday", "normal_weekend", "levene"])
            .withColumn("n", F.coalesce("n", F.lit(0))))
