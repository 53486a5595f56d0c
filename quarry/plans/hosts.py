"""Comparing CPU load across machines: one-way ANOVA, Tukey-Kramer all-pairs
comparisons and uncorrected pairwise t-tests, per host (exact text).

Every row with a non-NULL ``cpu_percent`` counts, repeated rows too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.reshape import melt, with_every
from quarry.operators.stats import anova, brown_forsythe, pairwise_t, tukey_hsd
from quarry.session import reliable_checkpoint
from quarry.sources.tables import read_table


def _load(spark: SparkSession, folder: str) -> DataFrame:
    return (read_table(spark, folder, "sensor_readings").select("host", "cpu_percent")
            .filter(F.col("cpu_percent").isNotNull()))


def host_anova(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of CPU load across hosts."""
    return anova(_load(spark, folder), "host", "cpu_percent")


def host_tukey(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer comparison of mean CPU load for every pair of hosts."""
    return tukey_hsd(_load(spark, folder), "host", "cpu_percent", alpha)


def host_pairwise_t(spark: SparkSession, folder: str, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Uncorrected pooled t-tests of CPU load for every pair of hosts."""
    return pairwise_t(_load(spark, folder), "host", "cpu_percent", pairs)


HOST_MOMENTS_SQL = """
WITH g AS (SELECT host, count(*)::DOUBLE AS n, avg(cpu_percent) AS m, var_samp(cpu_percent) AS v,
                  var_pop(cpu_percent) * count(*) AS ss
           FROM sensor_readings WHERE cpu_percent IS NOT NULL GROUP BY host)
"""

HOST_ANOVA_STATISTIC_SQL = HOST_MOMENTS_SQL + """,
t AS (SELECT count(*) AS k, sum(n) AS big_n, sum(n * m) / sum(n) AS grand, sum(ss) AS ssw FROM g)
SELECT t.k, CAST(t.big_n AS BIGINT) AS n,
       (sum(g.n * (g.m - t.grand) * (g.m - t.grand)) / (t.k - 1)) / (t.ssw / (t.big_n - t.k)) AS f
FROM g, t GROUP BY t.k, t.big_n, t.ssw
"""


def multi_group_study(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """ANOVA, Tukey comparisons and pairwise t-tests reported together.

    Long format: test (anova, tukey, t), group1, group2 (NULL for ANOVA),
    statistic (F, mean difference or t), p_value (adjusted for Tukey), and
    Tukey's interval and decision.
    """
    rows = reliable_checkpoint(_load(spark, folder))
    a = anova(rows, "host", "cpu_percent").select(
        F.lit("anova").alias("test"), F.lit(None).cast("string").alias("group1"),
        F.lit(None).cast("string").alias("group2"), F.col("f").alias("statistic"), "p_value",
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        F.lit(None).cast("boolean").alias("reject"))
    t = tukey_hsd(rows, "host", "cpu_percent", alpha).select(
        F.lit("tukey").alias("test"), "group1", "group2", F.col("meandiff").alias("statistic"),
        F.col("p_adj").alias("p_value"), "lower", "upper", "reject")
    p = pairwise_t(rows, "host", "cpu_percent").select(
        F.lit("t").alias("test"), "group1", "group2", F.col("t").alias("statistic"), "p_value",
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        (F.col("p_value") < alpha).alias("reject"))
    return a.unionByName(t).unionByName(p)


CHANNELS = ["temperature", "cpu_percent", "sys_load_1", "fan_rpm", "cpu_freq"]


def sensor_channel_tests(spark: SparkSession, folder: str) -> DataFrame:
    """For every sensor channel: do hosts differ in mean (f), and in spread around their medians (levene_f)?"""
    long = melt(read_table(spark, folder, "sensor_readings"), ["host"], CHANNELS, "channel")
    rows = reliable_checkpoint(long.filter("value IS NOT NULL"))
    means = anova(rows, "host", "value", by=["channel"]).withColumnRenamed("k", "hosts")
    spreads = brown_forsythe(rows, "host", "value", by=["channel"]).select(
        "channel", F.col("statistic").alias("levene_f"), F.col("p_value").alias("levene_p_value"))
    return (with_every(means.join(spreads, "channel", "left"), "channel", CHANNELS)
            .withColumns({name: F.coalesce(name, F.lit(0)) for name in ("hosts", "n")}))
