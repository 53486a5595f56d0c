"""Grouped summaries, group-relative values and group maxima.

All of these are one partial-then-final aggregate, plus at most one join of the
(small) per-group result back to the rows. The join is left to adaptive
execution: it becomes a broadcast when the aggregate is measured to be small
at run time and stays a shuffle join, with skewed partitions split, otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def group_summary(df: DataFrame, by: str | Sequence[str] | None, aggs: dict[str, Column]) -> DataFrame:
    """Several named aggregates per key (or over the whole table when ``by`` is None)."""
    exprs = [expr.alias(name) for name, expr in aggs.items()]
    if by is None:
        return df.agg(*exprs)
    return df.groupBy(*_cols(by)).agg(*exprs)


def relative_to_group(df: DataFrame, by: str | Sequence[str], value: str,
                      mean_name: str = "mean_score", rel_name: str = "rel_score") -> DataFrame:
    """Each row's value divided by its group's mean, for groups with a positive mean.

    Rows with a NULL value are dropped; groups whose mean is NULL or not
    positive are dropped.
    """
    keys = _cols(by)
    means = (df.groupBy(*keys).agg(F.avg(value).alias(mean_name))
             .filter(F.col(mean_name) > 0))
    rows = df.filter(F.col(value).isNotNull())
    joined = rows.join(means, keys, "inner")
    return joined.withColumn(rel_name, F.col(value) / F.col(mean_name))


def rows_at_group_max(df: DataFrame, by: str | Sequence[str], value: str) -> DataFrame:
    """Every row whose value equals its group's maximum; all ties are kept."""
    keys = _cols(by)
    maxima = df.groupBy(*keys).agg(F.max(value).alias("__max"))
    joined = df.join(maxima, keys, "inner")
    return joined.filter(F.col(value) == F.col("__max")).drop("__max")


def best_relative_rows(df: DataFrame, by: str | Sequence[str], value: str,
                       rel_name: str = "rel_score") -> DataFrame:
    """Rows holding each group's largest value relative to a positive group mean.

    With a positive mean, the largest ratio belongs to the largest value, so a
    single aggregate computes both the mean and the maximum; one join then
    brings back every row at the maximum (ties and repeated rows included).
    """
    keys = _cols(by)
    stats = (df.groupBy(*keys)
             .agg(F.avg(value).alias("__mean"), F.max(value).alias("__max"))
             .filter(F.col("__mean") > 0))
    joined = df.join(stats, keys, "inner").filter(F.col(value) == F.col("__max"))
    return joined.withColumn(rel_name, F.col(value) / F.col("__mean")).drop("__mean", "__max")


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from the minimum to the maximum of the non-NULL values.

    Bin ``i`` spans ``[lo + i*w, lo + (i+1)*w)`` and the last bin also holds
    the maximum. Every bin is output, empty ones with count 0. When all values
    are equal, bin 0 holds them all. No values gives no rows.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).filter(F.col("lo").isNotNull())
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    stats = stats.withColumn("w", width)
    # Bin of each value, computed against the one-row statistics through a
    # scalar subquery (evaluated once, no join).
    lo = stats.select("lo").scalar()
    w = stats.select("w").scalar()
    bin_expr = F.when(w == 0, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col("v") - lo) / w).cast("int")))
    counts = vals.select(bin_expr.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = stats.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi", "w")
    edges = edges.select(
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("w") == 0, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        F.when(F.col("w") == 0, F.when(F.col("bin") == 0, F.col("hi")).otherwise(F.col("lo")))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"))
    out = edges.join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
