"""Reshaping and small table operators: long/wide conversion, crosstabs with
zero cells, marginal totals, pooled means, frequencies, the key with the
smallest total, positional pairing and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.series import positions


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], variable: str = "variable",
         value: str = "value") -> DataFrame:
    """Wide columns to ``(variable, value)`` rows, one per input row and column."""
    return df.unpivot(list(ids), list(cols), variable, value)


def crosstab(df: DataFrame, row: str, col: str, col_values: Sequence | None = None) -> DataFrame:
    """Long count matrix of two categories with a zero for every empty cell.

    Every row category is paired with every column category (the distinct
    column values, or ``col_values``) by exploding the bounded list of
    column values, not by a cross join.
    """
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    if col_values is None:
        found = df.select(col).distinct().collect()
        col_values = sorted((r[0] for r in found), key=lambda v: (v is None, v))
    values = F.array(*[F.lit(v) for v in col_values])
    grid = df.select(row).distinct().select(F.col(row).alias("__r"), F.explode(values).alias("__c"))
    # NULL is a category of its own, so the keys are matched null-safely.
    cond = F.col("__r").eqNullSafe(F.col(row)) & F.col("__c").eqNullSafe(F.col(col))
    out = grid.join(counts, cond, "left")
    return out.select(F.col("__r").alias(row), F.col("__c").alias(col), F.coalesce("count", F.lit(0)).alias("count"))


def pooled_mean(cells: DataFrame, axis: str, total: str = "total", n: str = "n") -> DataFrame:
    """Sum of totals over sum of counts per ``axis`` value (not a mean of cell means)."""
    return (cells.groupBy(axis).agg(F.sum(total).alias(total), F.sum(n).alias(n))
            .withColumn("pooled_mean", F.when(F.col(n) > 0, F.col(total) / F.col(n))))


def with_every(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row at least for each of ``values`` in ``column``; the other columns of added rows are NULL."""
    wanted = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, values))).alias(column))
    return wanted.join(df, column, "left").select(*df.columns)


def lowest_total(df: DataFrame, key: str, value: str) -> DataFrame:
    """The key with the smallest total of ``value``; ties go to the smallest key."""
    totals = df.groupBy(key).agg(F.sum(value).alias("total"))
    return totals.orderBy(F.col("total").asc(), F.col(key).asc()).limit(1)


def zip_by_position(a: DataFrame, b: DataFrame, by: Sequence[str], order_a: str, order_b: str,
                    chunk_a, chunk_b) -> DataFrame:
    """Pair the i-th rows of two ordered tables per key, truncating to the shorter.

    Positions are computed per (key, chunk) and stitched across chunks, so
    neither table is ordered in one task.
    """
    pa = positions(a, by, [order_a], chunk_a, "__pos")
    pb = positions(b, by, [order_b], chunk_b, "__pos")
    return pa.join(pb, [*by, "__pos"], "inner")
