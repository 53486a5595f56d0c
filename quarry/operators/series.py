"""Ordered-series helpers that never put a whole series in one task.

A series is cut into chunks by a caller-supplied, order-preserving chunk
column (for example a time window). Positions and next values are computed
inside each (series, chunk) group and stitched across chunks through a
small per-chunk table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def time_chunk(ts: Column, width_seconds: int = 6 * 3600) -> Column:
    """Order-preserving chunk number of a timestamp (time windows of a fixed width)."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(width_seconds * 1_000_000)).cast("long")


def positions(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk: Column, name: str = "pos") -> DataFrame:
    """0-based position of each row within its series, in ``order``.

    Row numbers are taken inside each (series, chunk) group and offset by the
    sizes of the series' earlier chunks.
    """
    by = list(by)
    t = df.withColumn("__chunk", chunk)
    w = Window.partitionBy(*by, "__chunk").orderBy(*order)
    t = t.withColumn("__local", F.row_number().over(w) - 1)
    sizes = t.groupBy(*by, "__chunk").agg(F.count(F.lit(1)).alias("__size"))
    cw = Window.partitionBy(*by).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__size").over(cw), F.lit(0))).drop("__size")
    return (t.join(offsets, [*by, "__chunk"])
            .withColumn(name, (F.col("__off") + F.col("__local")).cast("long"))
            .drop("__chunk", "__local", "__off"))


def next_value(df: DataFrame, by: Sequence[str], order: str, col: str, chunk: Column,
               name: str = "next_value") -> DataFrame:
    """Add the ``col`` value of the next row of the same series (NULL on the last row)."""
    by = list(by)
    t = df.withColumn("__chunk", chunk)
    w = Window.partitionBy(*by, "__chunk").orderBy(order)
    t = t.withColumn("__lead", F.lead(col).over(w)).withColumn("__is_last", F.lead(F.lit(1)).over(w).isNull())
    firsts = t.groupBy(*by, "__chunk").agg(F.min_by(F.col(col), F.col(order)).alias("__first"))
    cw = Window.partitionBy(*by).orderBy("__chunk")
    following = firsts.select(*by, "__chunk", F.lead("__first").over(cw).alias("__next_first"))
    out = t.join(following, [*by, "__chunk"])
    return (out.withColumn(name, F.when(F.col("__is_last"), F.col("__next_first")).otherwise(F.col("__lead")))
            .drop("__chunk", "__lead", "__is_last", "__next_first"))


def ranged_positions(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], name: str = "pos",
                     size: str = "size") -> DataFrame:
    """0-based position of each row within its group and the group's size, for groups of any size and order.

    Rows are range-partitioned and sorted by the full order; a small table with a
    row for each group and partition then tells how many rows came before.
    """
    by = list(by)
    ranged = reliable_checkpoint(df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
                                 .withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", 33)
    keys = [f"__by{i}" for i in range(len(by))]
    runs = (ranged.groupBy(*(F.col(key).alias(k) for key, k in zip(by, keys)), part.alias("__part"))
            .agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__rows")))
    whole = Window.partitionBy(*keys)
    earlier = F.coalesce(F.sum("__rows").over(whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(*keys, "__part", (earlier - F.col("__first")).alias("__shift"), F.sum("__rows").over(whole).alias("__size"))
    same = part == F.col("__part")
    for key, k in zip(by, keys):
        same = same & F.col(key).eqNullSafe(F.col(k))
    return ranged.join(runs, same).select(*df.columns, (F.col("__at") + F.col("__shift")).alias(name), F.col("__size").alias(size))
