"""Connected components of edge tables, without a task that sees a whole component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node of each node's component, for all nodes but the roots.

    ``edges`` has columns (a, b) in any direction. In turn, every node connects its
    larger neighbours, then its smaller ones, to the smallest node it knows, until
    each component is a star; the number of turns grows with the logarithm of its size.
    """
    known = reliable_checkpoint(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .distinct())
    state = None
    while True:
        mark = known.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state:
            return known.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (both.join(least, "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                 F.col("least").alias("b"))
        known = reliable_checkpoint(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
