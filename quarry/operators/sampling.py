"""Repeatable sampling and splitting.

Randomness comes from a seeded 64-bit hash of each row's identifying columns,
so the outcome depends only on the seed and the row contents, never on how
the input is partitioned or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Equal ranges of the random numbers in which rows are counted to find a sample's cut.
RANGES = 1 << 16


def hash_unit(cols: Sequence[str | Column], seed: int, purpose: str = "") -> Column:
    """A pseudo-random number in [0, 1) from a seeded hash of ``cols``.

    ``purpose`` salts the hash so that, for one seed, sampling and splitting
    draw independent numbers for the same row.
    """
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *[F.col(c) if isinstance(c, str) else c for c in cols])
    # Keep 53 bits so the double is exact.
    return (F.shiftrightunsigned(h, 11)).cast("double") / F.lit(float(2 ** 53))


def sample_exact(df: DataFrame, n: int, key_cols: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, count)`` rows without replacement.

    Every row occurrence draws a number from a seeded hash of ``key_cols`` and
    of its place among the rows that share them, and the ``n`` smallest stay.
    Counts per range of numbers tell where the cut lies, so only the rows of one
    range are put in order.
    """
    copy = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols))
    drawn = df.withColumn("__copy", copy).withColumn("__u", hash_unit([*key_cols, "__copy"], seed, "sample")).drop("__copy")
    drawn = drawn.withColumn("__range", F.floor(F.col("__u") * RANGES).cast("int"))
    left, cut = n, RANGES
    for number, count in sorted(drawn.groupBy("__range").count().collect()):  # at most RANGES rows
        if count > left:
            cut = number
            break
        left -= count
    whole = drawn.filter(F.col("__range") < cut)
    part = drawn.filter(F.col("__range") == cut).orderBy("__u", *key_cols).limit(left)
    return whole.unionByName(part).drop("__u", "__range")


def train_valid_split(df: DataFrame, id_col: str, fraction: float = 0.75, seed: int = 42,
                      name: str = "split") -> DataFrame:
    """Label each row ``train`` or ``valid`` from a seeded hash of its ID."""
    u = hash_unit([id_col], seed, "split")
    return df.withColumn(name, F.when(u < F.lit(fraction), "train").otherwise("valid"))


def balance_classes(df: DataFrame, label: str, key_cols: Sequence[str], seed: int = 42,
                    positive=1) -> DataFrame:
    """Keep every positive row and an equal-size seeded sample of the others.

    The sample size is ``min(positives, negatives)``; the negatives are drawn
    with :func:`sample_exact`.
    """
    pos = df.filter(F.col(label) == F.lit(positive))
    neg = df.filter(F.col(label) != F.lit(positive))
    m = pos.count()
    return pos.unionByName(sample_exact(neg, m, key_cols, seed))


def assign_cohort(id_col: Column, n: int = 2) -> Column:
    """Bucket an ID by its non-negative remainder modulo ``n``."""
    return F.pmod(id_col, F.lit(n))
