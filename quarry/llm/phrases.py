"""Fingerprints of the phrases that a Lempel-Ziv parse finds in a text.

The parse reads a text from left to right and cuts off the shortest phrase that
it hasn't met yet, as a dictionary compressor does. Texts that would compress
well together share many phrases. A fingerprint holds the smallest hashes of a
text's phrase set, from which the share of common phrases is estimated; for sets
smaller than a fingerprint it is exact.

A null text is an empty one, whose fingerprint is empty. Two empty fingerprints
are alike (1), an empty and another one are not (0).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import hash_texts, slices

#: Hashes of 32 bits in a fingerprint.
SIZE = 64


def parse(text: str) -> set[str]:
    """The phrases of a text: each is the shortest one not met before."""
    met: set[str] = set()
    phrase = ""
    for letter in text:
        phrase += letter
        if phrase not in met:
            met.add(phrase)
            phrase = ""
    return met


def fingerprints(texts: list[str]) -> list[bytes]:
    """The smallest hashes of each text's phrases, in rising order, as big-endian 32-bit integers."""
    found = [list(parse(text)) for text in texts]
    hashes = (hash_texts(pa.array([p for one in found for p in one], pa.string())) >> np.uint64(32)).astype(">u4")
    ends = np.cumsum([len(one) for one in found])
    return [np.unique(part)[:SIZE].tobytes() for part in np.split(hashes, ends[:-1])]


def likeness(left: bytes, right: bytes) -> float:
    """Estimated share of phrases that both texts have, of those that either has."""
    a, b = np.frombuffer(left, ">u4"), np.frombuffer(right, ">u4")
    either = np.union1d(a, b)[:SIZE]
    if not len(either):
        return 1.0
    return float(np.isin(either, np.intersect1d(a, b, assume_unique=True)).mean())


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text in column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 1 << 20):
            prints = fingerprints([value or "" for value in batch.column(text).to_pylist()])
            yield pa.record_batch([*batch.columns, pa.array(prints, pa.binary())], [*batch.schema.names, name])

    return docs.mapInArrow(run, f"{_columns(docs)}, `{name}` binary")


def add_likeness(docs: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add columns that compare two fingerprint columns each: name -> (left, right)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array([likeness(a, b) for a, b in zip(batch.column(x).to_pylist(), batch.column(y).to_pylist())],
                            pa.float64()) for x, y in pairs.values()]
            yield pa.record_batch([*batch.columns, *new], [*batch.schema.names, *pairs])

    return docs.mapInArrow(run, ", ".join([_columns(docs), *(f"`{name}` double" for name in pairs)]))


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)


def with_next(docs: DataFrame, columns: list[str], ranges: int, ids: DataFrame | None = None) -> DataFrame:
    """Add ``next_<column>`` from the row of the next smaller ``doc_id``; after the smallest comes the largest.

    The ids are read twice beforehand; ``ids`` gives them where that is costly to repeat for ``docs``.

    Ids are cut into ranges at their quantiles, and each range also gets the first
    row of the one below, so that no task orders the whole table. Rows of the same
    id follow each other in the order of their texts; null ids come last.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63))).cast("long")
    ids = (docs if ids is None else ids).select("doc_id")
    cuts = ids.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    cut = Bucketizer(splits=[-float("inf"), *sorted({0.0, *cuts}), float("inf")], inputCol="__at", outputCol="__range")

    def place(df: DataFrame) -> DataFrame:
        return cut.transform(df.withColumn("__key", key).withColumn("__at", F.col("__key").cast("double"))).drop("__at")

    heads = sorted(place(ids).groupBy("__range").agg(F.max("__key")).collect(), reverse=True)
    ahead = [(heads[(i + 1) % len(heads)][1], upper[0]) for i, upper in enumerate(heads)]
    needed = docs.sparkSession.createDataFrame(ahead, "__key long, __above double")
    spots = F.array(F.struct(F.col("__range").alias("at"), F.lit(False).alias("ahead")),
                    F.struct(F.col("__above").alias("at"), F.lit(True).alias("ahead")))
    rows = (place(docs).join(F.broadcast(needed), "__key", "left")  # one row for each range
            .withColumn("__spot", F.explode(F.filter(spots, lambda spot: spot["at"].isNotNull()))))
    order = Window.partitionBy("__spot.at").orderBy("__spot.ahead", F.desc("__key"), "text")
    found = rows.withColumns({f"next_{name}": F.lead(name).over(order) for name in columns})
    return found.filter(~F.col("__spot.ahead")).select(*docs.columns, *(f"next_{name}" for name in columns))
