"""Whitening of embedding vectors along their exact principal components.

Each entry c becomes the integer floor(SCALE * c) + SHIFT. Tasks add up exact
sums and products of these integers; the covariance matrix is thus an integer
matrix over the squared number of vectors, and its components come from its exact
characteristic polynomial, whose remainders modulo single primes are computed in
tasks. A vector's whitened values are its projections on the components, each
divided by the standard deviation along it.

Vectors that are null, hold a null or non-finite entry, or are shorter than the
longest one are left out. Repeated rows count as often as they occur; other
columns are ignored. Components without variance are left out, so equal vectors,
and an empty table, have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import spectrum

SCALE, SHIFT = 1024, 100_000
#: Rows multiplied at once: sums of products of 20-bit digits then stay exact in doubles.
ROWS = 4096
_DIGIT = 20


@dataclass
class Whitening:
    """Components (rows) of ``count`` vectors with integer entry sums ``sums``, and the variance along each."""

    count: int
    sums: list[int]
    trace: float
    variances: np.ndarray
    components: np.ndarray


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is complete."""
    whole = vectors.filter(F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size(column) > 0))
    longest = whole.agg(F.max(F.size(column))).first()[0]
    return whole.filter(F.size(column) == F.lit(longest or 0))


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as floor(SCALE * c), one in each row."""
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS):
            part = batch.slice(begin, ROWS)
            entries = part.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            scaled = np.floor(SCALE * entries)
            if np.abs(scaled).max() >= 2**62:
                raise OverflowError("an entry is too large to be scaled to a 64-bit integer")
            yield part, scaled.astype(np.int64).reshape(part.num_rows, -1)


def products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows in exact integers of any size, for up to ROWS rows."""
    digits, rest = [], rows
    while not digits or rest.any():
        digit = (rest + (1 << _DIGIT - 1) & (1 << _DIGIT) - 1) - (1 << _DIGIT - 1)
        digits.append(digit.astype(np.float64))
        rest = rest - digit >> _DIGIT
    total = np.zeros((rows.shape[1], rows.shape[1]), dtype=object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total += (a.T @ b).astype(np.int64).astype(object) * (1 << _DIGIT * (i + j))
    return total


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(i, j, total): a task's sums of products; column 0 stands for the constant 1."""
    total = None
    for _, rows in _blocks(batches, 0):
        part = products(np.concatenate([np.ones((len(rows), 1), dtype=np.int64), rows], axis=1))
        total = part if total is None else total + part
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))],
                              ["i", "j", "total"])


def fit(vectors: DataFrame, column: str, most: int) -> Whitening:
    """The components of largest variance, ``most`` at most."""
    spark = vectors.sparkSession
    sums = (usable(vectors, column).select(column).mapInArrow(_added_up, "i long, j long, total decimal(38, 0)")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())  # a row for each pair of dimensions
    if not sums:
        return Whitening(0, [], 0.0, np.zeros(0), np.zeros((0, 0)))
    size = max(row.j for row in sums)
    total = {(row.i, row.j): int(row.total) for row in sums}
    n, first = total[0, 0], [total[0, j + 1] for j in range(size)]
    scatter = [[n * total[min(i, j) + 1, max(i, j) + 1] - first[i] * first[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch.column(0).to_pylist()
            if primes:
                yield pa.record_batch([batch.column(0), pa.array(spectrum.polynomials_modulo(scatter, primes).tolist())],
                                      ["prime", "rest"])

    primes = spark.createDataFrame([(prime,) for prime in spectrum.primes_for(size, trace)], "prime long")
    polynomial = spectrum.combine(primes.mapInArrow(remainders, "prime long, rest array<long>").collect())
    roots = spectrum.largest_roots(polynomial, most)
    return Whitening(n, [s + n * SHIFT for s in first], trace / n**2,
                     np.array([root / (n**2 << spectrum.ROOT_BITS) for root in roots]),
                     spectrum.eigenvectors(scatter, roots))


def whiten(vectors: DataFrame, row_id: str, column: str, model: Whitening) -> DataFrame:
    """(row_id, deviation, whitened): values along all components.

    ``deviation`` is the exact sum over dimensions of (n * x - S)**2, where n vectors x have the sums S.
    """
    n, sums = model.count, np.array([s - model.count * SHIFT for s in model.sums], dtype=np.int64)
    axes = model.components.T / np.sqrt(model.variances) if n else model.components

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _blocks(batches, 1):
            apart = n * rows - sums
            high, low = apart >> 24, apart & (1 << 24) - 1
            squares = [(high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1)]
            deviation = [Decimal((a << 48) + (b << 25) + c) for a, b, c in zip(*(s.tolist() for s in squares))]
            yield pa.record_batch([part.column(0), pa.array(deviation, pa.decimal128(38, 0)),
                                   pa.array(list(apart / n @ axes), pa.list_(pa.float64()))],
                                  [row_id, "deviation", "whitened"])

    kind = vectors.schema[row_id].dataType.simpleString()
    return usable(vectors, column).select(row_id, column).mapInArrow(
        run, f"`{row_id}` {kind}, deviation decimal(38, 0), whitened array<double>")
