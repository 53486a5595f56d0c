"""Toxicity scores from character n-grams.

Every text is a bag of the 3 to 5 byte long parts of its words, with the white
space around a word as its edge; each distinct part counts once. Parts have
vectors (they share them by hash), the vectors of a text are averaged, and a
linear softmax tells toxic from clean. Vectors and softmax are trained together,
so a misspelt insult that the labels never held still scores through the parts
it shares with known ones.

Training takes place on the driver, over at most ``Settings.rows`` labelled
documents of each class, drawn by a hash of their ids. As the model is linear
after averaging, each part's share in the score is one number, and scoring
averages those over whole texts. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mix, slices

PARTS = (3, 4, 5)
#: Texts that score at least this are toxic.
THRESHOLD = 0.3
_LOWER = np.array([32 if c in b" \t\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint64)
_STEP = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class Settings:
    rows: int = 2000
    buckets: int = 1 << 17
    size: int = 8
    steps: int = 600
    batch: int = 32
    rate: float = 1.0


@dataclass
class Model:
    """What each part adds to the log odds of a text made of it alone, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        parts = word_parts(text, len(self.weights))
        odds = (self.weights[parts].mean() if len(parts) else 0.0) + self.bias
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def word_parts(text: bytes, buckets: int, block: int = 1 << 20) -> np.ndarray:
    """Hash buckets of the distinct parts of a text's words, in rising order."""
    present = np.zeros(buckets, dtype=bool)
    every = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    longest = max(PARTS)
    for low in range(0, len(every), block):
        letters = _LOWER[every[low:low + block + longest - 1]]
        spaces = np.concatenate([[0], np.cumsum(letters == 32)])
        code = np.zeros(len(letters), dtype=np.uint64)
        for size in range(1, min(longest, len(letters)) + 1):
            n = min(block, len(letters) - size + 1)
            code = (code[:n] * _STEP) ^ letters[size - 1:size - 1 + n]
            if size in PARTS:
                inner = spaces[size - 1:size - 1 + n] == spaces[1:1 + n]
                present[mix(code[inner] + np.uint64(size)) % np.uint64(buckets)] = True
    return np.flatnonzero(present)


def train(labels: np.ndarray, parts: list[np.ndarray], settings: Settings = Settings()) -> Model:
    """Fit part vectors and softmax together by adaptive gradient steps on the log loss."""
    draw = np.random.default_rng(11)
    vectors = draw.normal(0, 0.1, (settings.size, settings.buckets)).astype(np.float32)
    softmax = draw.normal(0, 0.5, (settings.size, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    seen = [np.full_like(x, 1e-8) for x in (vectors, softmax, bias)]
    epoch = max(1, len(labels) // settings.batch)
    for done in range(0, settings.steps, epoch):
        rate = settings.rate * (1 - done / settings.steps)
        for rows in np.array_split(draw.permutation(len(labels)), epoch):
            at = np.concatenate([parts[i] for i in rows])
            sizes = np.array([len(parts[i]) for i in rows])
            owner, share = np.repeat(np.arange(len(rows)), sizes), np.repeat(1 / np.maximum(sizes, 1), sizes)
            used, local = np.unique(at, return_inverse=True)
            means = np.stack([np.bincount(owner, v[at] * share, len(rows)) for v in vectors], axis=1)
            logits = means @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            back = error @ softmax.T
            for k, vector in enumerate(vectors):
                slope = np.bincount(local, back[owner, k] * share, len(used))
                seen[0][k, used] += slope**2
                vector[used] -= rate * slope / np.sqrt(seen[0][k, used])
            for value, total, slope in ((softmax, seen[1], means.T @ error), (bias, seen[2], error.sum(axis=0))):
                total += slope**2
                value -= 0.1 * rate * slope / np.sqrt(total)
    return Model((softmax[:, 1] - softmax[:, 0]) @ vectors, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Train on the labelled documents (doc_id, toxic) that ``labels`` holds; null labels are left out.

    Without any labelled document, every text scores one half.
    """
    drawn = [labels.filter(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.rows) for toxic in (0, 1)]
    chosen = drawn[0].unionByName(drawn[1])

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            parts = [word_parts(text or b"", settings.buckets).astype("<i4").tobytes()
                     for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column("toxic"), pa.array(parts, pa.binary())], ["toxic", "parts"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most twice settings.rows
             .select("toxic", "text").mapInArrow(bags, "toxic int, parts binary").collect())
    if not found:
        return Model(np.zeros(settings.buckets), 0.0)
    found.sort(key=lambda bag: (bag.parts, bag.toxic))
    model = train(np.array([bag.toxic for bag in found]), [np.frombuffer(bag.parts, "<i4") for bag in found], settings)
    drawn_odds = (sum(bag.toxic for bag in found) + 1) / (sum(not bag.toxic for bag in found) + 1)
    odds = labels.agg((F.count_if(F.col("toxic") == 1) + 1) / (F.count_if(F.col("toxic") == 0) + 1)).first()[0]
    model.bias += float(np.log(odds / drawn_odds))  # classes are drawn more evenly than they occur
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = [model.score(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_clean(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score less than ``threshold``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([model.score(text or b"") < threshold for text in texts]))

    return docs.mapInArrow(run, docs.schema)
