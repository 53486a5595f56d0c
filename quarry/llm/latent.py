"""A hidden Markov model of text, with exact likelihoods of whole documents.

Latent states follow each other word by word (they settle on languages and kinds
of words), and a state draws a symbol: one of the most frequent words, the end of
the document, or a class of rarer words with the same last letters. Within a
class, a word is drawn by its count in the training documents, plus one; all words
that never occurred there share one further count.

Baum-Welch passes run over all training documents: every task adds up expected
counts for its rows, Spark sums them, and the driver turns the sums (their number
is fixed) into the next model. A long document is counted in stretches side by side:
the product of a stretch's transition matrices tells what it passes on in both
directions, so the counts are those of the whole document. Scores come from the
scaled forward recursion.

Word counts can outgrow any machine, so they travel to the documents in shards.
A null text has only its end token. A null id belongs to the training documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import LOWER, Words, find_words, mix, slices
from quarry.session import reliable_checkpoint

STATES = 8
#: Most frequent words that are symbols of their own, and classes of the others.
FREQUENT, CLASSES = 2000, 1000
SYMBOLS = FREQUENT + CLASSES + 1
END = SYMBOLS - 1
PASSES = 8
#: Tokens of a document that a Baum-Welch pass counts step by step; the stretches of longer ones go side by side.
STRETCH = 512
SHARD_BYTES = 8 << 20


@dataclass
class Model:
    """Start, transition and emission probabilities, and the frequent words' hashes in rising order."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # by symbol, then state
    frequent: np.ndarray


def word_classes(words: Words) -> np.ndarray:
    """Class of each word, by its last two bytes; like the hashes, it is the same for A-Z and a-z."""
    last = LOWER[words.data[words.ends - 1]].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, LOWER[words.data[np.maximum(words.ends - 2, 0)]], 0).astype(np.uint64)
    return (mix(last * np.uint64(256) + before) % np.uint64(CLASSES)).astype(np.int64)


def symbols(words: Words, frequent: np.ndarray) -> np.ndarray:
    """Symbol of each word."""
    if not len(frequent):
        return FREQUENT + word_classes(words)
    at = np.minimum(np.searchsorted(frequent, words.hashes), len(frequent) - 1)
    return np.where(frequent[at] == words.hashes, at, FREQUENT + word_classes(words))


def with_ends(words: Words, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' values with ``end`` after each text, and where each text begins."""
    return np.insert(values, words.first[1:], end), words.first + np.arange(len(words.first))


def forward(model: Model, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural logarithm of each sequence's probability; the sequences are not empty."""
    order, active = side_by_side(first)
    begin, total = first[:-1][order], np.zeros(len(order))
    state = np.broadcast_to(model.start, (len(order), STATES))
    for step, n in enumerate(active):
        state = (state[:n] if step == 0 else state[:n] @ model.moves) * model.emits[tokens[begin[:n] + step]]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def side_by_side(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences by falling size, and how many of them have a token at each step."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    return order, np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")


def surroundings(model: Model, tokens: np.ndarray, cuts: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch, the states expected at its first token given all before it, and how well each
    state at its last token explains all that follows in the document (up to a factor)."""
    closes = np.append(opens[1:], True)
    before, later = np.tile(model.start, (len(opens), 1)), np.ones((len(opens), STATES))
    parts = np.flatnonzero(~(opens & closes))
    sizes = np.diff(cuts)[parts]
    order = np.argsort(-sizes, kind="stable")
    parts, active = parts[order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    paths = np.tile(np.eye(STATES), (len(parts), 1, 1))  # from the state at the first token to that at the last
    for step, n in enumerate(active):
        going = paths[:n]
        if step:
            going = (going.reshape(-1, STATES) @ model.moves).reshape(going.shape)
        np.multiply(going, model.emits[tokens[cuts[parts[:n]] + step]][:, None, :], out=paths[:n])
        if step % 8 == 7:  # often enough to stay within the range of doubles
            paths[:n] /= paths[:n].max(axis=(1, 2), keepdims=True)
    path = dict(zip(parts.tolist(), paths))
    for part in sorted(path):
        if not opens[part]:
            state = before[part - 1] @ path[part - 1]
            before[part] = state / state.sum() @ model.moves
    for part in sorted(path, reverse=True):
        if not closes[part]:
            state = model.moves @ (path[part + 1] @ later[part + 1])
            later[part] = state / state.max()
    return before, later


def expected_counts(model: Model, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of starts, moves and emissions over whole sequences, as one row."""
    cuts = np.unique(np.concatenate([first, *(np.arange(a, b, STRETCH) for a, b in zip(first[:-1], first[1:]))]))
    opens = np.isin(cuts[:-1], first)
    order, active = side_by_side(cuts)
    before, later = (side[order] for side in surroundings(model, tokens, cuts, opens))
    begin, last = cuts[:-1][order], np.zeros((len(order), STATES))
    states, scales, seen = [], [], []
    for step, n in enumerate(active):
        seen.append(tokens[begin[:n] + step])
        state = (before if step == 0 else states[-1][:n] @ model.moves) * model.emits[seen[-1]]
        scales.append(state.sum(axis=1, keepdims=True))
        states.append(state / scales[-1])
        last[:n] = states[-1]
    later = later / (last * later).sum(axis=1, keepdims=True)
    moves, shares, at = np.zeros((STATES, STATES)), np.empty((STATES, len(tokens))), len(tokens)
    after = np.zeros((0, STATES))
    for step in range(len(active) - 1, -1, -1):
        back = later[:active[step]].copy()
        back[:len(after)] = after @ model.moves.T
        moves += states[step][:len(after)].T @ after
        at -= len(back)
        np.multiply(states[step].T, back.T, out=shares[:, at:at + len(back)])
        after = back * model.emits[seen[step]] / scales[step]
    if not len(tokens):
        return np.zeros(STATES + STATES**2 + SYMBOLS * STATES)
    place = np.argsort(order)
    inner = np.flatnonzero(~opens)  # moves from one stretch to the next
    moves += last[place[inner - 1]].T @ after[place[inner]]
    seen = np.concatenate(seen)
    emits = np.stack([np.bincount(seen, share, SYMBOLS) for share in shares], axis=1)
    return np.concatenate([shares[:, :len(order)][:, opens[order]].sum(axis=1), (moves * model.moves).ravel(), emits.ravel()])


def _next_model(counts: np.ndarray, frequent: np.ndarray) -> Model:
    """Probabilities from expected counts; a small share of the overall frequencies keeps every symbol possible."""
    start, moves, emits = np.split(counts, [STATES, STATES + STATES**2])
    moves, emits = moves.reshape(STATES, STATES) + 0.1, emits.reshape(SYMBOLS, STATES)
    overall = emits.sum(axis=1, keepdims=True) + 0.1
    emits = emits + 10 * overall / overall.sum()
    return Model((start + 0.1) / (start + 0.1).sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0), frequent)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, class, n): how often each word, given as a hash, occurs in ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), lower=True)
            distinct, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.record_batch([distinct.view(np.int64), word_classes(words)[first], n], ["word", "class", "n"])

    found = docs.select("text").mapInArrow(run, "word long, class long, n long")
    return found.groupBy("word", "class").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, counts: DataFrame, passes: int = PASSES) -> Model:
    """Baum-Welch over every document of ``docs``."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").collect()
    frequent = np.sort(np.array([row.word for row in top], dtype=np.int64).view(np.uint64))
    draw = np.random.default_rng(5)
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / (STATES - 1)), draw.gamma(1.0, size=(SYMBOLS, STATES)), frequent)
    np.fill_diagonal(model.moves, 0.9)
    model.emits /= model.emits.sum(axis=0)

    def name_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 21):
            words = find_words(batch.column("text"), lower=True)
            tokens, first = with_ends(words, symbols(words, frequent), END)
            yield pa.record_batch([pa.array([part.tobytes()], pa.binary()) for part in (tokens.astype("<u2"), first.astype("<i8"))],
                                  ["tokens", "first"])

    sequences = reliable_checkpoint(docs.select("text").mapInArrow(name_symbols, "tokens binary, first binary"))
    for _ in range(passes):
        def run(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES + STATES**2 + SYMBOLS * STATES)
            for batch in batches:
                for tokens, first in zip(batch.column("tokens"), batch.column("first")):
                    total += expected_counts(model, np.frombuffer(tokens.as_buffer(), "<u2"), np.frombuffer(first.as_buffer(), "<i8"))
            cells = np.flatnonzero(total)
            yield pa.record_batch([cells, total[cells]], ["cell", "value"])

        sums = sequences.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        counted = np.zeros(STATES + STATES**2 + SYMBOLS * STATES)
        for cell, value in sums.collect():  # at most as many as the model has probabilities
            counted[cell] = value
        model = _next_model(counted, frequent)
    return model


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents where ``held_out`` is false and score all.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (single
    words by their counts plus one) and score, both base-10 logarithms.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.filter("NOT held_out")
    counts = reliable_checkpoint(count_words(training))
    ends = training.count()
    model = train(training, counts)
    sizes = counts.filter(~F.col("word").isin(model.frequent.view(np.int64).tolist())).groupBy("class").agg(F.sum("n") + F.count("n"))
    class_sizes = np.ones(CLASSES)
    for name, size in sizes.collect():  # one row for each class
        class_sizes[name] += size
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)

    def name_words(group: pa.Table) -> pa.Table:
        words, counted = _local_counts(group)
        return pa.table({"word": words.view(np.int64), "shard": np.full(len(words), group["shard"][0].as_py()), "here": counted})

    def score_shard(group: pa.Table, known: pa.Table) -> pa.Table:
        distinct_words, n = _local_counts(group)
        n[np.searchsorted(distinct_words, known["word"].to_numpy().view(np.uint64))] = known["n"].to_numpy()
        words = find_words(_texts(group), lower=True)
        n = n[np.searchsorted(distinct_words, words.hashes)]
        symbol = symbols(words, model.frequent)
        rare = symbol >= FREQUENT
        within = np.zeros(len(symbol))
        within[rare] = np.log(n[rare] + 1) - np.log(class_sizes[symbol[rare] - FREQUENT])
        sequence, first = with_ends(words, symbol, END)
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[words.first])
        lengths = words.counts + 1
        base = total(np.log10(n + 1)) + np.log10(ends + 1) - lengths * np.log10(tokens + distinct + 1)
        return pa.table({"doc_id": group["doc_id"], "held_out": group["held_out"], "n_tokens": lengths,
                         "n_known": total(n > 0) + (ends > 0), "train_tokens": np.full(len(lengths), tokens),
                         "base_score": base, "score": (forward(model, sequence, first) + total(within)) / np.log(10)})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sharded = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // SHARD_BYTES + 1)))
    names = sharded.groupBy("shard").applyInArrow(name_words, "word long, shard long, here long")
    known = names.join(counts, "word").filter("n != here").select("shard", "word", "n")  # the rest is known there
    return (sharded.groupBy("shard").cogroup(known.groupBy("shard"))
            .applyInArrow(score_shard, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                       "base_score double, score double"))


def _texts(group: pa.Table) -> pa.Array:
    return group["text"].combine_chunks() if group.num_rows else pa.array([], pa.string())


def _local_counts(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shard's distinct words and their number in its training documents."""
    words = find_words(_texts(group), lower=True)
    distinct, which = np.unique(words.hashes, return_inverse=True)
    counted = ~np.array(group["held_out"].to_pylist(), dtype=bool)
    return distinct, np.bincount(which, counted[words.owner()], len(distinct)).astype(np.int64)
