"""Near-duplicate documents by similarity sketches of their word shingles.

A document's set holds its distinct runs of five words, A-Z in lower case. The
sketch throws the set into bins in rounds of fresh hashes until every bin has a
member (the last rounds fill one bin each, so it always ends); a bin keeps its
first round's smallest value, and two sketches agree in a bin as often as the
sets are similar. Documents that agree in all rows of a band are candidates. At
a similarity of 0.75 all 50 bands miss a pair once in 700,000 times.

Candidates are then compared on their full sets, inside groups of documents that
bands connect. Large groups are cut into blocks, and a task compares two blocks,
so no link is lost and no task grows with a group; a task returns just enough
links to connect what it found similar. Documents with equal sets count as one.

Null and blank texts have an empty set and are linked with nothing. Repeated rows
get the same answer; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.graphs import components
from quarry.llm.words import Words, find_words, mix, powers, shingle_hashes, slices
from quarry.session import reliable_checkpoint

SHINGLE = 5
BANDS, ROWS = 50, 5
#: Least similarity of linked documents, in hundredths.
SIMILAR = 75
#: Documents of one group that form a block.
BLOCK = 1000
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(words: Words, k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``k``-word shingles of every text, one after the other, and where each text's begin."""
    texts = len(words.first) - 1
    hashes, at = shingle_hashes(words, k)
    owner = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < k))
    whole = np.array([np.dot(words.hashes[words.first[i]:words.first[i + 1]], powers(31, words.counts[i])) for i in short],
                     dtype=np.uint64)
    hashes = np.concatenate([hashes, mix(whole + words.counts[short].astype(np.uint64))])
    owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(texts + 1))


def sketch(hashes: np.ndarray, first: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``bins`` values for each set; those of empty sets stay unfilled."""
    sizes = np.diff(first)
    filled = np.full((len(sizes), bins), _EMPTY)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    salts = powers(0x9E3779B97F4A7C15, 2 * bins)
    for turn in range(2 * bins):
        if not len(hashes):
            break
        drawn = mix(hashes + salts[turn])
        place = (drawn >> np.uint64(32)) % np.uint64(bins) if turn < bins else np.full(len(drawn), turn - bins)
        value = (drawn & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32)
        np.minimum.at(filled.reshape(-1), owner * bins + place.astype(np.int64), value)
        left = np.unique(owner)
        full = left[(filled[left] != _EMPTY).all(axis=1)]
        if len(full):
            done = np.zeros(len(sizes), dtype=bool)
            done[full] = True
            hashes, owner = hashes[~done[owner]], owner[~done[owner]]
    return filled


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 21):
        hashes, first = shingle_sets(find_words(batch.column("text"), lower=True))
        rows = sketch(hashes, first).reshape(-1, BANDS, ROWS)
        bands = mix((rows * powers(0xD6E8FEB86659FD93, ROWS)).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
        keys = []
        for salt in (1, 2):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(salt)))])
            keys.append(pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()),
                                         pa.array(bands.reshape(-1).view(np.int64)))
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(first)), *keys, lists],
                              ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def similar_links(ids: list[int], texts: pa.Array) -> list[tuple[int, int]]:
    """Links that connect all similar documents among these, each confirmed on the full sets.

    Every document outside the largest component is compared with all others.
    """
    hashes, first = shingle_sets(find_words(texts, lower=True))
    sizes = np.diff(first)
    _, shingle, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count[shingle] > 1
    first = np.concatenate([[0], np.cumsum(shared)])[first]
    shingle = np.concatenate([shingle[shared], [len(count)]])
    marks = np.zeros(len(count) + 1, dtype=np.int32)
    component = np.arange(len(ids))
    waiting = np.ones(len(ids), dtype=bool)
    links = []
    while True:
        largest = np.argmax(np.bincount(component))
        rest = np.flatnonzero(waiting & (component != largest))
        if not len(rest):
            return links
        one = rest[0]
        waiting[one] = False
        own = shingle[first[one]:first[one + 1]]
        marks[own] = 1
        common = np.where(np.diff(first) > 0, np.add.reduceat(marks[shingle], first[:-1]), 0)
        marks[own] = 0
        near = np.flatnonzero(100 * common >= SIMILAR * (sizes + sizes[one] - common))
        for label in np.unique(component[near]):
            if label != component[one]:
                links.append((ids[one], ids[near[component[near] == label][0]]))
        component[np.isin(component, component[near])] = component[one]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents of each task number; rows come sorted by it."""
    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        found = similar_links(table["doc_id"].to_pylist(), table["text"].combine_chunks())
        return pa.record_batch([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(name).to_numpy() for name in ("root", "low", "high")]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(begin, end - begin)
            if held and any(held[-1].column(n)[-1] != part.column(n)[0] for n in ("root", "low", "high")):
                yield links(held)
                held = []
            held.append(part)
    if held:
        yield links(held)


def link_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that similar documents lead to."""
    sketches = reliable_checkpoint(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketched, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    sets = (sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("first_id")))
    firsts = sketches.join(sets.select(F.col("first_id").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"], "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    candidates = banded.join(heads.select("band", "a"), "band").select("a", F.col("doc_id").alias("b"))
    groups = components(candidates)
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    blocks = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (groups.join(blocks, "root").select("root", F.col("node").alias("doc_id"), own.alias("own"), other.alias("other"))
             .select("doc_id", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(tasks, "doc_id")
    links = (texts.select("root", "low", "high", "doc_id", "text").repartition("root", "low", "high")
             .sortWithinPartitions("root", "low", "high").mapInArrow(_linked, "a long, b long"))
    linked = components(links)
    answers = (sets.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("set_a", "set_b", F.coalesce("root", "first_id").alias("component_id")))
    found = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(answers, ["set_a", "set_b"], "left")
    own_set = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return found.select("doc_id", "n_shingles", F.when(own_set, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The documents with the smallest id of each group of similar ones, with all their columns."""
    others = link_documents(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
