"""Removing passages that an earlier document already holds.

A passage counts when 13 words in a row also start in a document with a smaller
id; every word of such a window goes. The work takes four steps, over shards of
about a megabyte of text:

1. Each shard names the anchors of its windows; the anchor is the run of five
   words with the smallest hash in a window, so equal windows have equal anchors,
   and a window in about five brings a new one. Only anchors of several shards
   can hold a passage that recurs between them.
2. For those anchors, each shard names its distinct windows.
3. Windows that occur in several shards are confirmed there, and every shard but
   the one with the smallest id learns which of its windows came earlier.
4. Each shard compiles the anchors of its recurring windows into an Aho-Corasick
   automaton and streams all its documents through it. That locates every occurrence;
   windows around the anchors found are then confirmed word by word. Anchors are short and
   shared by neighbouring windows, so the automaton stays small.

A null text has no words. A null id counts as larger than any other, and rows of
the same id never remove each other's words. Other columns stay as they are, but
for n_words and n_removed, which are replaced.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import Words, find_words, shingle_hashes

WINDOW, ANCHOR = 13, 5
#: Bytes of text in a shard, on average; an automaton takes some fifteen times the repeated part of it.
SHARD_BYTES = 1 << 20
_LAST_ID = 2**63 - 1


def _ordered(docs: pa.Table) -> tuple[pa.Table, np.ndarray, Words]:
    """The shard's documents by id and text, their ids, and their words."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    ids = docs["doc_id"].fill_null(_LAST_ID).to_numpy()
    return docs, ids, find_words(docs["text"].combine_chunks() if docs.num_rows else pa.array([], pa.string()))


def _anchored(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shard's windows in order, their places, their anchors and the anchors' places."""
    windows, at = shingle_hashes(words, WINDOW)
    grams, place = shingle_hashes(words, ANCHOR)
    dense = np.zeros(len(words.hashes), dtype=np.uint64)
    dense[place] = grams
    least, where = dense[at], at.copy()
    for step in range(1, WINDOW - ANCHOR + 1):
        smaller = dense[at + step] < least
        least = np.where(smaller, dense[at + step], least)
        where[smaller] = at[smaller] + step
    return windows, at, least, where


def name_anchors(docs: pa.Table) -> pa.Table:
    """The distinct anchors of the shard's windows: (anchor, shard)."""
    _, _, words = _ordered(docs)
    anchors = np.unique(_anchored(words)[2])
    shard = docs["__shard"][0].as_py() if docs.num_rows else 0
    return pa.table({"anchor": anchors.view(np.int64), "shard": np.full(len(anchors), shard, dtype=np.int64)})


def name_windows(docs: pa.Table, recurring: pa.Table) -> pa.Table:
    """Runs of the shard's distinct windows that share one of these anchors: (anchor, id, at, windows).

    ``at`` is the first window's place among the words of the shard; of equal
    windows, that of the smallest id is named.
    """
    _, ids, words = _ordered(docs)
    windows, at, least, where = _anchored(words)
    sought = np.flatnonzero(np.isin(least, recurring["anchor"].to_numpy().view(np.uint64)))
    sought = sought[np.sort(np.unique(windows[sought], return_index=True)[1])]  # of equal windows, the first
    windows, at, least, where = windows[sought], at[sought], least[sought], where[sought]
    begins = np.flatnonzero(np.concatenate([[True], (where[1:] != where[:-1]) | (at[1:] != at[:-1] + 1)])[:len(at)])
    lists = pa.ListArray.from_arrays(pa.array([*begins, len(at)], pa.int32()),
                                     pa.array(windows.view(np.int64)))
    return pa.table({"anchor": least[begins].view(np.int64), "id": ids[words.owner()[at[begins]]], "at": at[begins],
                     "windows": lists})


def remove_known(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Drop the words of recurring windows from the texts, and add n_words and n_removed.

    ``known`` has the windows of this shard that an earlier document in another
    shard holds: (at, which), a bit for each window from ``at`` on.
    """
    docs, ids, words = _ordered(docs)
    windows, at, anchors, where = _anchored(words)
    distinct, first, count = np.unique(windows, return_index=True, return_counts=True)
    earlier = np.zeros(len(words.hashes) + WINDOW, dtype=bool)
    begin, which = known["at"].to_numpy(), known["which"].to_numpy()
    for bit in range(WINDOW - ANCHOR + 1):
        earlier[begin[which >> bit & 1 == 1] + bit] = True
    came_earlier, owner = earlier[at[first]], words.owner()
    sought = came_earlier | (count > 1)
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    if sought.any():
        distinct, first, came_earlier = distinct[sought], first[sought], came_earlier[sought]
        holder = np.where(came_earlier, -_LAST_ID, ids[owner[at[first]]])
        places = where[first[np.unique(anchors[first], return_index=True)[1]]]
        near = np.flatnonzero(_locate(words, places)[where])
        same = np.searchsorted(distinct, windows[near]).clip(max=len(distinct) - 1)
        begin, model = at[near], at[first[same]]
        gone = holder[same] < ids[owner[begin]]
        for word in range(WINDOW):
            gone &= words.hashes[begin + word] == words.hashes[model + word]
        covered[begin[gone]] += 1
        covered[begin[gone] + WINDOW] -= 1
    keep = np.cumsum(covered[:-1]) == 0
    removed = words.counts - np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
    texts = docs["text"].cast(pa.binary()).to_pylist()
    for i in np.flatnonzero(removed):
        texts[i] = b" ".join(compress(texts[i].split(), keep[words.first[i]:words.first[i + 1]].tolist()))
    docs = docs.set_column(docs.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()).cast(pa.string()))
    return docs.drop_columns("__shard").append_column("n_words", pa.array(words.counts)).append_column("n_removed", pa.array(removed))


def _locate(words: Words, places: np.ndarray) -> np.ndarray:
    """For each word, whether one of the anchors at these places also starts there."""
    letters = _spell(words.hashes)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start in places.tolist():
        automaton.add_word(letters[3 * start:3 * (start + ANCHOR)])
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(letters)), dtype=np.int64)
    found = np.zeros(len(words.hashes), dtype=bool)
    found[ends // 3 + 1 - ANCHOR] = True
    return found


def _spell(hashes: np.ndarray) -> str:
    """Three letters for each word, from three alphabets, so that matches begin at words and nodes have few branches."""
    distinct, word = np.unique(hashes, return_inverse=True)
    base = int(np.ceil(len(distinct) ** (1 / 3))) + 1
    letters = np.stack([word // base**2, base + word // base % base, 2 * base + word % base], axis=1)
    return letters.astype("<u4").tobytes().decode("utf-32-le")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the passages of earlier ones, and how many words each had (n_words) and lost (n_removed).

    What is left of a shortened text is joined by single spaces; others don't change.
    """
    docs = docs.select(*(F.col(name) for name in docs.columns if name not in ("n_words", "n_removed")))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sharded = docs.withColumn("__shard", shard_of(F.coalesce("doc_id", F.lit(_LAST_ID)), size))
    anchors = sharded.groupBy("__shard").applyInArrow(name_anchors, "anchor long, shard long").repartition("anchor")
    several = anchors.groupBy("anchor").agg(F.min("shard").alias("low"), F.max("shard").alias("high")).filter("low < high")
    recurring = anchors.join(several.select("anchor").hint("merge"), "anchor").select(F.col("shard").alias("__shard"), "anchor")
    runs = (sharded.groupBy("__shard").cogroup(recurring.groupBy("__shard"))
            .applyInArrow(name_windows, "anchor long, id long, at long, windows array<long>").repartition("anchor"))
    by_window = Window.partitionBy("anchor", "window")
    later = (runs.select("anchor", "id", "at", F.posexplode("windows").alias("i", "window"))
             .withColumn("first", F.min("id").over(by_window)).filter("first < id"))
    known = (later.groupBy("anchor", "id", "at").agg(F.sum(F.expr("shiftleft(1, i)")).cast("int").alias("which"))
             .select(shard_of(F.col("id"), size).alias("__shard"), "at", "which"))
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return sharded.groupBy("__shard").cogroup(known.groupBy("__shard")).applyInArrow(remove_known, schema)


def shard_of(doc_id: Column, size: int) -> Column:
    """The shard of an id when all texts together hold ``size`` bytes."""
    return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(size // SHARD_BYTES + 1))
