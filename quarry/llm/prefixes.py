"""Documents that share at least nine tenths of their word shingles, by a grouped prefix join.

A document's set holds its distinct runs of three words, A-Z in lower case. With
the shingles of every set in one order, the rarest first, two sets of that
similarity must share one among their first few, the prefix. Any common order
gives the same links, so a table of counters that all shingles are thrown into is
enough to tell frequent ones: its size doesn't grow with the documents, and only
prefixes are shuffled.

Sets of the same size and prefix form a group, whose prefix is shuffled once. The
members of all groups with a common shingle may be similar. Sizes, places of the
shingle and marks, which tell how many shingles two sets differ in at least, rule
nearly all other pairs out. Sizes and places do so even before pairs are formed, so
that shingles shared by chance don't travel on. Marks say little of large sets, whose
sketches grow with them and are compared next; what is left is compared on the full sets.

Thousands of similar sets must not all be paired with each other. So at first all
sets with a shingle meet only the one where it comes earliest, which has the fewest
rare shingles of its own, and each set is compared with the most similar of those it
met. Then, for each shingle, the sets outside its largest component take turns, in
each round sixteen times as many, to be compared with all that aren't connected to them.

Null and blank texts have an empty set and are linked with nothing. Repeated rows
get the same answer, and different texts of one id the links of all of them; extra
columns are ignored. Null ids form no links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.graphs import components
from quarry.llm.near import shingle_sets
from quarry.llm.words import find_words, mix, shingle_hashes, slices
from quarry.session import reliable_checkpoint

SHINGLE = 3
#: Least similarity of linked documents, in hundredths.
SIMILAR = 90
#: Counters of shingles, as a power of two; they are sent to all tasks with a byte each.
COUNTER_BITS = 22
#: Counters in a row while they are added up.
ROW = 1 << 16
#: Shingles found in more than this part of some groups' places are fewer than this; they are told by broadcast, not shuffled to one task.
FREQUENT = 100_000
#: Longs of a set's marks; each shingle flips one of their bits.
MARKS = 4
MARK_NAMES = [f"mark_{i}" for i in range(MARKS)]
#: Texts that a chosen one is compared with in one task.
BLOCK = 1000
#: Rows of ids, about 20 MB, that are sent to the texts; texts are shuffled to meet more of them.
SENT = 500_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, counts): how many shingles of a task fell on each counter, 255 at most."""
    total = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
    for batch in slices(batches, "text", 1 << 23):
        hashes, _ = shingle_hashes(find_words(batch.column("text"), lower=True), SHINGLE)
        total += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total)).astype(np.uint32)
    if total.any():
        rows = np.minimum(total, 255).astype(np.uint8).reshape(-1, min(ROW, len(total)))
        yield pa.record_batch([pa.array(range(len(rows)), pa.int32()), pa.array([row.tobytes() for row in rows])], ["part", "counts"])


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, classes): the sums of all tasks on a logarithmic scale."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype=np.uint8).astype(np.int64)
    classes = [np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8).tobytes() for total in sums.values()]
    yield pa.record_batch([pa.array(sums.keys(), pa.int32()), pa.array(classes, pa.binary())], ["part", "classes"])


def frequency_classes(docs: DataFrame) -> np.ndarray:
    """For each counter, how frequent the shingles on it are."""
    counts = docs.select("text").mapInArrow(_counted, "part int, counts binary")
    rows = counts.repartition("part").mapInArrow(_added_up, "part int, classes binary").collect()  # COUNTER_BITS sets their size
    classes = np.zeros(1 << COUNTER_BITS, dtype=np.uint8)
    for part, found in rows:
        classes[part * len(found):(part + 1) * len(found)] = np.frombuffer(found, dtype=np.uint8)
    return classes


def sum_keys(hashes: np.ndarray, first: np.ndarray) -> list[pa.Array]:
    """Two 64-bit keys for each set of hashes; together they stand for the set."""
    keys = []
    for salt in (1, 2):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(salt)))])
        keys.append(pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)))
    return keys


def marks(hashes: np.ndarray, first: np.ndarray) -> list[pa.Array]:
    """Bits that differ between two sets in at most as many places as the sets have different shingles."""
    bits, columns = np.uint64(1) << (hashes >> np.uint64(8) & np.uint64(63)), []
    for i in range(MARKS):
        flips = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(np.where(hashes % np.uint64(MARKS) == i, bits, np.uint64(0)))])
        columns.append(pa.array((flips[first[1:]] ^ flips[first[:-1]]).view(np.int64)))
    return columns


def sketches(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """Like marks, but a list of longs for each set, with half a bit to one bit for each shingle.

    The number of longs is a power of two; the two halves of a list, combined by XOR, are the sketch of half that length.
    """
    sizes = np.diff(first)
    longs = 1 << np.log2(np.maximum(sizes // 64, 1)).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(longs)])
    bit = (hashes >> np.uint64(16)).astype(np.int64) & np.repeat(64 * longs - 1, sizes)
    odd = np.bincount(np.repeat(64 * begins[:-1], sizes) + bit, minlength=64 * begins[-1]) & 1
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)))


def with_prefixes(docs: DataFrame) -> DataFrame:
    """(doc_id, size, set_a, set_b, lead_a, lead_b, prefix, sketch, mark_0...): each document's set and the rarest of its shingles."""
    classes = docs.sparkSession.sparkContext.broadcast(frequency_classes(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 21):
            hashes, first = shingle_sets(find_words(batch.column("text"), lower=True), SHINGLE)
            sizes = np.diff(first)
            whole = sum_keys(hashes, first)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((classes.value[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], owner))
            able = 100 * sizes >= SIMILAR * (sizes + 1)  # smaller sets have no similar one
            length = np.where(able, sizes - -(-SIMILAR * sizes // 100) + 1, 0)
            leading = hashes[order[np.arange(len(hashes)) - first[owner] < length[owner]]]
            begins = np.concatenate([[0], np.cumsum(length)])
            prefix = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(leading.view(np.int64)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), *whole, *sum_keys(leading, begins), prefix,
                                   sketches(hashes, first), *marks(hashes, first)],
                                  ["doc_id", "size", "set_a", "set_b", "lead_a", "lead_b", "prefix", "sketch", *MARK_NAMES])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, size long, set_a long, set_b long, lead_a long, lead_b long, prefix array<long>, sketch array<long>, "
             + ", ".join(f"{name} long" for name in MARK_NAMES))


def with_partners(places: DataFrame) -> DataFrame:
    """Places (shingle, at, size, n, ...) of groups that may be similar to another one with the shingle, or have members to compare."""
    reach = F.floor((100 + SIMILAR) * (F.col("size") - F.col("at")) / SIMILAR) - F.col("size")  # the largest set that can be similar
    by_size = Window.partitionBy("shingle").orderBy("size")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    found = places.withColumn("reach", reach).select(
        "*", F.min("size").over(before).alias("least"), F.max("reach").over(before).alias("most"), F.lead("size").over(by_size).alias("next"))
    smaller, larger = (F.col("least") <= F.col("reach")) & (F.col("most") >= F.col("size")), F.col("next") <= F.col("reach")
    members = (F.col("n") > 1) & (F.col("at") == 0)  # they have the whole prefix in common
    return found.filter(members | smaller | larger).select(*places.columns)


def grouped(sets: DataFrame) -> DataFrame:
    """(shingle, at, size, id, mark_0...): the sets that have a shingle of their prefix in common with others."""
    led = sets.filter(F.size("prefix") > 0)
    groups = reliable_checkpoint(led.groupBy("size", "lead_a", "lead_b")
                                 .agg(F.min(F.struct("id", "row")).alias("first"), F.count(F.lit(1)).alias("n")))
    members = (led.select("id", "size", "lead_a", "lead_b", *MARK_NAMES).join(groups, ["size", "lead_a", "lead_b"])
               .select(F.col("first.row").alias("group"), "id", *MARK_NAMES))
    places = (led.join(groups.select("first.row", "n"), "row")
              .select(F.col("row").alias("group"), F.col("n").cast("int").alias("n"), F.col("size").cast("int").alias("size"),
                      F.posexplode("prefix").alias("at", "shingle")))
    some = places.filter(F.pmod(F.xxhash64("group"), F.lit(16)) == 0)
    frequent = F.col("groups") * FREQUENT > F.lit(some.count())
    often = reliable_checkpoint(some.groupBy("shingle").agg(F.count(F.lit(1)).alias("groups")).filter((F.col("groups") > 1) & frequent).select("shingle"))
    seldom = with_partners(places.join(F.broadcast(often), "shingle", "left_anti"))
    shared = places.join(F.broadcast(often), "shingle", "left_semi").unionByName(seldom)
    return shared.join(members, "group").select("shingle", "at", "size", "id", *MARK_NAMES)


def similar(size: Column, other: Column, common: Column) -> Column:
    return 100 * common >= SIMILAR * (size + other - common)


def sent(ids: DataFrame) -> DataFrame:
    """Written rows, marked for broadcast if they are few."""
    return F.broadcast(ids) if ids.count() <= SENT else ids


def met(ones: DataFrame, others: DataFrame) -> DataFrame:
    """(one, own, id, root, apart, ...): sets of different components that may be similar by a common shingle."""
    ones = ones.select("shingle", F.col("id").alias("one"), F.col("root").alias("own"), F.col("size").alias("size_1"), F.col("at").alias("at_1"),
                       *(F.col(name).alias(f"{name}_1") for name in [*MARK_NAMES, "turn"] if name in ones.columns))
    apart = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(f"{name}_1"))) for name in MARK_NAMES), F.lit(0))
    common = F.least(F.col("size_1") - F.col("at_1"), F.col("size") - F.col("at"), F.floor((F.col("size_1") + F.col("size") - apart) / 2))
    return (ones.join(others, "shingle")
            .filter((F.col("root") != F.col("own")) & similar(F.col("size_1"), F.col("size"), common)).withColumn("apart", apart))


def closer(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The written pairs (one, own, id, root) that may be similar by their sketches."""
    sketched = sets.select("id", "size", "sketch")
    ones = sketched.join(sent(reliable_checkpoint(pairs.select(F.col("one").alias("id")).distinct())), "id").toDF("one", "size_1", "sketch_1")
    longs = F.least(F.size("sketch"), F.size("sketch_1"))

    def differing(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b)

    def folded(name: str) -> Column:
        halves = F.zip_with(F.slice(name, 1, longs), F.slice(name, longs + 1, longs), differing)
        return F.when(F.size(name) > longs, halves).otherwise(F.col(name))

    apart = F.aggregate(F.zip_with(folded("sketch"), folded("sketch_1"), differing), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    common = F.floor((F.col("size_1") + F.col("size") - apart) / 2)
    return reliable_checkpoint(sketched.join(sent(pairs), "id").join(ones, "one").filter(similar(F.col("size_1"), F.col("size"), common))
                               .select("one", "own", "id", "root").distinct())


def with_turns(places: DataFrame) -> DataFrame:
    """Places of shingles whose sets aren't all connected; those outside the largest component get a turn from 0 up to their number."""
    parts = places.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n"))
    whole = (parts.groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts"))
             .filter("parts > 1").select("shingle", F.col("main.root").alias("main"), (F.col("n") - F.col("main.n")).alias("n")))
    drawn = F.pmod(F.xxhash64("id", "shingle"), F.lit(1 << 30)) / (1 << 30) * F.col("n")
    return (places.join(whole, "shingle").withColumn("turn", F.when(F.col("root") != F.col("main"), drawn)).drop("main", "n", "root"))


def connect(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, root): the smallest id that similar sets lead to, for all but the smallest."""
    places = reliable_checkpoint(grouped(sets))
    rooted = places.withColumn("root", F.col("id"))
    earliest = rooted.groupBy("shingle").agg(F.min_by(F.struct("id", "root", "size", "at", *MARK_NAMES), F.struct("at", "id")).alias("one"))
    pairs = (met(earliest.select("shingle", "one.*"), rooted).groupBy("id", "root")
             .agg(F.min(F.struct("apart", "one", "own")).alias("best")).select("best.one", "best.own", "id", "root"))
    roots = components(verified(closer(reliable_checkpoint(pairs), sets), docs))

    def with_roots(rows: DataFrame) -> DataFrame:
        return rows.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))

    waiting = reliable_checkpoint(with_turns(with_roots(places)))
    last = waiting.agg(F.max("turn")).first()[0]
    begin, end = 0, 16
    while last is not None and begin <= last:
        now = with_roots(waiting.filter(F.col("turn").isNull() | (F.col("turn") >= begin)))
        later = F.col("turn").isNull() | (F.col("turn") >= end) | (F.struct("turn", "id") > F.struct("turn_1", "one"))
        pairs = closer(reliable_checkpoint(met(now.filter(F.col("turn") < end), now).filter(later).select("one", "own", "id", "root").distinct()), sets)
        if not pairs.isEmpty():
            joined = components(verified(pairs, docs)).select(F.col("node").alias("root"), F.col("root").alias("new"))
            moved = roots.join(joined, "root", "left").select("node", F.coalesce("new", "root").alias("root"))
            roots = reliable_checkpoint(moved.unionByName(joined.select(F.col("root").alias("node"), F.col("new").alias("root"))))
        begin, end = end, end * 16
    return roots.withColumnRenamed("node", "id")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b): components joined by a chosen text and one of those that follow it."""
    key, held = None, []
    for batch in slices(batches, "text", 1 << 21):
        hashes, first = shingle_sets(find_words(batch.column("text"), lower=True), SHINGLE)
        own, root, leads = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("own", "root", "leads"))
        keys = list(zip(batch.column("one").to_pylist(), batch.column("block").to_pylist()))
        begins = np.flatnonzero(np.concatenate([[True], leads[1:] | leads[:-1]])).tolist()
        links = set()
        for begin, end in zip(begins, [*begins[1:], len(leads)]):
            if leads[begin]:
                held = [*held, hashes[first[begin]:first[begin + 1]]] if key == keys[begin] else [hashes[first[begin]:first[begin + 1]]]
                key = keys[begin]
                continue
            others, at = hashes[first[begin]:first[end]], first[begin:end] - first[begin]
            sizes = np.diff(first[begin:end + 1])
            for one in held:
                place = np.minimum(np.searchsorted(one, others), len(one) - 1)
                common = np.add.reduceat(one[place] == others, at, dtype=np.int64)
                near = 100 * common >= SIMILAR * (sizes + len(one) - common)
                links.update(zip(own[begin:end][near].tolist(), root[begin:end][near].tolist()))
        yield pa.record_batch([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The components (a, b) of the pairs (one, own, id, root) whose full sets are similar."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    blocks = pairs.groupBy("one").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    others = pairs.join(blocks, "one").select("one", F.pmod(F.xxhash64("id"), "blocks").alias("block"), F.lit(False).alias("leads"), "id", "own", "root")
    none = F.lit(None).cast("long")
    ones = blocks.select("one", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("leads"),
                         F.col("one").alias("id"), none.alias("own"), none.alias("root"))
    return (texts.join(sent(reliable_checkpoint(ones.unionByName(others))), "id").repartition("one", "block")
            .sortWithinPartitions("one", "block", F.col("leads").desc())
            .select("one", "block", "leads", "own", "root", "text").mapInArrow(_compared, "a long, b long"))


def join_similar(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that similar documents lead to."""
    found = reliable_checkpoint(with_prefixes(docs).withColumn("row", F.monotonically_increasing_id()))
    equal = reliable_checkpoint(
        found.filter("size > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "row")).alias("first"))
        .select("set_a", "set_b", "first.row", F.col("first.doc_id").alias("first_id")))
    sets = found.join(equal.select("row"), "row", "left_semi").withColumnRenamed("doc_id", "id")
    roots = connect(sets, docs)
    answers = (equal.join(roots.withColumnRenamed("id", "first_id"), "first_id", "left")
               .select("set_a", "set_b", F.coalesce("root", "first_id").alias("component_id")))
    linked = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    return (found.select("doc_id", "size", "set_a", "set_b").join(answers, ["set_a", "set_b"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
