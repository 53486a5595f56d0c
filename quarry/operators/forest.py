"""Random forests whose trees may be deep.

Every tree sees each training row as often as a Poisson draw says and chooses
each cut among a random part of the features, by Gini impurity. Nodes with many
rows are cut by counts that all tasks add up. The rows of a smaller node go to
one task, which grows everything below it. Draws come from seeded hashes, so the
trees are the same wherever their nodes are cut.

Features are compared by bins: one for each value, or 256 quantile ranges of a
feature with more values. A finished forest is bounded by its depth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import reliable_checkpoint

BINS = 256
#: Values of a feature that are counted one by one to find its bins; of more values, quantiles are taken.
VALUES = 10_000
#: Training rows of a node that one task takes over.
NODE_ROWS = 1 << 20
#: Rows that one task deals to trees or predicts.
TASK_ROWS = 20_000
#: Upper ends of the hashes that stand for 0, 1, 2, ... draws of a row (Poisson with mean 1).
DRAWS = np.array([2.0**64 * sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) for n in range(12)]).astype(np.uint64)
#: The value of an inner node is the last bin that goes left, that of a leaf (feature -1) its label.
NODE = "tree int, node int, feature int, value int"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _salt(*numbers: int) -> np.uint64:
    salt = np.zeros(1, dtype=np.uint64)
    for number in numbers:
        salt = _mixed(salt + np.uint64(number % 2**64) + np.uint64(0x9E3779B97F4A7C15))
    return salt[0]


def offered(nodes: np.ndarray, features: int, salt: np.uint64) -> np.ndarray:
    """Which features each node may use: the root of their number, rounded up, at random."""
    drawn = _mixed(_mixed(nodes.astype(np.uint64) + salt)[:, None] + np.arange(features, dtype=np.uint64))
    return drawn.argsort(axis=1).argsort(axis=1) < math.ceil(math.sqrt(features))


def best_cuts(place: np.ndarray, value: np.ndarray, label: np.ndarray, weight: np.ndarray,
              places: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, how much purer its rows get by their best cut, and the last value below that cut.

    With the squares of a side's label counts summed up, a side is as pure as this sum over
    its rows. The sums change by one term with each row that moves from right to left.
    """
    gain, cut = np.zeros(places), np.zeros(places, dtype=np.int64)
    if not len(place):
        return gain, cut
    order = np.argsort(place * BINS + value, kind="stable")
    place, value, label, weight = place[order], value[order], label[order], weight[order]
    kind = place * (int(label.max()) + 1) + label
    by_kind = np.argsort(kind, kind="stable")
    sums, ends = np.cumsum(weight[by_kind]), np.flatnonzero(np.diff(kind[by_kind], append=-1))
    total, length = np.diff(sums[ends], prepend=0), np.diff(ends, prepend=-1)
    left_alike, alike = np.empty_like(sums), np.empty_like(sums)
    left_alike[by_kind] = sums - np.repeat(sums[ends] - total, length)
    alike[by_kind] = np.repeat(total, length)

    last = np.flatnonzero(np.diff(place, append=-1))
    at = np.flatnonzero((np.diff(value) != 0) & (np.diff(place) == 0))
    if not len(at):
        return gain, cut
    which = np.searchsorted(last, at)

    def running(term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of a place's rows up to each possible cut, and of all its rows."""
        sums = np.cumsum(term)
        whole = np.diff(sums[last], prepend=0)
        return sums[at] - (sums[last] - whole)[which], whole[which]

    left, rows = running(weight)
    left_squares, squares = running(weight * (2 * left_alike - weight))
    shared, _ = running(weight * alike)
    found = left_squares / left + (squares - 2 * shared + left_squares) / (rows - left) - squares / rows
    found[found <= 1e-9 * rows] = 0
    begin = np.flatnonzero(np.diff(which, prepend=-1))
    best = np.maximum.reduceat(found, begin)
    first = np.flatnonzero(found == np.repeat(best, np.diff(begin, append=len(at))))
    first = first[np.diff(which[first], prepend=-1) != 0]
    gain[place[at[begin]]], cut[place[at[first]]] = best, value[at[first]]
    return gain, cut


def most_common(place: np.ndarray, label: np.ndarray, weight: np.ndarray, places: int) -> np.ndarray:
    """The label with most weight at each place; of equal ones the first."""
    kinds, kind = np.unique(place * (int(label.max(initial=0)) + 1) + label, return_inverse=True)
    at, name = np.divmod(kinds, int(label.max(initial=0)) + 1)
    order = np.lexsort((-name, np.bincount(kind, weight, len(kinds)), at))
    found = np.full(places, -1)
    found[at[order]] = name[order]  # the last one at a place stays
    return found


def grow(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, node: int, depth: int, salt: np.uint64) -> Iterator[tuple]:
    """All nodes from ``node`` down, level by level: (nodes, features, values)."""
    nodes, place = np.array([node]), np.zeros(len(label), dtype=np.int64)
    while len(nodes):
        gains, cuts = np.zeros((bins.shape[1], len(nodes))), np.zeros((bins.shape[1], len(nodes)), dtype=np.int64)
        if int(nodes[0] + 1).bit_length() <= depth:
            for i, use in enumerate(offered(nodes, bins.shape[1], salt).T):
                at = np.flatnonzero(use[place])
                gains[i], cuts[i] = best_cuts(place[at], bins[at, i], label[at], weight[at], len(nodes))
        feature = gains.argmax(axis=0)
        cut, inner = cuts[feature, np.arange(len(nodes))], gains.max(axis=0) > 0
        on = inner[place]
        names = most_common(place[~on], label[~on], weight[~on], len(nodes))
        yield nodes, np.where(inner, feature, -1), np.where(inner, cut, names)
        bins, label, weight, place = bins[on], label[on], weight[on], place[on]
        right = bins[np.arange(len(place)), feature[place]] > cut[place]
        place = 2 * (np.cumsum(inner) - 1)[place] + right
        nodes = (2 * nodes[inner][:, None] + [1, 2]).ravel()


class Trees:
    """The nodes of all trees as arrays. Node i has the children 2i + 1 and 2i + 2; unknown ones have the feature -2."""

    def __init__(self, trees: int):
        self.feature, self.value = np.full((trees, 1), -2, dtype=np.int16), np.full((trees, 1), -1, dtype=np.int32)

    def add(self, found: pa.Table) -> None:
        tree, node, feature, value = (found[name].to_numpy() for name in ("tree", "node", "feature", "value"))
        size = max(int(node.max(initial=0)) + 1, 2 * int(node[feature >= 0].max(initial=-1)) + 3, self.feature.shape[1])
        room = ((0, 0), (0, size - self.feature.shape[1]))
        self.feature, self.value = np.pad(self.feature, room, constant_values=-2), np.pad(self.value, room, constant_values=-1)
        self.feature[tree, node], self.value[tree, node] = feature, value

    def node_of(self, tree: int, bins: np.ndarray) -> np.ndarray:
        """The lowest known node of a tree for each row."""
        feature, value = self.feature[tree], self.value[tree]
        node, at = np.zeros(len(bins), dtype=np.int64), np.arange(len(bins))
        while len(at := at[feature[node[at]] >= 0]):
            here = node[at]
            node[at] = 2 * here + 1 + (bins[at, feature[here]] > value[here])
        return node


def cut_points(df: DataFrame, features: list[str], bins: int = BINS) -> list[np.ndarray]:
    """Where the bins of each feature meet: between all its values, or so that bins hold about equally many rows."""
    out = []
    for name in features:
        counts = df.groupBy(name).count().limit(VALUES + 1).collect()
        if len(counts) > VALUES:
            counts = [(value, 1) for value in df.approxQuantile(name, [i / (4 * bins) for i in range(4 * bins + 1)], 0.2 / bins)]
        values, at = np.unique(np.array([value for value, _ in counts], dtype=float), return_inverse=True)
        ends = np.cumsum(np.bincount(at, [count for _, count in counts], len(values)))
        cuts = (values[:-1] + values[1:]) / 2
        if len(values) > bins:
            size = aim = ends[-1] / bins
            near = []
            for cut, before, after in zip(cuts, ends, ends[1:]):
                if abs(before - aim) < abs(after - aim):
                    near.append(cut)
                    aim += size
            cuts = np.array(near)
        out.append(cuts)
    return out


def _binned(batch: pa.RecordBatch, features: list[str], points: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(cuts, batch.column(name).to_numpy(zero_copy_only=False)).astype(np.uint8)
                     for name, cuts in zip(features, points)], axis=1)


def _table(schema: str, *columns) -> pa.Table:
    """Columns of numbers under the names and types of ``schema``; single numbers repeat."""
    kinds = {"int": np.int32, "long": np.int64}
    return pa.table({name: np.ascontiguousarray(column, dtype=kinds[kind]) for (name, kind), column in
                     zip((field.split() for field in schema.split(", ")), np.broadcast_arrays(*columns))})


def fit_trees(train: DataFrame, names: pa.Array, label: str, features: list[str], points: list[np.ndarray],
              trees: int, depth: int, seed: int) -> Trees:
    """Fit a forest on ``train``, whose column ``__drawn`` holds a hash of each row."""
    packed = np.dtype([("bins", np.uint8, (len(features),)), ("label", np.int32), ("weight", np.uint8)])
    salts = [_salt(seed, tree) for tree in range(trees)]

    def dealt(batches: Iterator[pa.RecordBatch], known: Trees) -> Iterator[tuple[int, int, np.ndarray]]:
        """(tree, node, rows): the rows drawn for each tree by their lowest known node, unless it is a leaf."""
        for batch in batches:
            every = np.zeros(batch.num_rows, dtype=packed)
            every["bins"], every["label"] = _binned(batch, features, points), pc.index_in(batch.column(label), names).to_numpy()
            hashes = batch.column("__drawn").to_numpy().view(np.uint64)
            for tree in range(trees):
                every["weight"] = np.searchsorted(DRAWS, _mixed(hashes + salts[tree]), side="right")
                part = every[every["weight"] > 0]
                node = known.node_of(tree, part["bins"])
                for one in np.unique(node[known.feature[tree, node] == -2]):
                    yield tree, int(one), part[node == one]

    counts_of = "tree int, node int, feature int, label int, bin int, weight long"

    def cut_large(rows: DataFrame, known: Trees, large: set[tuple[int, int]]) -> pa.Table:
        """Cut nodes by the number of draws for each bin and label. Adds the draws that go left and right."""
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree, node, part in dealt(batches, known):
                for i in range(len(features)) if (tree, node) in large else ():
                    keys, key = np.unique(part["label"].astype(np.int64) * BINS + part["bins"][:, i], return_inverse=True)
                    yield from _table(counts_of, tree, node, i, keys // BINS, keys % BINS, np.bincount(key, part["weight"])).to_batches()

        def halved(counts: pa.Table) -> pa.Table:
            tree, node = counts["tree"][0].as_py(), counts["node"][0].as_py()
            feature, name, value, weight = (counts[column].to_numpy().astype(np.int64) for column in ("feature", "label", "bin", "weight"))
            place, best = np.zeros(len(name), dtype=np.int64), (0.0, -1, 0)
            usable = offered(np.array([node]), len(features), salts[tree])[0] & ((node + 1).bit_length() <= depth)
            for i in np.flatnonzero(usable):
                at = feature == i
                gain, cut = best_cuts(place[at], value[at], name[at], weight[at], 1)
                best = max(best, (gain[0], i, cut[0]), key=lambda found: found[0])
            _, i, cut = best
            if i < 0:
                cut = most_common(place, name, weight, 1)[0]
            left, right = (weight[(feature == i) & side].sum() for side in (value <= cut, value > cut))
            return _table(f"{NODE}, left long, right long", [tree], node, i, cut, left, right)

        return (rows.mapInArrow(counted, counts_of).groupBy("tree", "node", "feature", "label", "bin").agg(F.sum("weight").alias("weight"))
                .groupBy("tree", "node").applyInArrow(halved, f"{NODE}, left long, right long").toArrow())  # a row for each node

    found, rows = Trees(trees), train.count()
    large = {(tree, 0) for tree in range(trees)} if rows > NODE_ROWS else set()
    while large:
        cut = cut_large(train, found, large)
        found.add(cut)
        large = {(row["tree"], 2 * row["node"] + child) for row in cut.to_pylist()
                 for child, side in ((1, "left"), (2, "right")) if row[side] > NODE_ROWS}

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, node, part = zip(*dealt([batch], found)) if batch.num_rows else ((), (), ())
            yield pa.record_batch([pa.array(tree, pa.int32()), pa.array(node, pa.int32()), pa.array([one.tobytes() for one in part], pa.binary())],
                                  ["tree", "node", "part"])

    def grown(table: pa.Table) -> pa.Table:
        tree, node = table["tree"][0].as_py(), table["node"][0].as_py()
        part = np.frombuffer(b"".join(table["part"].to_pylist()), dtype=packed)
        levels = grow(part["bins"], part["label"].astype(np.int64), part["weight"].astype(np.int64), node, depth, salts[tree])
        return _table(NODE, tree, *(np.concatenate(column) for column in zip(*levels)))

    dealt_rows = train.mapInArrow(parts, "tree int, node int, part binary").repartition(2 * trees, "tree", "node")
    found.add(dealt_rows.groupBy("tree", "node").applyInArrow(grown, NODE).toArrow())  # at most 2**(depth + 1) rows for each tree
    return found


def forest_predict(train: DataFrame, query: DataFrame, query_id: str, label: str, features: list[str],
                   trees: int = 100, depth: int = 15, seed: int = 42) -> DataFrame:
    """The label that most trees of a forest fitted on ``train`` give to each query row (query_id, predicted).

    A tied vote goes to the smallest label. Labels and features must not be NULL.
    """
    rows = reliable_checkpoint(train.select(F.xxhash64(F.lit(seed), *train.columns).alias("__drawn"), label, *features))
    names = pa.array(sorted(row[0] for row in rows.select(label).distinct().collect()), pa.string())  # a row for each class
    points = cut_points(rows, features)
    rows = rows.repartition(rows.count() // TASK_ROWS + 1, "__drawn")
    shared = query.sparkSession.sparkContext.broadcast(fit_trees(rows, names, label, features, points, trees, depth, seed))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, forest = _binned(batch, features, points), shared.value
            votes = np.stack([forest.value[tree, forest.node_of(tree, bins)] for tree in range(trees)], axis=1)
            places = np.repeat(np.arange(len(bins)), trees)
            found = most_common(places, votes.ravel() + 1, votes.ravel() >= 0, len(bins)) - 1  # a tree without rows has no vote
            yield pa.record_batch([batch.column(query_id), names.take(pa.array(found, mask=found < 0))], [query_id, "predicted"])

    asked = query.select(query_id, *features)
    return (asked.repartition(asked.count() // TASK_ROWS + 1, query_id)
            .mapInArrow(voted, T.StructType([query.schema[query_id], T.StructField("predicted", T.StringType())])))
