"""Exact k nearest neighbours in Euclidean space without comparing every pair.

A k-d tree cuts space into leaves of about equally many reference points. Its
cuts come from a bounded sample, and every node knows the smallest box around its
points. A query is first compared with its own leaf. The k-th distance found there
then rules out all leaves whose boxes are further away, so two searches settle
every query, wherever it lies and however many dimensions there are.

Ties in distance are broken by the smaller reference id, so of equal reference
points only the k smallest ids can be neighbours, and only those are kept.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import reliable_checkpoint

#: Reference points in a leaf, as long as the tree may grow.
LEAF_POINTS = 1024
#: Sampled points for each leaf, and coordinates in the whole sample; they bound the tree.
SAMPLED, SAMPLE_VALUES = 16, 1 << 22
#: Queries that one task compares with a leaf.
QUERIES = 20_000


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


class SpaceTree:
    """A complete binary tree of cuts. Node i has the children 2i + 1 and 2i + 2; the leaves come last."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.inner = depth, 2**depth - 1
        self.axis, self.cut = np.zeros(self.inner, dtype=np.int64), np.full(self.inner, np.inf)
        parts = deque([sample])
        for node in range(self.inner):
            part = parts.popleft()
            below = np.ones(len(part), dtype=bool)
            spread = np.ptp(part, axis=0) if len(part) else np.zeros(1)
            if spread.max() > 0:
                values = part[:, spread.argmax()]
                middle = np.median(values)
                self.axis[node], self.cut[node] = spread.argmax(), middle if middle < values.max() else values[values < middle].max()
                below = values <= self.cut[node]
            parts.extend([part[below], part[~below]])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - self.inner

    def set_boxes(self, leaves: list[tuple[int, int, list[float], list[float]]], dims: int) -> None:
        """Take (leaf, points, lowest, highest) of the leaves with points, and derive the nodes above."""
        nodes = 2 * self.inner + 1
        self.points = np.zeros(nodes, dtype=np.int64)
        self.low, self.high = np.full((nodes, dims), np.inf), np.full((nodes, dims), -np.inf)
        for leaf, points, low, high in leaves:
            at = self.inner + leaf
            self.points[at], self.low[at], self.high[at] = points, low, high
        for node in reversed(range(self.inner)):
            left, right = 2 * node + 1, 2 * node + 2
            self.points[node] = self.points[left] + self.points[right]
            self.low[node] = np.minimum(self.low[left], self.low[right])
            self.high[node] = np.maximum(self.high[left], self.high[right])

    def home(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The first and last leaf under the lowest node around each point that holds at least ``k`` reference points."""
        node, up = self.leaf_of(points) + self.inner, np.zeros(len(points), dtype=np.int64)
        while (low := (self.points[node] < k) & (node > 0)).any():
            node, up = np.where(low, (node - 1) // 2, node), up + low
        return (node + 1) * 2**up - 1 - self.inner, (node + 2) * 2**up - 2 - self.inner

    def within(self, points: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, places of points) for the leaves whose box is at most ``reach`` away."""
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, at = waiting.pop()
            gap = np.maximum(np.maximum(self.low[node] - points[at], points[at] - self.high[node]), 0)
            at = at[np.sqrt((gap**2).sum(axis=1)) <= reach[at]]
            if not len(at):
                continue
            if node >= self.inner:
                yield node - self.inner, at
            else:
                waiting += [(2 * node + 1, at), (2 * node + 2, at)]


def _nearest(query_id: str, ref_id: str, carry: list[str], dims: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares some queries of a leaf with its reference points."""
    def run(queries: pa.Table, refs: pa.Table) -> pa.Table:
        refs = refs.take(pc.sort_indices(refs[ref_id]))
        asked, known = _matrix(queries["__qv"], dims), _matrix(refs["__rv"], dims)
        picked = [(np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0),)]
        step = max(1, (1 << 21) // max(1, len(known)))
        for begin in range(0, len(asked) if len(known) else 0, step):
            part = asked[begin:begin + step]
            dist = np.zeros((len(part), len(known)))
            for i in range(dims):
                dist += (part[:, i, None] - known[None, :, i])**2
            dist = np.sqrt(dist)
            most = min(k, len(known)) - 1
            row, col = np.nonzero(dist <= np.partition(dist, most, axis=1)[:, most:most + 1])
            order = np.lexsort((col, dist[row, col], row))
            row, col = row[order], col[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            picked.append((row[best] + begin, col[best], dist[row[best], col[best]]))
        row, col, dist = (np.concatenate(found) for found in zip(*picked))
        return pa.table([queries[query_id].take(pa.array(row)), *(refs[name].take(pa.array(col)) for name in (ref_id, *carry)), pa.array(dist)],
                        [query_id, ref_id, *carry, "dist"])

    return run


def knn_join(query: DataFrame, ref: DataFrame, query_id: str, ref_id: str, dims: list[str], k: int,
             carry: list[str] | None = None, cell_dims: list[str] | None = None) -> DataFrame:
    """The ``k`` nearest reference rows of every query row.

    Returns query_id, ref_id, rank (1..k), dist and the ``carry`` columns of
    the reference row. Rows with a coordinate that is NULL or not finite take no part.

    In many dimensions, pass ``cell_dims``: columns (on both sides) holding
    an orthonormal projection of ``dims``, such as leading principal
    components. The tree then cuts the projection; since a projected
    distance never exceeds the full one, the answers stay exact.
    """
    carry = carry or []
    cell_dims = cell_dims or dims
    d = len(cell_dims)

    # Coordinates travel as array columns, so the plan stays small however many dimensions there are.
    def packed(df, id_col, extra, vec, cvec):
        arr = F.array(*[F.col(c).cast("double") for c in dims])
        carr = F.array(*[F.col(c).cast("double") for c in cell_dims])
        out = df.select(id_col, *extra, arr.alias(vec), carr.alias(cvec))
        return out.filter(F.forall(F.concat(vec, cvec), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))

    twin = Window.partitionBy("__rv").orderBy(ref_id)  # tasks drop all but k rows of a point before the shuffle
    r = reliable_checkpoint(packed(ref, ref_id, carry, "__rv", "__rc").withColumn("__twin", F.row_number().over(twin))
                            .filter(F.col("__twin") <= k).drop("__twin"))
    q = reliable_checkpoint(packed(query, query_id, [], "__qv", "__qc"))
    n = r.count()
    depth = max(0, min(math.ceil(math.log2(max(1, n) / LEAF_POINTS)), int(math.log2(SAMPLE_VALUES / (SAMPLED * d)))))
    sample = r.select("__rc").sample(min(1.0, SAMPLED * 2**depth / max(1, n)), seed=1).toArrow()
    tree = SpaceTree(_matrix(sample["__rc"], d), depth)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("__leaf", pa.array(tree.leaf_of(_matrix(batch.column("__rc"), d))))

    leaf = T.StructField("__leaf", T.LongType())
    r = reliable_checkpoint(r.mapInArrow(placed, T.StructType([*r.schema.fields, leaf])))
    ends = [F.array(*(end(F.col("__rc")[i]) for i in range(d))) for end in (F.min, F.max)]
    tree.set_boxes(r.groupBy("__leaf").agg(F.count(F.lit(1)), *ends).collect(), d)  # a row for each leaf
    shared = query.sparkSession.sparkContext.broadcast(tree)
    id_and_point = [q.schema[query_id], q.schema["__qv"]]

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the leaves of its home, or with all others in reach once a distance is known."""
        for batch in batches:
            points = _matrix(batch.column("__qc"), d)
            first, last = shared.value.home(points, k)
            if "__reach" in batch.schema.names:
                reach = batch.column("__reach").to_numpy()
                slack = 1e-9 * (reach + np.abs(points).max(axis=1, initial=0))  # for rounding in projections
                visits = ((at, node) for node, at in shared.value.within(points, reach + slack))
                visits = ((at[(node < first[at]) | (node > last[at])], node) for at, node in visits)
            else:
                visits = ((np.flatnonzero((first <= node) & (node <= last)), node)
                          for node in np.unique(np.concatenate([np.arange(a, b + 1) for a, b in set(zip(first.tolist(), last.tolist()))] or [first])))
            for at, node in visits:
                if len(at):
                    yield pa.record_batch([batch.column(query_id).take(pa.array(at)), batch.column("__qv").take(pa.array(at)),
                                           pa.array(np.full(len(at), node))], [query_id, "__qv", "__leaf"])

    def search(queries: DataFrame) -> DataFrame:
        asked = reliable_checkpoint(queries.mapInArrow(probes, T.StructType([*id_and_point, leaf])))
        slots = F.broadcast(asked.groupBy("__leaf").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("__slots")))  # a row for each leaf
        left = asked.join(slots, "__leaf").withColumn("__slot", F.pmod(F.xxhash64(query_id), "__slots")).drop("__slots")
        right = r.join(slots, "__leaf").withColumn("__slot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__slots") - 1))).drop("__slots")
        return (left.groupBy("__leaf", "__slot").cogroup(right.groupBy("__leaf", "__slot"))
                .applyInArrow(_nearest(query_id, ref_id, carry, len(dims), k),
                              T.StructType([q.schema[query_id], *(r.schema[name] for name in (ref_id, *carry)), T.StructField("dist", T.DoubleType())])))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy(query_id).orderBy("dist", ref_id)
        return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                .select(query_id, ref_id, "rank", "dist", *carry))

    found = best(search(q))
    if depth:
        found = reliable_checkpoint(found)
        reach = found.groupBy(query_id).agg(F.max("dist").alias("__reach"))
        found = best(found.drop("rank").unionByName(search(q.join(reach, query_id))))
    return found


def knn_vote(neighbours: DataFrame, query_id: str, label: str) -> DataFrame:
    """Majority label among each query's neighbours; a tied vote goes to the smallest label."""
    votes = neighbours.groupBy(query_id, label).agg(F.count(F.lit(1)).alias("__v"))
    # Largest vote count first, then the smallest label: max over (count, -label order)
    # is taken as min over (-count, label).
    best = votes.groupBy(query_id).agg(F.min(F.struct((-F.col("__v")).alias("nv"), F.col(label).alias("l"))).alias("__b"))
    return best.select(query_id, F.col("__b.l").alias("predicted"))
