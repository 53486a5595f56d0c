"""Merkle manifest of a documents table, and proofs that single documents are unchanged.

Each document is a leaf, a digest of its fields. Within a source, ordered by id,
every 16 neighbours become the digest of their digests, level by level, until one
is left; the sources' last digests, ordered by source, are joined likewise into
the root. Every level is stored as rows that link to their parent.

A recursive query then climbs from each leaf to the root, appends the siblings it
meets and folds the digest found now with them. Up to 16 neighbours have all
siblings but their own in common, so they climb as one row. A node near the root
is met by all leaves below it; it is stored in copies, each for CLIMBERS rows at
most on average, so no task has to meet them all.

Null fields count as such, and texts of any length as whole texts. Repeated rows
are leaves of their own, rows of one id in the order of their digests. Extra
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.series import ranged_positions
from quarry.session import reliable_checkpoint

FANOUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Rows that one copy of a node serves.
CLIMBERS = 4096
#: The tree over the sources' last digests; the others are numbered from 0.
_TOP = -1


def digest(parts: Column) -> Column:
    """SHA-256 of an array of strings, written one after the other."""
    return F.sha2(F.array_join(parts, "").cast("binary"), 256)


def leaf(fields: list[Column]) -> Column:
    """The digest of a document: each value with its length in bytes, or a dash for null."""
    texts = [field.cast("string") for field in fields]
    return digest(F.array(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                            for t in texts)))


def _levels(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """All levels above ``nodes`` (tree, level, place, size, hash, climbers, ...), and that one first."""
    levels = [nodes]
    while largest > 1:
        largest = -(-largest // FANOUT)
        kept = [name for name in ("doc_id", "found") if name in levels[-1].columns]  # of the leaves
        run = F.sort_array(F.collect_list(F.struct("place", "hash", *kept)))
        grown = (levels[-1].filter("size > 1")
                 .groupBy("tree", "level", F.floor(F.col("place") / FANOUT).alias("up"), F.ceil(F.col("size") / FANOUT).alias("size"))
                 .agg(run.alias("run"), F.sum("climbers").alias("climbers"))
                 .select("tree", (F.col("level") + 1).alias("level"), F.col("up").alias("place"), "size",
                         digest(F.col("run.hash")).alias("hash"), "climbers", F.col("run.hash").alias("children"),
                         *(F.col(f"run.{name}").alias(f"{name}s") for name in kept)))
        levels.append(reliable_checkpoint(grown))
    return levels


def _fold(children: Column, slot: Column, own: Column) -> Column:
    """The digest of a run of nodes in which the one at ``slot`` has the digest ``own``."""
    return digest(F.transform(children, lambda child, i: F.when(i == slot, own).otherwise(child)))


#: Digests travel as bytes, and are written out where they are hashed.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT tree, place, folded, X'' AS siblings, up_tree, up_level, up_place, slot, copies FROM {starts}
  UNION ALL
  SELECT c.tree, c.place,
         transform(c.folded, own -> unhex(sha2(array_join(
           transform(n.children, (child, i) -> if(i = c.slot, lower(hex(own)), child)), ''), 256))),
         concat(c.siblings, unhex(array_join(filter(n.children, (child, i) -> i != c.slot), ''))),
         n.up_tree, n.up_level, n.up_place, n.slot, n.copies
  FROM climb c JOIN {nodes} n
    ON n.tree = c.up_tree AND n.level = c.up_level AND n.place = c.up_place
   AND n.copy = pmod(xxhash64(c.tree, c.place), c.copies)
)
SELECT tree, place, folded, siblings FROM climb WHERE up_tree IS NULL
"""


def verify(docs: DataFrame, found: Column) -> DataFrame:
    """Check the digests ``found`` now against the manifest of ``docs``.

    Returns for every row doc_id, leaf, subroot (of its source), root, proof_sha256 (digest of all siblings up to the
    root), folded_root (what the digest found leads to) and verified (whether that is the root).
    """
    spark = docs.sparkSession
    leaves = reliable_checkpoint(docs.select("doc_id", "source", leaf([F.col(name) for name in FIELDS]).alias("hash"), found.alias("found")))
    sources = ranged_positions(leaves.groupBy("source").agg(F.count(F.lit(1)).alias("documents")), [], ["source"], "place")
    sources = reliable_checkpoint(sources.select(F.col("source").alias("__source"), F.col("place").alias("tree"), "documents", F.col("size").alias("trees")))
    largest, trees = sources.agg(F.max("documents"), F.count(F.lit(1))).first()
    placed = ranged_positions(leaves, ["source"], ["doc_id", "hash", "found"], "place")
    bottom = reliable_checkpoint(
        placed.join(sources, F.col("source").eqNullSafe(F.col("__source")))
        .select("tree", F.lit(0).alias("level"), "place", "size", "hash", F.lit(1 / FANOUT).alias("climbers"), "doc_id", "found"))
    levels = _levels(bottom, largest or 0)
    tops = reduce(DataFrame.unionByName, [level.filter("size = 1").select("tree", "hash", "climbers") for level in levels])
    over = tops.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
                       F.lit(trees).cast("long").alias("size"), "hash", "climbers")
    over = _levels(reliable_checkpoint(over), trees)
    root = over[-1].select("hash").scalar()

    # Each node's link: the run above it, its place there, and the number of copies of that run.
    in_top, alone = F.col("tree") == _TOP, F.col("size") == 1
    last = in_top & alone | alone & F.lit(trees == 1)
    at = F.when(alone & ~in_top, F.col("tree")).otherwise(F.col("place"))
    link = {"up_tree": F.when(~last, F.when(alone, F.lit(_TOP)).otherwise(F.col("tree"))),
            "up_level": F.when(~last, F.when(alone, F.lit(1)).otherwise(F.col("level") + 1)),
            "up_place": F.when(~last, F.floor(at / FANOUT)), "slot": F.when(~last, (at % FANOUT).cast("int"))}
    runs = levels[1:] + over[1:]
    columns = ["tree", "level", "place", "size", "children", F.ceil(F.col("climbers") / CLIMBERS).alias("own_copies")]
    empty = bottom.select("tree", "level", "place", "size", F.array("hash").alias("children"), F.lit(1).cast("long").alias("own_copies")).limit(0)
    nodes = reliable_checkpoint(reduce(DataFrame.unionByName, [run.select(*columns) for run in runs], empty).withColumns(link))
    copies = nodes.select(F.col("tree").alias("up_tree"), F.col("level").alias("up_level"), F.col("place").alias("up_place"),
                          F.col("own_copies").alias("copies"))
    linked = reliable_checkpoint(nodes.join(copies, ["up_tree", "up_level", "up_place"], "left")
                                 .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("own_copies") - 1))))

    # Leaves of one run start together, each folded with its own siblings; a source's only leaf starts alone.
    starts = bottom.filter("size = 1").select("tree", "level", "place", "size", F.array("hash").alias("leaves"),
                                              F.array("doc_id").alias("doc_ids"), F.array("found").alias("folded"))
    if len(levels) > 1:
        folded = F.transform("founds", lambda own, i: _fold(F.col("children"), i, own))
        starts = starts.unionByName(levels[1].select("tree", "level", "place", "size", F.col("children").alias("leaves"),
                                                     "doc_ids", folded.alias("folded")))
    starts = starts.withColumn("folded", F.transform("folded", F.unhex))
    climbers = starts.select("tree", "level", "place", "size", "folded").withColumns(link).join(copies, ["up_tree", "up_level", "up_place"], "left")
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # the climb has as many rows as there are runs of leaves
    try:
        climbed = reliable_checkpoint(spark.sql(CLIMB, starts=climbers, nodes=linked))
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)
    proofs = (starts.select("tree", "place", "doc_ids", "leaves").join(climbed, ["tree", "place"])
              .join(tops.select("tree", F.col("hash").alias("subroot")), "tree")
              .select("*", F.posexplode("doc_ids").alias("i", "doc_id")))
    beside = F.array_join(F.filter("leaves", lambda _, i: i != F.col("i")), "")
    folded_root = F.lower(F.hex(F.get("folded", F.col("i"))))
    return proofs.select("doc_id", F.get("leaves", F.col("i")).alias("leaf"), "subroot", root.alias("root"),
                         F.sha2(F.concat(beside, F.lower(F.hex("siblings"))).cast("binary"), 256).alias("proof_sha256"),
                         folded_root.alias("folded_root"), (folded_root == root).alias("verified"))
