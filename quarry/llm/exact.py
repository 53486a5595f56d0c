"""Exact deduplication of documents against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. A batch
of documents is first reduced to one row per distinct text, then joined to the
index by sort-merge anti-join, and only digests that the index lacks are
appended, each with the name of its batch. A batch isn't held against itself, so
a job that failed after its digests were appended can run again and keeps the
same documents. A third of all rows may hold the same text: no step keeps the
rows of one text together before they are counted.

Nulls: a null text equals the empty text; a null id counts as smaller than any
other. Rows that repeat both id and text are one document. Extra columns are
ignored, or kept as they are by :func:`keep_distinct`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: Buckets of a new index; about one for each 10 million texts keeps them small enough to sort in memory.
BUCKETS = 16


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256) of every document."""
    return docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row per distinct text: digest, largest id, rows of that id, rows in all."""
    same_id = digests(docs).groupBy("text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    return (same_id.groupBy("text_sha256")
            .agg(F.max(F.struct("doc_id", "rows")).alias("last"), F.sum("rows").alias("group_size"))
            .select("text_sha256", F.col("last.doc_id").alias("keep_id"), F.col("last.rows").alias("keep_rows"),
                    "group_size"))


INDEX = "text_sha256 STRING, keep_id BIGINT, batch STRING"


class DigestIndex:
    """A growing table (text_sha256, keep_id, batch) in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self.table = "digests_" + uuid.uuid5(uuid.NAMESPACE_URL, folder).hex
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX}) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
                  f"LOCATION '{folder}'")
        self._append(spark.createDataFrame([], INDEX))  # so that the folder exists

    def add(self, docs: DataFrame, batch: str = "") -> None:
        """Append the texts that the index doesn't hold yet; of equal texts, the largest id stands for all."""
        known = self.spark.table(self.table).select("text_sha256")
        fresh = (distinct_texts(docs).select("text_sha256", F.col("keep_id").cast("bigint"), F.lit(batch).alias("batch"))
                 .join(known.hint("merge"), "text_sha256", "left_anti"))
        self._append(fresh.repartition(self.buckets, "text_sha256"))

    def _append(self, rows: DataFrame) -> None:
        (rows.write.mode("append").format("parquet")
         .option("path", self.folder).bucketBy(self.buckets, "text_sha256").sortBy("text_sha256")
         .saveAsTable(self.table))

    def rows(self) -> DataFrame:
        """The index read as plain files, so that joins with repeated digests can be split."""
        return self.spark.read.schema(INDEX).parquet(self.folder)


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new folder under the checkpoint folder."""
    return DigestIndex(spark, f"{checkpoint_root(spark).rstrip('/')}/digests-{uuid.uuid4().hex}")


def judge(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """For every row: the id that stays for its text, the text's rows in ``docs`` and whether the row stays."""
    groups = distinct_texts(docs).select("text_sha256", "group_size").join(index.rows().drop("batch"), "text_sha256")
    return (digests(docs).join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def keep_distinct(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The documents that stay, with all their columns; their digests are then in the index.

    Texts that the index holds from batches of other names are dropped. Give a
    batch the same name when it runs again, and no two batches the same. Only
    documents whose very id and text repeat have to be compared as whole rows.
    """
    known = index.rows().filter(F.col("batch") != batch).select("text_sha256").checkpoint()
    fresh = distinct_texts(docs).join(known, "text_sha256", "left_anti")
    stays = fresh.select(F.col("keep_id").alias("__id"), F.col("text_sha256").alias("__digest"),
                         (F.col("keep_rows") > 1).alias("__repeats"))
    index.add(docs, batch)
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")).cast("binary"), 256)
    kept = docs.join(stays, docs["doc_id"].eqNullSafe(F.col("__id")) & (digest == F.col("__digest")))
    once = kept.filter(~F.col("__repeats")).select(*docs.columns)
    repeated = kept.filter("__repeats").dropDuplicates(["__digest"]).select(*docs.columns)
    return once.unionByName(repeated)
