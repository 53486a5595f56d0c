"""Turns a table of documents into packed training sequences.

Every stage works on what the one before it kept, and leaves a Parquet table in
the shared checkpoint folder, so a failed run loses one stage at most. Stages
return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact, near, packing, passages, toxicity
from quarry.llm.queries import END_ID
from quarry.llm.tokens import tokenizer_file
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones finds toxic."""
    return toxicity.keep_clean(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.keep_distinct(docs, exact.new_index(spark), "documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return near.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document may end up empty."""
    cut = passages.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left and pack it into sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("repeated passages", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the ``documents`` in ``folder``; returns the packed pieces."""
    target = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
