"""Readers and writers for the raw file formats the jobs consume and produce.

All readers take a declared schema: inference costs an extra pass over the
input and can guess differently from one file to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Forum comment dump: 21 fields, as the comment JSON lines carry them.
COMMENT_SCHEMA = T.StructType([
    T.StructField("archived", T.BooleanType()),
    T.StructField("author", T.StringType()),
    T.StructField("author_flair_css_class", T.StringType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("controversiality", T.LongType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("downs", T.LongType()),
    T.StructField("edited", T.StringType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("score_hidden", T.BooleanType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("ups", T.LongType()),
])

# Daily weather observations as a headerless CSV gives them.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obstime", T.StringType()),
])

# Hourly page-view files: space-separated, no header.
PAGECOUNT_SCHEMA = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("bytes", T.LongType()),
])

# City list as a CSV with a header; names may contain quoted commas.
CITY_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Search experiment users as JSON lines.
SEARCH_USER_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("is_instructor", T.BooleanType()),
    T.StructField("login_count", T.LongType()),
    T.StructField("search_count", T.LongType()),
])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
             sep: str = ",", quote: str | None = '"', date_format: str | None = None) -> DataFrame:
    """CSV (plain or gzip) with a declared schema; quoting on by default."""
    reader = spark.read.schema(schema).option("header", header).option("sep", sep)
    reader = reader.option("mode", "PERMISSIVE")
    if quote is not None:
        reader = reader.option("quote", quote)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Newline-delimited JSON (plain or gzip); absent fields become NULL."""
    return spark.read.schema(schema).json(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line across every file under ``path`` (column ``value``)."""
    return spark.read.text(path)


def read_pagecounts(spark: SparkSession, path: str) -> DataFrame:
    """Hourly page-count files, each row tagged with its source file.

    Quoting is switched off: a title that starts with a double quote is an
    ordinary title, not the start of a quoted field spanning the line. A title
    between two spaces with nothing in it is empty.
    """
    df = (spark.read.schema(PAGECOUNT_SCHEMA)
          .option("sep", " ").option("quote", "").option("header", False)
          .csv(path))
    return df.select(F.col("_metadata.file_path").alias("file_path"), "language",
                     F.coalesce("page", F.lit("")).alias("page"), "views", "bytes")


WHOLE_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What the reader gives for two quotes with nothing between them; by default it can't tell them from NULL.
EMPTY = "\0"


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
              max_files: int | None = None, compression: str | None = None) -> DataFrame:
    """CSV output; ``max_files`` caps the number of part files. Returns the written rows, read lazily.

    Text comes back unchanged, but for line breaks, which end a row.
    """
    if max_files is not None:
        df = df.coalesce(max_files)
    writer = df.write.mode(mode).options(header=header, emptyValue='""', **WHOLE_TEXT)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    back = df.sparkSession.read.schema(df.schema).options(header=header, emptyValue=EMPTY, **WHOLE_TEXT).csv(path)
    texts = [field.name for field in df.schema.fields if isinstance(field.dataType, T.StringType)]
    return back.withColumns({name: F.when(F.col(f"`{name}`") == EMPTY, "").otherwise(F.col(f"`{name}`")) for name in texts})


def write_json(df: DataFrame, path: str, compression: str | None = None,
               mode: str = "overwrite") -> DataFrame:
    """JSON-lines output, plain or compressed (``gzip``). Returns the written rows, read lazily."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
