"""Dense ARFF files as typed tables, and tables as ARFF files.

A header names the attributes: ``integer`` ones are read as whole numbers, other
numeric ones as doubles, nominal ones (a list of values in braces) and all others
as text. Text may be quoted, with backslashes before quotes and backslashes; an
unquoted ``?`` is a missing value. Lines are parsed across the cluster, and only
names and kinds of the attributes reach the driver.

A table is written as one ARFF document in several part files: the first holds
the header, so the files in the order of their names make up the document. Text
with line breaks keeps them, written as ``\\n`` and ``\\r``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
#: A value up to the next comma or the end of the line.
FIELD = rf"\s*+({QUOTED}|[^,]*+)\s*+(?:,|$)"
#: Name and kind of an attribute; the list of a nominal one counts as ``{{``.
ATTRIBUTE = rf"(?i)^\s*@attribute\s+({QUOTED}|[^\s'\"]\S*)\s*(\{{|[a-z]+)"
KINDS = {"integer": T.LongType(), "numeric": T.DoubleType(), "real": T.DoubleType()}


def quoted(text: Column) -> Column:
    """Text between quotes, with backslashes where the format needs them."""
    for plain, written in (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return F.concat(F.lit("'"), text, F.lit("'"))


def unquoted(value: Column) -> Column:
    """The text that a value stands for; other values than quoted ones lose outer white space only."""
    inner = F.substring(value, F.lit(2), F.length(value) - 2)

    def plain(part: Column) -> Column:
        part = F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
        return F.regexp_replace(part, r"\\(.)", "$1")

    parts = F.transform(F.split(inner, r"\\\\", -1), plain)  # between escaped backslashes
    return F.when(value.rlike(f"^(?:{QUOTED})$"), F.array_join(parts, "\\")).otherwise(F.rtrim(value))


def read_arff(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of an ARFF document, or of several with the same header in one folder."""
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    lines = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
             .filter(~F.col("value").rlike(r"^\s*(%|$)")))
    starts = (lines.filter(F.col("value").rlike(r"(?i)^\s*@data\s*$")).groupBy("file").agg(F.min("place").alias("data")))
    first = starts.agg(F.min("file")).first()[0]
    lines = lines.join(starts, "file", "left")
    name, kind = (F.regexp_extract("value", ATTRIBUTE, i) for i in (1, 2))
    header = (lines.filter((F.col("file") == first) & (F.col("place") < F.col("data")) & (kind != "")).orderBy("place")
              .select(unquoted(name).alias("name"), F.lower(kind).alias("kind")).collect())  # a row for each column
    if not header:
        raise ValueError(f"no attributes before an @data line in {path}")
    body = lines.filter(F.col("data").isNull() | (F.col("place") > F.col("data")))
    values = body.select(F.regexp_extract_all("value", F.lit(FIELD), F.lit(1)).alias("values"))
    columns = []
    for i, attribute in enumerate(header):
        value = F.get("values", F.lit(i))
        columns.append(F.when(F.rtrim(value) != "?", unquoted(value)).cast(KINDS.get(attribute.kind, T.StringType())).alias(attribute.name))
    return values.select(*columns)


def write_arff(df: DataFrame, path: str, relation: str, nominal: list[str]) -> None:
    """Write a table of numbers and text; the ``nominal`` columns declare their distinct values."""
    declared, written = [], []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if field.name in nominal:
            kind = F.concat(F.lit("{"), F.array_join(F.transform(F.array_sort(F.collect_set(column)), quoted), ","), F.lit("}"))
        elif isinstance(field.dataType, T.IntegralType):
            kind = F.lit("integer")
        else:
            kind = F.lit("numeric" if isinstance(field.dataType, T.NumericType) else "string")
        text = column.cast("string") if isinstance(field.dataType, T.NumericType) else quoted(column.cast("string"))
        declared.append(F.concat(F.lit("@attribute "), quoted(F.lit(field.name)), F.lit(" "), kind))
        written.append(F.coalesce(text, F.lit("?")))
    header = df.agg(F.concat_ws("\n", F.concat(F.lit("@relation "), quoted(F.lit(relation))), *declared, F.lit("@data")).alias("value"))
    header.unionAll(df.select(F.concat_ws(",", *written))).write.text(path)
