"""Web-server access logs: parsing raw lines and correlating request counts
with bytes sent across hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import access_line_bytes, access_line_host, access_line_matches
from quarry.operators.stats import pearson
from quarry.sources.files import read_text
from quarry.sources.tables import read_table


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Keep lines matching the log format; add ``hostname`` and ``bytes``.

    Lines with ``-`` for bytes, a user name, a lower-case method, truncation
    or trailing text do not match and are dropped.
    """
    col = F.col(line)
    return (df.filter(access_line_matches(col))
            .withColumn("hostname", access_line_host(col))
            .withColumn("bytes", access_line_bytes(col)))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw access-log lines to (file, hostname, bytes) rows."""
    df = read_table(spark, folder, "access_lines")
    return parse_lines(df).select("file", "hostname", "bytes")


ACCESS_PATTERN_SQL = r"""'^(\S+) - - \[\S+ [+-]\d+\] "[A-Z]+ \S+ HTTP/\d\.\d" \d+ (\d+)$'"""

PARSE_ACCESS_LOG_SQL = f"""
SELECT file, regexp_extract(line, {ACCESS_PATTERN_SQL}, 1) AS hostname,
       CAST(regexp_extract(line, {ACCESS_PATTERN_SQL}, 2) AS BIGINT) AS bytes
FROM access_lines WHERE regexp_full_match(line, {ACCESS_PATTERN_SQL})
"""


def host_correlation(lines: DataFrame, line: str = "line") -> DataFrame:
    """Pearson r and r² across hosts of request count against total bytes."""
    per_host = (parse_lines(lines.select(line), line)
                .groupBy("hostname")
                .agg(F.count(F.lit(1)).cast("double").alias("x"), F.sum("bytes").cast("double").alias("y")))
    return pearson(per_host, "x", "y")


def log_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return host_correlation(read_table(spark, folder, "access_lines"))


LOG_CORRELATION_SQL = f"""
WITH h AS (SELECT regexp_extract(line, {ACCESS_PATTERN_SQL}, 1) AS host, count(*)::DOUBLE AS x,
                  sum(CAST(regexp_extract(line, {ACCESS_PATTERN_SQL}, 2) AS BIGINT))::DOUBLE AS y
           FROM access_lines WHERE regexp_full_match(line, {ACCESS_PATTERN_SQL}) GROUP BY 1),
s AS (SELECT count(*) AS n, covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM h)
SELECT CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS r,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN (c / (sx * sy)) * (c / (sx * sy)) END AS r2
FROM s
"""


# Bracketed time of a request, with its month name and zone.
REQUEST_TIME = r"\[(\d\d/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]"


def host_sessions(spark: SparkSession, folder: str, silence_minutes: int = 30) -> DataFrame:
    """Each host's visits: requests with no more than half an hour between them.

    Requests of the same second are added up first, so a busy host has at most
    one row a second to put in order.
    """
    lines = parse_lines(read_table(spark, folder, "access_lines"))
    text = F.regexp_extract("line", REQUEST_TIME, 1)
    timed = lines.withColumn("at", F.try_to_timestamp(F.when(text != "", text), F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
    seconds = (timed.filter("at IS NOT NULL").groupBy("hostname", "at")
               .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")))
    order = Window.partitionBy("hostname").orderBy("at")
    quiet = F.unix_seconds("at") - F.unix_seconds(F.lag("at").over(order)) > 60 * silence_minutes
    begun = seconds.withColumn("begins", F.coalesce(quiet, F.lit(True)).cast("int"))
    return (begun.withColumn("session", F.sum("begins").over(order)).groupBy("hostname", "session")
            .agg(F.min("at").alias("session_start"), F.max("at").alias("session_end"),
                 F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")).drop("session"))


def log_correlation_job(spark: SparkSession, log_path: str) -> DataFrame:
    """Read every log file under ``log_path`` as text lines and correlate."""
    return host_correlation(read_text(spark, log_path), "value")
