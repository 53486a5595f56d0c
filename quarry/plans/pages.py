"""Hourly page-view analytics: per-hour summaries, ranks, paired hours and the
most-viewed pages of each hour.

Each row's hour is the first ``YYYYMMDD-HH`` in the name of the file it came
from; rows from files without one are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import hour_from_path, yyyymmdd_to_date
from quarry.operators.groups import rows_at_group_max
from quarry.operators.series import ranged_positions
from quarry.session import reliable_checkpoint
from quarry.sources.files import read_pagecounts, write_csv
from quarry.sources.tables import read_table


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour`` from ``file_path`` and drop rows whose file name has none."""
    return df.withColumn("hour", hour_from_path(F.col("file_path"))).filter(F.col("hour").isNotNull())


def page_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_counts")


def hourly_language_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and language: rows, total and largest views, total bytes."""
    df = with_hour(page_counts(spark, folder))
    return (df.groupBy("hour", "language")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("views").alias("total_views"),
                 F.max("views").alias("max_views"), F.sum("bytes").alias("total_bytes")))


HOUR_SQL = "regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '(\\d{8}-\\d{2})', 1)"

HOURLY_LANGUAGE_SUMMARY_SQL = f"""
WITH p AS (SELECT {HOUR_SQL} AS hour, * FROM page_counts)
SELECT hour, language, count(*) AS rows, CAST(sum(views) AS BIGINT) AS total_views,
       max(views) AS max_views, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM p WHERE hour <> '' GROUP BY hour, language
"""


def page_rank_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every row within its hour by views (largest first), from 0.

    Ties in views are ordered by language, then page, in byte order.
    """
    df = with_hour(page_counts(spark, folder)).select("hour", "language", "page", "views")
    order = [F.col("views").desc(), F.col("language").asc(), F.col("page").asc()]
    return ranged_positions(df, ["hour"], order, "rank").select("hour", "language", "page", "views", "rank")


PAGE_RANK_PER_HOUR_SQL = f"""
WITH p AS (SELECT {HOUR_SQL} AS hour, language, page, views FROM page_counts)
SELECT hour, language, page, views,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY views DESC, language, page) - 1 AS BIGINT) AS rank
FROM p WHERE hour <> ''
"""


def page_view_comparison(spark: SparkSession, folder: str, hour_1: str = "20160801-00",
                         hour_2: str = "20160801-01") -> DataFrame:
    """Views of the same page title in two hours, paired side by side.

    Language is ignored, so a title in several languages pairs across them
    and repeated titles multiply.
    """
    df = with_hour(page_counts(spark, folder)).select("hour", "page", "views")
    a = df.filter(F.col("hour") == hour_1).select("page", F.col("views").alias("views_1"))
    b = df.filter(F.col("hour") == hour_2).select("page", F.col("views").alias("views_2"))
    return a.join(b, "page", "inner").select("page", "views_1", "views_2")


PAGE_VIEW_COMPARISON_SQL = f"""
WITH p AS (SELECT {HOUR_SQL} AS hour, page, views FROM page_counts)
SELECT a.page, a.views AS views_1, b.views AS views_2
FROM p a JOIN p b ON a.page = b.page
WHERE a.hour = '20160801-00' AND b.hour = '20160801-01'
"""


def top_pages_of(df: DataFrame, language: str = "en") -> DataFrame:
    """Most-viewed pages per hour, excluding the main page and special pages.

    Every row at the hour's maximum is kept (ties and repeats included).
    Matching is case-sensitive.
    """
    kept = (with_hour(df)
            .filter((F.col("language") == language) & (F.col("page") != "Main_Page")
                    & ~F.col("page").startswith("Special:"))
            .select("hour", "page", "views"))
    return rows_at_group_max(kept, "hour", "views")


def top_page_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return top_pages_of(page_counts(spark, folder))


TOP_PAGE_PER_HOUR_SQL = f"""
WITH p AS (SELECT {HOUR_SQL} AS hour, page, views FROM page_counts
           WHERE language = 'en' AND page <> 'Main_Page' AND NOT starts_with(page, 'Special:')),
m AS (SELECT hour, max(views) AS top FROM p WHERE hour <> '' GROUP BY hour)
SELECT p.hour, p.page, p.views FROM p JOIN m ON p.hour = m.hour AND p.views = m.top
"""


def rising_pages(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """The English pages whose daily views rose most against the day before, ties with the last place included.

    Days without any page counts on the day before are left out.
    """
    kept = (with_hour(page_counts(spark, folder))
            .filter((F.col("language") == "en") & (F.col("page") != "Main_Page") & ~F.col("page").startswith("Special:"))
            .withColumn("date", yyyymmdd_to_date(F.substring("hour", 1, 8))).filter("date IS NOT NULL"))
    daily = reliable_checkpoint(kept.groupBy("date", "page").agg(F.sum("views").alias("views")))
    before = daily.select(F.date_add("date", 1).alias("date"), "page", F.col("views").alias("views_before"))
    gains = (daily.join(before.select("date").distinct(), "date", "left_semi").join(before, ["date", "page"], "left")
             .select(F.date_format("date", "yyyyMMdd").alias("day"), "page", "views",
                     F.coalesce("views_before", F.lit(0)).alias("views_before"))
             .withColumn("gain", F.col("views") - F.col("views_before")).filter("gain > 0"))
    place = F.rank().over(Window.partitionBy("day").orderBy(F.desc("gain")))
    return gains.withColumn("place", place).filter(F.col("place") <= places).drop("place")


RISING_PAGES_SQL = f"""
WITH p AS (SELECT substr({HOUR_SQL}, 1, 8) AS day, page, CAST(sum(views) AS BIGINT) AS views FROM page_counts
           WHERE language = 'en' AND page <> 'Main_Page' AND NOT starts_with(page, 'Special:') AND {HOUR_SQL} <> ''
           GROUP BY ALL),
d AS (SELECT *, strftime(strptime(day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS eve FROM p),
g AS (SELECT d.day, d.page, d.views, coalesce(b.views, 0) AS views_before, d.views - coalesce(b.views, 0) AS gain
      FROM d LEFT JOIN p b ON b.day = d.eve AND b.page = d.page WHERE d.eve IN (SELECT day FROM p))
SELECT * FROM g WHERE gain > 0 QUALIFY rank() OVER (PARTITION BY day ORDER BY gain DESC) <= 10
"""


def top_page_per_hour_job(spark: SparkSession, pagecount_path: str, out_dir: str) -> DataFrame:
    """Read hourly page-count files and write the top pages, sorted by hour then page."""
    result = top_pages_of(read_pagecounts(spark, pagecount_path))
    return write_csv(result.orderBy("hour", "page"), out_dir)
