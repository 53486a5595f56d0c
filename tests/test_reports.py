"""Page-view, log, weather and search-experiment reports against DuckDB."""

from __future__ import annotations

import pytest

from quarry.plans import experiments, logs, pages, points, weather
from tests.compare import assert_same_rows

CASES = [
    (pages.hourly_language_summary, pages.HOURLY_LANGUAGE_SUMMARY_SQL),
    (pages.page_rank_per_hour, pages.PAGE_RANK_PER_HOUR_SQL),
    (pages.page_view_comparison, pages.PAGE_VIEW_COMPARISON_SQL),
    (pages.top_page_per_hour, pages.TOP_PAGE_PER_HOUR_SQL),
    (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
    (logs.log_correlation, logs.LOG_CORRELATION_SQL),
    (weather.weather_etl, weather.WEATHER_ETL_SQL),
    (weather.precipitation_summary, weather.PRECIPITATION_SUMMARY_SQL),
    (weather.pooled_station_mean, weather.POOLED_STATION_MEAN_SQL),
    (weather.pooled_monthly_mean, weather.POOLED_MONTHLY_MEAN_SQL),
    (weather.quarterly_precip_totals, weather.QUARTERLY_PRECIP_TOTALS_SQL),
    (weather.driest_station, weather.DRIEST_STATION_SQL),
    (experiments.search_contingency, experiments.SEARCH_CONTINGENCY_SQL),
    (points.bucket_summary, points.BUCKET_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck, sql)


def test_log_lines_edge_cases(spark):
    # Made-up log lines for the test.
    lines = ['h1 - - [01/Mar/2023:00:00:00 -0500] "GET /a HTTP/1.0" 200 10',
             'h1 - - [01/Mar/2023:00:00:00 -0500] "GET /a HTTP/1.0" 200 -',
             'h1 - bob [01/Mar/2023:00:00:00 -0500] "GET /a HTTP/1.0" 200 10',
             'H1 - - [01/Mar/2023:00:00:00 +0100] "POST /b HTTP/1.1" 404 7 trailing',
             'h2 - - [01/Mar/2023:00:00:00 +0100] "get /b HTTP/1.1" 404 7',
             '']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.hostname, r.bytes) for r in logs.parse_lines(df).collect()]
    assert got == [("h1", 10)]
    assert logs.host_correlation(df).first().r is None


def test_hour_from_file_name_only(spark):
    from pyspark.sql import functions as F
    from quarry.functions.calendar import hour_from_path
    df = spark.createDataFrame([("/x/20160801-05/pagecounts-latest.gz",), ("/d/pagecounts-20160802-070000.gz",)], "p string")
    assert [r[0] for r in df.select(hour_from_path(F.col("p"))).collect()] == [None, "20160802-07"]


def test_time_rounding_halves_to_even(spark):
    from pyspark.sql import functions as F
    from quarry.functions.calendar import round_time_micros
    us = [2_000_000, 6_000_000, 1_999_999, 10_000_000, -2_000_000]
    df = spark.createDataFrame([(u,) for u in us], "u bigint")
    got = [r[0] for r in df.select(round_time_micros(F.col("u"), 4.0)).collect()]
    assert got == [0, 8_000_000, 0, 8_000_000, 0]


def test_iso_week_of_new_year(spark):
    from pyspark.sql import functions as F
    from quarry.functions.calendar import is_weekend, iso_week, iso_year
    df = spark.createDataFrame([("2012-01-01",), ("2013-12-30",)], "d string").select(F.to_date("d").alias("d"))
    got = [tuple(r) for r in df.select(iso_year(F.col("d")), iso_week(F.col("d")), is_weekend(F.col("d"))).collect()]
    assert got == [(2011, 52, True), (2014, 1, False)]


@pytest.mark.parametrize("query,sql", [
    (weather.monthly_precip_totals, weather.MONTHLY_PRECIP_TOTALS_SQL),
    (weather.monthly_precip_counts, weather.MONTHLY_PRECIP_COUNTS_SQL),
], ids=["monthly_precip_totals", "monthly_precip_counts"])
def test_month_matrices(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck, sql)


def test_local_epoch_micros_ignores_session_zone(spark):
    from pyspark.sql import functions as F
    from quarry.functions.calendar import local_epoch_micros
    df = spark.createDataFrame([("2024-03-10 02:30:00.5",)], "v string").select(F.to_timestamp_ntz("v").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for tz in ("UTC", "America/Vancouver", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got.append(df.select(local_epoch_micros(F.col("t"))).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1710037800500000] * 3
