"""Weather observations: the clean Canadian TMAX extract and the yearly
precipitation digest (station x month totals and counts, pooled means,
quarterly totals and the driest station).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint
from quarry.sources.files import OBSERVATION_SCHEMA, read_csv, write_csv, write_json
from quarry.sources.tables import read_table


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_obs")


# ---------------------------------------------------------------- TMAX extract

def clean_tmax(obs: DataFrame, prefix: str = "CA") -> DataFrame:
    """Rows with no quality flag, a station id starting ``prefix`` and type TMAX.

    ``tmax`` is the value in tenths of a degree divided by 10. The prefix test
    is case-sensitive and the date stays as its ``yyyymmdd`` text.
    """
    return (obs.filter(F.col("qflag").isNull() & F.col("station").startswith(prefix)
                       & (F.col("observation") == "TMAX"))
            .select("station", "date", (F.col("value") / F.lit(10.0)).alias("tmax")))


def weather_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Clean Canadian daily maximum temperatures."""
    return clean_tmax(observations(spark, folder))


WEATHER_ETL_SQL = """
SELECT station, date, value / 10.0 AS tmax FROM weather_obs
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""


def weather_etl_job(spark: SparkSession, obs_path: str, out_dir: str) -> DataFrame:
    """Read headerless observation CSV (declared schema) and write gzip JSON lines."""
    obs = read_csv(spark, obs_path, OBSERVATION_SCHEMA, header=False)
    result = clean_tmax(obs)
    return write_json(result, out_dir, compression="gzip")


# ---------------------------------------------------------------- precipitation

def precipitation_rows(obs: DataFrame, year: int = 2016) -> DataFrame:
    """PRCP rows of one calendar year (every such row, flagged or repeated).

    Columns: station, month (``YYYY-MM``), month_num, amount.
    """
    rows = obs.filter((F.col("observation") == "PRCP") & F.col("date").startswith(str(year)))
    return rows.select("station",
                       F.concat(F.substring("date", 1, 4), F.lit("-"), F.substring("date", 5, 2)).alias("month"),
                       F.substring("date", 5, 2).cast("int").alias("month_num"),
                       F.col("value").cast("bigint").alias("amount"))


def station_month_cells(obs: DataFrame, year: int = 2016) -> DataFrame:
    """Long station x month table: total and row count of each non-empty cell."""
    return (precipitation_rows(obs, year).groupBy("station", "month", "month_num")
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")))


def precipitation_summary_of(obs: DataFrame, stations: DataFrame, year: int = 2016) -> DataFrame:
    cells = station_month_cells(obs, year)
    names = stations.select("station", "name")
    return cells.join(names, "station", "left").select("station", "name", "month", "total", "n")


def precipitation_summary(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Station x month precipitation totals and counts with station names."""
    return precipitation_summary_of(observations(spark, folder), read_table(spark, folder, "weather_stations"), year)


PRCP_SQL = """
WITH p AS (SELECT station, substr(date, 1, 4) || '-' || substr(date, 5, 2) AS month,
                  CAST(substr(date, 5, 2) AS INTEGER) AS month_num, CAST(value AS BIGINT) AS amount
           FROM weather_obs WHERE observation = 'PRCP' AND starts_with(date, '2016'))
"""

PRECIPITATION_SUMMARY_SQL = PRCP_SQL + """
SELECT p.station, s.name, p.month, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n
FROM p LEFT JOIN weather_stations s USING (station) GROUP BY p.station, s.name, p.month
"""


def pooled_station_mean_of(obs: DataFrame, year: int = 2016) -> DataFrame:
    return (precipitation_rows(obs, year).groupBy("station")
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"))
            .withColumn("pooled_mean", F.col("total") / F.col("n")))


def pooled_station_mean(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Yearly total, row count and pooled mean per station."""
    return pooled_station_mean_of(observations(spark, folder), year)


POOLED_STATION_MEAN_SQL = PRCP_SQL + """
SELECT station, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n, sum(amount) / count(*) AS pooled_mean
FROM p GROUP BY station
"""


def pooled_monthly_mean_of(obs: DataFrame, year: int = 2016) -> DataFrame:
    return (precipitation_rows(obs, year).groupBy("month")
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"))
            .withColumn("pooled_mean", F.col("total") / F.col("n")))


def pooled_monthly_mean(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Total, row count and pooled mean per calendar month, across all stations."""
    return pooled_monthly_mean_of(observations(spark, folder), year)


POOLED_MONTHLY_MEAN_SQL = PRCP_SQL + """
SELECT month, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n, sum(amount) / count(*) AS pooled_mean
FROM p GROUP BY month
"""


def quarterly_totals_of(obs: DataFrame, year: int = 2016) -> DataFrame:
    rows = precipitation_rows(obs, year)
    quarter = (F.floor((F.col("month_num") - 1) / 3) + 1).cast("int")
    return rows.groupBy("station", quarter.alias("quarter")).agg(F.sum("amount").alias("total"))


def quarterly_precip_totals(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Total precipitation per station and calendar quarter."""
    return quarterly_totals_of(observations(spark, folder), year)


QUARTERLY_PRECIP_TOTALS_SQL = PRCP_SQL + """
SELECT station, CAST((month_num - 1) // 3 + 1 AS INTEGER) AS quarter, CAST(sum(amount) AS BIGINT) AS total
FROM p GROUP BY 1, 2
"""


def driest_of(obs: DataFrame, year: int = 2016) -> DataFrame:
    totals = precipitation_rows(obs, year).groupBy("station").agg(F.sum("amount").alias("total"))
    return totals.orderBy(F.col("total").asc(), F.col("station").asc()).limit(1)


def driest_station(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """The station with the smallest yearly total; a tie goes to the smallest id."""
    return driest_of(observations(spark, folder), year)


DRIEST_STATION_SQL = PRCP_SQL + """
SELECT station, CAST(sum(amount) AS BIGINT) AS total FROM p GROUP BY station
ORDER BY total, station LIMIT 1
"""


def month_matrix(cells: DataFrame, measure: str, year: int = 2016) -> DataFrame:
    """Station x month matrix of one measure; empty cells stay NULL.

    The twelve month columns are named up front, so the pivot needs no extra
    pass to discover them.
    """
    months = [f"{year}-{m:02d}" for m in range(1, 13)]
    return cells.groupBy("station").pivot("month", months).agg(F.first(measure))


def monthly_precip_totals(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Station x month matrix of precipitation totals for one year; months without rows are NULL."""
    return month_matrix(station_month_cells(observations(spark, folder), year), "total", year)


def monthly_precip_counts(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Station x month matrix of precipitation row counts for one year; months without rows are NULL."""
    return month_matrix(station_month_cells(observations(spark, folder), year), "n", year)


def _matrix_sql(measure: str) -> str:
    cols = ",\n       ".join(
        f"CAST(sum(CASE WHEN month = '2016-{m:02d}' THEN {measure} END) AS BIGINT) AS \"2016-{m:02d}\""
        for m in range(1, 13))
    return PRCP_SQL + f"""
, c AS (SELECT station, month, sum(amount) AS total, count(*) AS n FROM p GROUP BY station, month)
SELECT station,
       {cols}
FROM c GROUP BY station
"""


MONTHLY_PRECIP_TOTALS_SQL = _matrix_sql("total")
MONTHLY_PRECIP_COUNTS_SQL = _matrix_sql("n")


def precipitation_summary_job(spark: SparkSession, obs_path: str, stations: DataFrame, out_dir: str,
                              year: int = 2016) -> DataFrame:
    """The full yearly digest, every table saved under one folder.

    Reads headerless observation CSV with a declared schema once: the
    station-month cells (one row per station and month) are written to the
    checkpoint folder and every output is derived from them — the long
    station-month table, totals and counts matrices, driest station, pooled
    means per month and per station, and quarterly totals.
    """
    obs = read_csv(spark, obs_path, OBSERVATION_SCHEMA, header=False)
    cells = reliable_checkpoint(station_month_cells(obs, year))
    summary = cells.join(stations.select("station", "name"), "station", "left").select(
        "station", "name", "month", "total", "n")
    write_csv(summary, f"{out_dir}/station_month")
    write_csv(month_matrix(cells, "total", year), f"{out_dir}/totals")
    write_csv(month_matrix(cells, "n", year), f"{out_dir}/counts")
    per_station = cells.groupBy("station").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    write_csv(per_station.orderBy(F.col("total").asc(), F.col("station").asc()).limit(1).select("station", "total"),
              f"{out_dir}/driest_station")
    write_csv(per_station.withColumn("pooled_mean", F.col("total") / F.col("n")), f"{out_dir}/pooled_station_mean")
    per_month = cells.groupBy("month").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    write_csv(per_month.withColumn("pooled_mean", F.col("total") / F.col("n")), f"{out_dir}/pooled_monthly_mean")
    quarter = (F.floor((F.col("month_num") - 1) / 3) + 1).cast("int")
    write_csv(cells.groupBy("station", quarter.alias("quarter")).agg(F.sum("total").alias("total")),
              f"{out_dir}/quarterly_totals")
    return summary
