"""Cities and weather stations: nearest station, climate against population
density, and mean imputation of missing city figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.spatial import nearest_join
from quarry.sources.files import CITY_SCHEMA, read_csv, write_csv
from quarry.sources.tables import read_table


def nearest_station_of(cities: DataFrame, stations: DataFrame) -> DataFrame:
    return nearest_join(cities, stations, "city_id", "station")


def nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """For each city with coordinates, the nearest station and its distance in metres."""
    return nearest_station_of(read_table(spark, folder, "cities"), read_table(spark, folder, "weather_stations"))


DISTANCE_SQL = """6371065.2 * acos(greatest(-1.0, least(1.0,
    sin(radians(c.latitude)) * sin(radians(s.latitude)) +
    cos(radians(c.latitude)) * cos(radians(s.latitude)) * cos(radians(s.longitude) - radians(c.longitude)))))"""

NEAREST_STATION_SQL = f"""
WITH d AS (SELECT c.city_id, s.station, {DISTANCE_SQL} AS distance_m
           FROM cities c, weather_stations s
           WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL)
SELECT city_id, arg_min(station, (distance_m, station)) AS station, min(distance_m) AS distance_m
FROM d GROUP BY city_id
"""


def station_tmax(obs: DataFrame) -> DataFrame:
    """Mean daily maximum (deg C) per station over TMAX rows with no quality flag."""
    return (obs.filter((F.col("observation") == "TMAX") & F.col("qflag").isNull())
            .groupBy("station").agg((F.avg("value") / 10.0).alias("avg_tmax")))


def complete_cities(cities: DataFrame, max_area_m2: float = 1e10) -> DataFrame:
    """Cities with every figure present and area at most ``max_area_m2``, with density per km2."""
    kept = cities.filter(F.col("population").isNotNull() & F.col("area").isNotNull()
                         & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & (F.col("area") <= max_area_m2))
    return kept.withColumn("density", F.col("population") / (F.col("area") / 1e6))


def city_climate_of(cities: DataFrame, obs: DataFrame, stations: DataFrame) -> DataFrame:
    kept = complete_cities(cities)
    candidates = stations.join(station_tmax(obs), "station", "inner")
    near = nearest_join(kept, candidates, "city_id", "station", carry=["avg_tmax"])
    return near.join(kept.select("city_id", "density"), "city_id").select("city_id", "density", "station", "avg_tmax")


def city_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete city's density beside its nearest reporting station's mean TMAX."""
    return city_climate_of(read_table(spark, folder, "cities"), read_table(spark, folder, "weather_obs"),
                           read_table(spark, folder, "weather_stations"))


CITY_CLIMATE_SQL = f"""
WITH t AS (SELECT station, avg(value) / 10.0 AS avg_tmax FROM weather_obs
           WHERE observation = 'TMAX' AND qflag IS NULL GROUP BY station),
s AS (SELECT w.station, w.latitude, w.longitude, t.avg_tmax FROM weather_stations w JOIN t USING (station)),
c AS (SELECT city_id, population / (area / 1e6) AS density, latitude, longitude FROM cities
      WHERE population IS NOT NULL AND area IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND area <= 1e10),
d AS (SELECT c.city_id, c.density, s.station, s.avg_tmax, {DISTANCE_SQL} AS dist FROM c, s)
SELECT city_id, any_value(density) AS density, arg_min(station, (dist, station)) AS station,
       arg_min(avg_tmax, (dist, station)) AS avg_tmax
FROM d GROUP BY city_id
"""


def city_climate_job(spark: SparkSession, cities_csv: str, obs: DataFrame, stations: DataFrame,
                     out_dir: str) -> DataFrame:
    """Read the city CSV (header, quoted commas) and write the pairs as CSV."""
    cities = read_csv(spark, cities_csv, CITY_SCHEMA, header=True)
    result = city_climate_of(cities, obs, stations)
    return write_csv(result, out_dir)


def impute_city_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing population and area replaced by the mean over cities that have them."""
    cities = read_table(spark, folder, "cities")
    means = cities.agg(F.avg("population").alias("p"), F.avg("area").alias("a"))
    return cities.select(
        "city_id",
        F.coalesce(F.col("population").cast("double"), means.select("p").scalar()).alias("population_filled"),
        F.coalesce(F.col("area"), means.select("a").scalar()).alias("area_filled"))


IMPUTE_CITY_MEAN_SQL = """
SELECT city_id, coalesce(CAST(population AS DOUBLE), (SELECT avg(population) FROM cities)) AS population_filled,
       coalesce(area, (SELECT avg(area) FROM cities)) AS area_filled
FROM cities
"""
