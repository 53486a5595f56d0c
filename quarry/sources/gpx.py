"""GPS exchange (GPX 1.0) documents through Spark's XML data source.

Reading takes every ``trkpt`` element of every file under a folder, keeping
the time stored inside each point. Writing produces one document per track
(``gpx/trk/trkseg/trkpt``), points in order, coordinates as fixed-decimal
text and times as whole-second ISO-8601 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GPX_ROOT = 'gpx version="1.0" creator="quarry" xmlns="http://www.topografix.com/GPX/1/0"'

TRKPT_SCHEMA = T.StructType([
    T.StructField("_lat", T.DoubleType()),
    T.StructField("_lon", T.DoubleType()),
    T.StructField("ele", T.DoubleType()),
    T.StructField("time", T.StringType()),
])


def read_gpx(spark: SparkSession, path: str) -> DataFrame:
    """Track points from GPX files: file, position in file, lat, lon, ele, time (UTC)."""
    df = spark.read.format("xml").option("rowTag", "trkpt").schema(TRKPT_SCHEMA).load(path)
    return df.select(F.col("_metadata.file_path").alias("file"),
                     F.monotonically_increasing_id().alias("position"),
                     F.col("_lat").alias("lat"), F.col("_lon").alias("lon"), "ele",
                     F.to_timestamp("time").alias("time"))


def formatted_points(points: DataFrame, digits: int = 7, time_col: str | None = None) -> DataFrame:
    """Points with coordinates as fixed-decimal text and an optional ISO time."""
    fmt = f"%.{digits}f"
    cols = ["track_id", "seq", F.format_string(fmt, F.col("lat")).alias("lat_text"),
            F.format_string(fmt, F.col("lon")).alias("lon_text")]
    if time_col:
        # Rendered as UTC wall-clock time whatever the session's time zone.
        utc = F.to_utc_timestamp(F.col(time_col), F.current_timezone())
        cols.append(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time_text"))
    return points.select(*cols)


def write_gpx(points: DataFrame, path: str, digits: int = 7, time_col: str | None = None,
              mode: str = "overwrite") -> None:
    """Write one GPX document per track under ``path/track_id=<id>/``.

    ``points`` needs track_id, seq (point order, consecutive integers), lat,
    lon and, when ``time_col`` is given, that timestamp column.
    """
    pts = formatted_points(points, digits, time_col)
    time = F.concat(F.lit("<time>"), F.col("time_text"), F.lit("</time>")) if time_col else F.lit("")
    point = F.concat(F.lit('<trkpt lat="'), F.col("lat_text"), F.lit('" lon="'), F.col("lon_text"), F.lit('">'),
                     F.coalesce(time, F.lit("")), F.lit("</trkpt>"))
    # A line for each point, so that no row grows with its track.
    lines = pts.select("track_id", F.lit(1).alias("part"), F.col("seq").cast("long").alias("seq"), point.alias("value"))
    edges = F.explode(F.array(F.struct(F.lit(0).alias("part"), F.lit(f"<{GPX_ROOT}><trk><trkseg>").alias("value")),
                              F.struct(F.lit(2).alias("part"), F.lit("</trkseg></trk></gpx>").alias("value"))))
    frame = (pts.select("track_id").distinct().select("track_id", edges.alias("edge"))
             .select("track_id", "edge.part", F.lit(0).cast("long").alias("seq"), "edge.value"))
    (lines.unionByName(frame).repartition("track_id").sortWithinPartitions("track_id", "part", "seq")
     .select("track_id", "value").write.mode(mode).partitionBy("track_id").text(path))
