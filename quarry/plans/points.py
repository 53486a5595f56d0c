"""Point summaries by id bucket: sum of x, mean of y and row count per
``id mod 10`` (non-negative remainder), sorted by bucket.

The colour samples serve as points: id = sample_id, x = R, y = G.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sampling import assign_cohort
from quarry.sources.files import write_csv
from quarry.sources.tables import read_table


def bucket_summary_of(points: DataFrame, buckets: int = 10) -> DataFrame:
    return (points.groupBy(assign_cohort(F.col("id"), buckets).cast("bigint").alias("bucket"))
            .agg(F.sum("x").cast("bigint").alias("sum_x"), F.avg("y").alias("avg_y"),
                 F.count(F.lit(1)).alias("n")))


def colour_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "colour_samples").select(
        F.col("sample_id").alias("id"), F.col("R").alias("x"), F.col("G").alias("y"))


def bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of x, mean of y and count per id bucket, sorted by bucket."""
    return bucket_summary_of(colour_points(spark, folder)).orderBy("bucket")


BUCKET_SUMMARY_SQL = """
SELECT CAST(((sample_id % 10) + 10) % 10 AS BIGINT) AS bucket, CAST(sum(R) AS BIGINT) AS sum_x,
       avg(G) AS avg_y, count(*) AS n
FROM colour_samples GROUP BY 1
"""


def bucket_summary_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the bucket summary as CSV, sorted by bucket, in at most two files."""
    result = bucket_summary(spark, folder)
    return write_csv(result, out_dir, max_files=2)
