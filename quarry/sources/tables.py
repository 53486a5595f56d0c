"""Loading the library's input tables from a folder of Parquet files.

Each table is stored as ``<folder>/<name>.parquet``. Reading Parquet keeps
filters and column selections pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
