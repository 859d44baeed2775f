"""Access to the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Column pruning and filters are left to Catalyst, which pushes them into the scan.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
