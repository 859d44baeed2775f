"""Manifests of image files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import table


def image_manifest(files: DataFrame) -> DataFrame:
    """Path (without ``file:``) and size of every stored image file; nothing is decoded."""
    return files.select(F.regexp_replace("path", "^file:", "").alias("path"), F.octet_length("content").alias("bytes"))


def image_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return image_manifest(table(spark, data_dir, "image_files"))


IMAGE_MANIFEST_SQL = """
SELECT regexp_replace(path, '^file:', '') AS path, CAST(octet_length(content) AS INTEGER) AS bytes FROM image_files
"""
