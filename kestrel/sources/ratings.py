"""Rating and catalogue inputs with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)


def read_ratings(spark: SparkSession, path: str, fmt: str = "parquet", sep: str = "\t") -> DataFrame:
    """Ratings as (user_id, movie_id, score, ts) from Parquet or headerless delimited text."""
    if fmt == "parquet":
        return spark.read.schema(RATINGS_SCHEMA).parquet(path)
    return spark.read.schema(RATINGS_SCHEMA).options(sep=sep, quote="", header="false").csv(path)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """The movie catalogue with its declared schema."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(path)


def read_ratings_strict(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Ratings from text with a multi-character separator; any line without exactly four
    fields fails the job (``raise_error``), as a malformed input should stop ingest."""
    from pyspark.sql import functions as F

    parts = F.split(F.col("value"), sep.replace("|", "\\|").replace(".", "\\."), -1)
    checked = spark.read.text(path).select(
        F.when(F.size(parts) == 4, parts).otherwise(
            F.raise_error(F.concat(F.lit("expected 4 fields: "), F.col("value")))).alias("p"))
    return checked.select(
        F.get("p", 0).cast("long").alias("user_id"), F.get("p", 1).cast("long").alias("movie_id"),
        F.get("p", 2).cast("double").alias("score"), F.get("p", 3).cast("long").alias("ts"))


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated catalogue lines: (movie_id, title, release_date); later fields ignored."""
    from pyspark.sql import functions as F

    parts = F.split(F.col("value"), r"\|", -1)
    return spark.read.text(path).select(F.get(parts, 0).cast("long").alias("movie_id"),
                                        F.get(parts, 1).alias("title"), F.get(parts, 2).alias("release_date"))


def read_genres(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated (name, index) genre lines; empty lines are dropped."""
    from pyspark.sql import functions as F

    lines = spark.read.text(path).filter(F.length("value") > 0)
    parts = F.split(F.col("value"), r"\|", -1)
    return lines.select(F.get(parts, 0).alias("name"), F.get(parts, 1).alias("index"))
