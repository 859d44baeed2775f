"""Word counts over a text-line stream: per batch interval, and cumulative."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import run_folder
from kestrel.streaming.runner import run_available
from kestrel.streaming.sources import topic_stream
from kestrel.streaming.store import KeyedStore

TEXT_TOPIC = "text_lines"


def words(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per word: split on the single space, empty tokens dropped, case kept."""
    return lines.select("*", F.explode(F.split(F.col(value), " ", -1)).alias("word")).filter(F.col("word") != "")


def _lines(spark: SparkSession, topic_path: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    stream = topic_stream(spark, topic_path, max_files_per_trigger)
    return stream.filter((F.col("topic") == TEXT_TOPIC) & F.col("value").isNotNull()).select("kafka_ts", "value")


BATCH_SCHEMA = T.StructType([T.StructField("batch_start", T.TimestampType()), T.StructField("word", T.StringType()),
                             T.StructField("count", T.LongType())])
RUNNING_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def batch_word_count(spark: SparkSession, topic_path: str | DataFrame, out_dir: str, seconds: int = 20,
                     max_files_per_trigger: int | None = None,
                     interval: str | None = None, show: bool = False) -> DataFrame:
    """Counts per (batch interval of broker time, word), reset every interval.

    Each micro-batch adds its counts to those stored for their intervals (and prints its
    own with ``show``), so lines count whatever order they come in.
    """
    store = KeyedStore(f"{out_dir}/store", ["batch_start", "word"], BATCH_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("kafka_ts", f"{seconds} seconds").start.alias("batch_start"), "word").agg(
            F.count(F.lit(1)).alias("count"))
        store.add(counts, batch_id, span="batch_start")
        if show:
            counts.orderBy("batch_start", F.desc("count")).show(20, truncate=False)

    run_available(words(_lines(spark, topic_path, max_files_per_trigger)), f"{out_dir}/checkpoint", publish,
                  output_mode="append", interval=interval)
    return store.read(spark)


def batch_word_count_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "batch_word_count_stream")
    return batch_word_count(spark, f"{data_dir.rstrip('/')}/topic_records.parquet", out)


def running_word_count(spark: SparkSession, topic_path: str | DataFrame, out_dir: str,
                       max_files_per_trigger: int | None = None,
                       interval: str | None = None) -> DataFrame:
    """Cumulative counts per word: checkpointed streaming state, update mode, keyed store."""
    store = KeyedStore(f"{out_dir}/store", ["word"], RUNNING_SCHEMA)
    counts = words(_lines(spark, topic_path, max_files_per_trigger)).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    run_available(counts, f"{out_dir}/checkpoint", lambda df, i: store.write(df, i), interval=interval)
    return store.read(spark)


def running_word_count_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "running_word_count_stream")
    return running_word_count(spark, f"{data_dir.rstrip('/')}/topic_records.parquet", out)


WORDS_SQL_HEAD = """
WITH w AS (SELECT kafka_ts, unnest(string_split(value, ' ')) AS word
           FROM topic_records WHERE topic = 'text_lines' AND value IS NOT NULL)
"""

BATCH_WORD_COUNT_SQL = WORDS_SQL_HEAD + """
SELECT to_timestamp(floor(epoch(kafka_ts) / 20) * 20) AS batch_start, word, count(*) AS count
FROM w WHERE word <> '' GROUP BY 1, 2
"""

RUNNING_WORD_COUNT_SQL = WORDS_SQL_HEAD + """
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY 1
"""
