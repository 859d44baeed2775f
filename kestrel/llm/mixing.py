"""Mix document sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.sources.tables import table

STEP = 16.0
BROADCAST_SOURCES = 10_000
#: Poisson probabilities up to this count; beyond it less than 2^-53 is left for a mean of STEP.
LONGEST = 80


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None, temperature: float) -> DataFrame:
    """(source, rate): how often, on average, a document of each source should occur.

    A source's share of the mix is its weight, or without weights its size in bytes to the
    power ``temperature``. The mix is as large as the input. Sources missing from the
    weights get rate 0.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("double").alias("size")
    sizes = docs.groupBy("source").agg(size)
    if weights is None:
        weight: Column = F.pow("size", F.lit(float(temperature)))
    else:
        known = F.create_map(*(F.lit(x) for item in weights.items() for x in (item[0], float(item[1]))))
        weight = F.coalesce(F.try_element_at(known, F.coalesce("source", F.lit(""))), F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    total, weights_total = sizes.agg(F.sum("size"), F.sum("weight")).first()
    scale = total / weights_total if weights_total else 0.0
    return sizes.select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))


def _steps(rates: DataFrame) -> DataFrame:
    """Cut each rate into equal means of at most STEP, with their cumulative probabilities."""
    return rates.withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / STEP)).cast("int")).withColumn(
        "below",
        F.expr(
            f"""aggregate(sequence(1, {LONGEST}),
                  struct(exp(-rate / draws) as p, array(exp(-rate / draws)) as sums),
                  (s, k) -> struct(s.p * rate / draws / k as p,
                                   array_append(s.sums, element_at(s.sums, -1) + s.p * rate / draws / k) as sums),
                  s -> s.sums)"""
        ),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    seed: int = 17,
    number: str | None = "copy",
) -> DataFrame:
    """Repeat each document a Poisson number of times and shuffle the copies globally.

    The count inverts a Poisson distribution, whose mean is the source's repetition rate,
    at a number hashed from the seed and the doc_id, so it doesn't depend on partitions or
    on retries. Large means are drawn as sums of smaller ones. All columns are kept; the
    copy's number (from 0) is added as ``number``, replacing a column of that name, or left out. A null source is a source
    of its own, named '' in the weights, like the empty name; a null text counts as empty.
    Rows without a doc_id draw by their text; repeated rows draw alike. An empty table gives
    an empty result.

    The table of rates is broadcast up to BROADCAST_SOURCES sources; beyond that it is joined.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing")
    _steps(repetition_rates(docs.select("source", "text"), weights, temperature)).write.parquet(folder)
    rates = spark.read.parquet(folder).select(F.col("source").alias("_source"), "draws", "below")
    few = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    rates = F.broadcast(rates) if few else rates
    names = [c for c in docs.columns if c != number]
    rows = docs.select(F.struct(*names).alias("_row"), F.coalesce("doc_id", F.xxhash64("text")).alias("_key"))
    rows = rows.join(rates, F.col("_row")["source"].eqNullSafe(F.col("_source")))
    times = F.expr(
        f"""aggregate(sequence(1, draws), 0, (n, i) ->
              n + size(filter(below, p -> p < (shiftrightunsigned(xxhash64({int(seed)}, _key, i), 11) + 0.5D) / power(2D, 53))))"""
    )
    copies = rows.withColumn("_times", times).where("_times > 0")
    copies = copies.select("_row", "_key", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("copy"))
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col("_key"), F.col("copy"))
    mixed = copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order", "_key")
    copy = [F.col("copy").alias(number)] if number else []
    return mixed.select(*(F.col("_row")[c].alias(c) for c in names), *copy)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table with the shares of its sources evened out by a square root."""
    return mix_sources(table(spark, data_dir, "documents"))
