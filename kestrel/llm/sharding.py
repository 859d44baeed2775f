"""Stable shard numbers by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import table

CELLS = 256


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The key's arrival time at a shard; the earliest shard wins, so a weight is a rate."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return F.struct((-F.log((bits + 0.5) / 2.0**53) / weight).alias("time"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard 0..len(weights)-1 of a key; each shard gets keys in proportion to its weight.

    Only the key and the weights decide. Appending a shard moves keys into that shard and
    nowhere else; in the same way removing the last one spreads only its own keys.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("give at least one shard, each with a positive weight")
    draws = [_draw(key, i, w) for i, w in enumerate(weights)]
    return F.array_min(F.array(*draws))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Place documents in shards and give each a gapless slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law ('key'), shard,
    slot (from 0) and grown_shard: the shard under the ``grown`` weights, by default one
    more shard of the last weight. A null text counts as empty. Rows without a doc_id are
    spread by their text. Rows with the same doc_id share a shard, each in its own slot. An
    empty table gives an empty result; other columns are not read.

    Slots are counted in ``CELLS`` hash cells per shard, so no task orders a whole shard.
    The table of cell offsets has at most shards x ``CELLS`` rows and is broadcast.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.xxhash64(F.when(F.col("doc_id").isNotNull(), F.col("doc_id"))), F.lit(0))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit("text"), text)).otherwise(key)
    placed = docs.select("doc_id", "text").withColumn("key", key).withColumn("shard", shard_of(F.col("key"), weights))
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("key", F.lit("slot")), F.lit(CELLS)).cast("int"))
    filled = placed.groupBy("shard", "cell").count()
    before = "coalesce(sum(count) over (partition by shard order by cell rows between unbounded preceding and 1 preceding), 0)"
    offsets = filled.select("shard", "cell", F.expr(before).alias("before"))
    rows = placed.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "cell",
        shard_of(F.col("key"), grown or [*weights, weights[-1]]).alias("grown_shard"),
    )
    place = "row_number() over (partition by shard, cell order by doc_id, text_crc32, size) - 1"
    return (
        rows.withColumn("place", F.expr(place))
        .join(F.broadcast(offsets), ["shard", "cell"])
        .select(
            "doc_id", "size", "text_crc32", "law", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard"
        )
    )


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table over 24 shards of equal weight."""
    return shard_documents(table(spark, data_dir, "documents"), [1.0] * 24)
