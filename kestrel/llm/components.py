"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import run_folder

SPREAD = 8


def _lowest(links: DataFrame) -> DataFrame:
    """(u, v) with u's lowest neighbour ``m``; a hub's rows are spread over several keys."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    lowest = lowest.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return links.withColumn("s", F.pmod(F.hash("v"), F.lit(SPREAD))).join(lowest, ["u", "s"])


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    Each round points every node's larger neighbours, then its smaller ones, at the lowest
    node it knows, until nothing changes; the number of rounds grows with the logarithm of
    the longest chain. Every round is written below the shared checkpoint folder, so a lost
    executor costs one round at most. Links with a null end or equal ends, and repeated
    links, change nothing; an empty table gives an empty result.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    state = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    state = state.where(f"{left} is not null and {right} is not null and u != v").distinct()
    before, turn = None, 0
    while True:
        state.write.parquet(f"{folder}/{turn}")
        state = spark.read.schema(state.schema).parquet(f"{folder}/{turn}")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                state.select("v", "v").distinct()
            )
        before, turn = now, turn + 1
        both = state.union(state.select("v", "u"))
        large = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        small = _lowest(large)
        state = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .where("u != v")
            .distinct()
        )
