"""Per-group ranking, top-k and nesting of ranked lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``row_number`` within each group of ``keys`` following ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group.

    A ``row_number() <= k`` filter lets Spark plan a ``WindowGroupLimit`` on both sides of
    the shuffle, so a hot group is cut to ``k`` rows per map task before it is exchanged.
    """
    return rank_within(df, keys, order, name).filter(F.col(name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Global top ``k`` with a 1-based rank column.

    ``orderBy().limit()`` runs as ``TakeOrderedAndProject``: each task keeps k rows and
    only those reach the final merge, so ranking the k survivors needs no large shuffle.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def nest_ranked(df: DataFrame, key: str, rank: str, fields: Sequence[str], name: str) -> DataFrame:
    """One row per ``key`` with ``fields`` gathered into an array ordered by ``rank``.

    Groups arrive already cut to their top-k, so each collected list stays small.
    """
    entry = F.struct(F.col(rank).alias("_r"), *[F.col(f) for f in fields])
    ordered = F.array_sort(F.collect_list(entry))
    strip = F.transform(ordered, lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return df.groupBy(key).agg(strip.alias(name))


def prefix_sums(df: DataFrame, order: Sequence[Column], columns: Sequence[str],
                prefix: str = "cum_") -> DataFrame:
    """Running totals of ``columns`` along one global order, without a single-task window.

    Rows are range-partitioned and sorted by ``order`` and take an id encoding
    (partition, position). The table is checkpointed so that layout is fixed; one sum
    per partition (a table of partition-count rows, so its broadcast is bounded) gives
    each partition's offset, and a window inside each partition adds the rest.
    The result also holds ``_pos``, the 1-based global position.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True).withColumn("_part", F.shiftright(F.col("_mid"), 33))
    totals = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in columns])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in columns],
    )
    joined = ordered.join(F.broadcast(offsets), "_part")
    upto = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn("_pos", F.col("_off_n") + F.count(F.lit(1)).over(upto))
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_off_{c}") + F.sum(c).over(upto))
    return out.drop("_mid", "_part", "_off_n", *[f"_off_{c}" for c in columns])


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Dense 1-based position of every row in one global order, without a single-task window
    (see :func:`prefix_sums`)."""
    return prefix_sums(df, order, []).withColumn(name, F.col("_pos").cast("int")).drop("_pos")
