"""Writers: key-clustered tables, catalogue tables, single-file exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def publish_keyed(df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None,
                  tiebreak: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` range-partitioned and sorted on ``keys``.

    Files then hold sorted, nearly disjoint key ranges, so Parquet min/max statistics
    let a point or range lookup on the keys skip other files and row groups. ``tiebreak``
    columns extend the range key: a key holding a large share of the rows is then split
    over several files instead of one oversized task. Without an explicit
    ``partitions`` the range count follows the shuffle settings and adaptive execution
    sizes the output files from the data.
    """
    order = [*keys, *tiebreak]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def save_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Overwrite the catalogue table ``name``; with ``path`` its files live there."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


#: JSON's own default keeps milliseconds only.
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_single_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as exactly one JSON-lines file under ``path``.

    Only for exports that must be one file. ``repartition(1)`` keeps the upstream stages
    parallel; only the final write runs in one task.
    """
    df.repartition(1).write.mode("overwrite").option("timestampNTZFormat", EXACT_TIME).option(
        "timestampFormat", f"{EXACT_TIME}XXX").json(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Report export as CSV files."""
    df.write.mode("overwrite").option("header", str(header).lower()).csv(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Re-read a Parquet output so later steps start from the written table."""
    return spark.read.parquet(path)
