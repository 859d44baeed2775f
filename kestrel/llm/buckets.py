"""Compare the rows of each bucket of an index without collecting a bucket.

Postings are rows with a ``key`` (the bucket) and payload columns. They are shuffled and
sorted by key once, then read as a stream: whole small buckets are handed over together,
and a bucket of more than ``block`` rows is handed over block by block. The blocks of such
a bucket are written out and compared pair by pair in a second, usually empty, pass that
spreads the pairs of blocks over the cluster. No row is dropped and no task holds more
than two blocks of a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import run_folder


def whole_buckets(frames: Iterator[pd.DataFrame], block: int) -> Iterator[tuple[pd.DataFrame, int | None]]:
    """Regroup frames sorted by ``key``: (whole buckets, None) or (one block, its number)."""
    rest, part = None, 0
    for frame in frames:
        if not len(frame):
            continue
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        keys = frame["key"].to_numpy()
        if part:  # the frame goes on with a bucket that already gave blocks
            end = np.searchsorted(keys, keys[0], "right")
            if end < len(keys):
                yield frame.iloc[:end], part
                frame, keys, part = frame.iloc[end:], keys[end:], 0
        start = np.searchsorted(keys, keys[-1], "left")
        if start:
            yield frame.iloc[:start], None
        rest = frame.iloc[start:]
        while len(rest) > block:
            yield rest.iloc[:block], part
            rest, part = rest.iloc[block:], part + 1
    if rest is not None and len(rest):
        yield rest, part or None


def compare_buckets(
    postings: DataFrame,
    within: Callable[[pd.DataFrame], pd.DataFrame],
    between: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    result: str,
    block: int,
) -> DataFrame:
    """Run ``within`` on whole buckets and blocks, ``between`` on pairs of blocks.

    ``within`` gets rows sorted by key, perhaps of many buckets; ``between`` two blocks
    of the same bucket. Both return frames with the columns of the ``result`` DDL.
    The findings are written below the shared checkpoint folder and read back.
    """
    spark = postings.sparkSession
    payload = [c for c in postings.columns if c != "key"]
    names = [c.strip().split()[0] for c in result.split(",")]
    fields = {f.name: f.dataType.simpleString() for f in postings.schema}
    schema = f"{result}, part int, key {fields['key']}, " + ", ".join(f"p_{c} {fields[c]}" for c in payload)

    def first(frames):
        for rows, part in whole_buckets(frames, block):
            found = within(rows)
            if len(found):
                yield found.reindex(columns=[*names, "part", "key", *(f"p_{c}" for c in payload)])
            if part is not None:
                later = rows.rename(columns={c: f"p_{c}" for c in payload}).assign(part=part)
                yield later.reindex(columns=[*names, "part", "key", *(f"p_{c}" for c in payload)])

    folder = run_folder(spark, "buckets")
    out = postings.repartition("key").sortWithinPartitions("key").mapInPandas(first, schema)
    out.write.parquet(f"{folder}/first")
    out = spark.read.schema(out.schema).parquet(f"{folder}/first")
    blocks = out.where("part is not null").select("key", "part", *(F.col(f"p_{c}").alias(c) for c in payload))
    parts = blocks.groupBy("key").agg(F.max("part").alias("last"))
    pairs = (
        blocks.join(parts, "key")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .where("other != part")
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .select("key", "low", "high", "part", *payload)
    )

    def second(_, rows):
        left = rows["part"] == rows["low"]
        return between(rows[left].reset_index(drop=True), rows[~left].reset_index(drop=True)).reindex(columns=names)

    crossed = pairs.groupBy("key", "low", "high").applyInPandas(second, result)
    return out.where("part is null").select(*names).unionByName(crossed)


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all links among ``count`` items connect.

    ``near(i, rest)`` says which items of ``rest`` link with item i. An item leaves the
    search once it is reached, so a dense group costs little more than one comparison
    with one of its members.
    """
    rest, left, right = np.arange(count), [], []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            hit = near(at, rest)
            if hit.any():
                found, rest = rest[hit], rest[~hit]
                left.append(np.full(len(found), at))
                right.append(found)
                queue.extend(found)
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])
