"""Approximate nearest neighbours by a permutation index.

Every vector is described by the order of its nearest pivots and posted in the inverted
files of the first few. A query reads the files of its own first pivots, ranks what it
finds by the footrule distance between the two orders, and compares the best exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.vectors import packed, unit, unpacked, usable
from kestrel.session import run_folder
from kestrel.sources.tables import table

PIVOTS, SAMPLE = 128, 2048
POSTED, PROBED = 8, 16
RERANKED, AT_LEAST = 0.1, 100
BLOCK, QUERY_BLOCK = 20_000, 2_000


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Spread pivots over a sample: each next one is the furthest from those chosen."""
    rows = unit(np.unique(sample, axis=0))
    chosen, nearest = [0], rows @ rows[0]
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return rows[chosen]


def _orders(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pivots from near to far, and each pivot's place in that order."""
    order = np.argsort(-(unit(rows) @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, dtype=np.uint8)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.uint8)[None, :], axis=1)
    return order, places


def _compare(queries: pd.DataFrame, found: pd.DataFrame, neighbours: int, share: float) -> pd.DataFrame:
    """Best rows of one inverted file, or a block of it, for each query that reads it."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    if not len(queries) or not len(found):
        return empty
    found = found.sort_values("vec_id")
    ids, vectors = found["vec_id"].to_numpy(), unpacked(found["vector"])
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    places = np.frombuffer(b"".join(found["places"]), dtype=np.uint8).reshape(len(found), -1)
    columns, out = np.ascontiguousarray(places.T), []
    for query in queries.itertuples():
        own = np.frombuffer(query.places, dtype=np.uint8)
        # Rows that an earlier file of this query holds as well are compared there.
        earlier = np.flatnonzero(own < own[query.pivot])
        new = (ids != query.vec_id) & ~(columns[earlier] < POSTED).any(axis=0)
        left = np.flatnonzero(new)
        if not len(left):
            continue
        other = columns[:, left]
        footrule = (np.maximum(other, own[:, None]) - np.minimum(other, own[:, None])).sum(axis=0, dtype=np.int32)
        kept = min(len(left), max(AT_LEAST, math.ceil(share * len(left))))
        if kept < len(left):
            left = left[np.argsort(footrule, kind="stable")[:kept]]
        vector = np.frombuffer(query.vector, dtype="<f8")
        # Summed row by row, so equal vectors score equally wherever they stand.
        score = (vectors[left] * vector).sum(axis=1) / (lengths[left] * math.sqrt((vector * vector).sum()))
        best = np.lexsort((ids[left], -score))[:neighbours]
        out.append(pd.DataFrame({"query_id": query.vec_id, "vec_id": ids[left][best], "score": score[best]}))
    return pd.concat(out) if out else empty


def _search(index: DataFrame, queries: DataFrame, probed: int, neighbours: int, share: float) -> DataFrame:
    posts = index.withColumn("pivot", F.explode(F.slice("nearest", 1, POSTED)))
    reads = queries.withColumn("pivot", F.explode(F.slice("nearest", 1, probed)))
    # One row per pivot: files and their queries are cut into blocks of bounded size.
    files = {r["pivot"]: r["count"] for r in posts.groupBy("pivot").count().collect()}
    readers = {r["pivot"]: r["count"] for r in reads.groupBy("pivot").count().collect()}

    def blocks(sizes: dict[int, int], most: int):
        return F.coalesce(
            F.try_element_at(F.create_map(*(F.lit(x) for p, n in sizes.items() for x in (p, -(-n // most)))), "pivot"), F.lit(1)
        ) if sizes else F.lit(1)

    def placed(rows: DataFrame, own: str, other: str, own_blocks, other_blocks) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.hash("vec_id"), own_blocks))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), other_blocks - 1)))

    in_files, in_readers = blocks(files, BLOCK), blocks(readers, QUERY_BLOCK)
    posts = placed(posts, "block", "reader", in_files, in_readers).groupBy("pivot", "block", "reader")
    reads = placed(reads, "reader", "block", in_readers, in_files).groupBy("pivot", "block", "reader")
    best = reads.cogroup(posts).applyInPandas(
        lambda q, v: _compare(q, v, neighbours, share), "query_id long, vec_id long, score double"
    )
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return best.withColumn("rank", rank).where(F.col("rank") <= neighbours)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, share: float = RERANKED) -> DataFrame:
    """The vectors of largest cosine to each query, found through the index.

    Both tables hold vec_id and embedding; a query isn't its own neighbour. Returns query_id,
    rank (from 1; ties go to the smaller vec_id), vec_id and score, the cosine in double
    precision. All vectors are indexed; PIVOTS pivots are chosen among SAMPLE of them.
    Embeddings that are null, zero, of another length than most, or hold null or non-finite
    components take no part, nor do rows without a vec_id. Repeated vec_ids are compared as
    if they were different vectors. A query whose files hold too few vectors reads all files,
    so it gets ``neighbours`` rows whenever there are as many. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "neighbours")
    sample = vectors.where("vec_id is not null and embedding is not null").select("vec_id", "embedding")
    sample = sample.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    good = sample["embedding"][usable(sample["embedding"])]
    dimension = int(good.map(len).mode().iloc[0]) if len(good) else 0
    good = good[good.map(len) == dimension]
    pivots = choose_pivots(np.stack(good), PIVOTS) if len(good) else np.empty((0, 0))

    def describe(frames):
        for frame in frames:
            frame = frame[usable(frame["embedding"], dimension)] if len(pivots) else frame[:0]
            if len(frame):
                rows = packed(frame["embedding"])
                order, places = _orders(np.frombuffer(b"".join(rows), dtype="<f8").reshape(len(rows), -1), pivots)
                yield pd.DataFrame(
                    {
                        "vec_id": frame["vec_id"],
                        "vector": rows,
                        "places": [p.tobytes() for p in places],
                        "nearest": list(order.astype(np.int32)),
                    }
                )

    schema = "vec_id long, vector binary, places binary, nearest array<int>"
    for name, rows in (("index", vectors), ("queries", queries)):
        rows.where("vec_id is not null").select("vec_id", "embedding").mapInPandas(describe, schema).write.parquet(f"{folder}/{name}")
    index, asked = (spark.read.schema(schema).parquet(f"{folder}/{name}") for name in ("index", "queries"))
    _search(index, asked, PROBED, neighbours, share).write.parquet(f"{folder}/found")
    found = spark.read.schema("query_id long, vec_id long, score double, rank int").parquet(f"{folder}/found")
    full = found.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"))
    short = asked.join(full, "vec_id", "left_anti")
    if not short.isEmpty():
        rest = _search(index, short, PIVOTS, neighbours, 1.0)
        found = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector among all ``embeddings``."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
