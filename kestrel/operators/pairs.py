"""Blocked all-pairs scoring of factor vectors.

Scoring every (left, right) pair one row at a time would materialise |L| x |R| rows.
Tasks multiply blocks of vectors with NumPy instead, in tiles of bounded size, and emit
only what the caller keeps. The work stays quadratic, as the semantics require; what is
shuffled is the vectors, not their pairs.

* Where the answer is a list per left id (its top-k or its full ranking), a task holds one
  block of the left side while the whole right side streams by, so each list is finished
  where it began. The right side is copied once per block of the left side.
* Pairs above a threshold come from a self-join of large blocks, half of it scored.
* Where the pairs are given, they travel to the blocks that hold their two vectors.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.vectors import norm, usable

#: Vector entries of one block (16 MB), and scores that a task works on at once (32 MB).
BLOCK_VALUES, TILE_SCORES = 2**21, 2**22
#: Entries of the vectors of one side that given pairs are scored with at once (32 MB).
LOOKUP_VALUES = 2**23
#: Given pairs that are scored at once.
TILE_ROWS = 2**14
#: Scores of unfinished rankings that a task may hold (128 MB).
RANKED_SCORES = 2**24
#: Pairs that a task gathers before it groups them by id (96 MB).
GATHERED_PAIRS = 2**22
PAIR_SCHEMA = "left_id long, right_id long, score double"
RANKED_SCHEMA = f"{PAIR_SCHEMA}, rank int"
LISTS_SCHEMA = "left_id long, right_ids array<long>, scores array<double>"


def usable_vectors(df: DataFrame, id_col: str, vec_col: str, unit: bool = False) -> DataFrame:
    """(id, vec, dim) for rows whose vector is non-empty with no null or NaN entry.

    With ``unit`` the vectors are scaled to length one and zero vectors are dropped,
    so dot products become cosines.
    """
    vec = F.col(vec_col).cast("array<double>")
    out = df.select(F.col(id_col).cast("long").alias("id"), vec.alias("vec")).filter(usable(F.col("vec")))
    if unit:
        out = out.withColumn("_n", norm(F.col("vec"))).filter(F.col("_n") > 0)
        out = out.withColumn("vec", F.transform("vec", lambda v: v / F.col("_n"))).drop("_n")
    return out.withColumn("dim", F.size("vec"))


def _size(vectors: DataFrame) -> tuple[int, int]:
    """The number of vectors and the rows of one block of them."""
    rows, dim = vectors.agg(F.count("*"), F.max("dim")).first()
    return rows, max(1, BLOCK_VALUES // (dim or 1))


def _block_count(n: int, block_rows: int, min_blocks: int = 1) -> int:
    """Blocks for a side of ``n`` vectors: at most ``block_rows`` vectors each, and at
    least ``min_blocks`` so that the blocks keep every core busy."""
    return max(1, min(max(n, 1), max(math.ceil(n / block_rows), min_blocks)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _streamed(left: DataFrame, right: DataFrame, n_blocks: int) -> DataFrame:
    """Each block of the left side followed by the right side, longest vectors first."""
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    extra = [c for c in ("seen",) if c in left.columns]
    lefts = left.select(block.alias("blk"), "dim", F.lit(0).alias("side"), F.lit(0.0).alias("order"), "id", "vec", *extra)
    rights = right.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("blk"), "dim", F.lit(1).alias("side"),
                          (-F.col("norm")).alias("order"), "id", "vec", *(F.lit(None).alias(c) for c in extra))
    both = lefts.unionByName(rights).repartitionById(n_blocks, F.col("blk"))
    return both.sortWithinPartitions("blk", "dim", "side", "order").drop("order")


def _finished_lists(batches, start):
    """Per block of left vectors: ``start(ids, vectors, seen)``, ``add`` for each batch of right
    vectors of their length, and what ``done`` yields."""
    key, lefts, lists = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("blk", "dim", "side")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for begin, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if begin == end:
                continue
            rows, (*here, side) = batch.slice(begin, end - begin), keys[:, begin].tolist()
            if here != key:
                if lists is not None:
                    yield from lists.done()
                key, lefts, lists = here, [], None
            if side == 0:
                lefts.append(rows)
            elif lefts:
                if lists is None:
                    block = pa.Table.from_batches(lefts).combine_chunks().to_batches()[0]
                    seen = block.column("seen") if "seen" in block.schema.names else None
                    lists = start(block.column("id").to_numpy(), _matrix(block.column("vec")), seen)
                lists.add(rows.column("id").to_numpy(), _matrix(rows.column("vec")))
    if lists is not None:
        yield from lists.done()


def _ranked_batch(left_ids, right_ids, scores, ranks) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left_ids, pa.int64()), pa.array(right_ids, pa.int64()),
                                       pa.array(scores, pa.float64()), pa.array(ranks, pa.int32())],
                                      names=["left_id", "right_id", "score", "rank"])


class _Best:
    """The best ``k`` right ids of each left vector so far.

    Scores are first worked out in single precision, of vectors scaled to length one at most.
    Those that may be among the best, given the rounding, are then scored exactly.
    """

    def __init__(self, ids, vectors, seen, k: int, min_score: float | None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.linalg.norm(vectors, axis=1)
        self.scores, self.found = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), dtype=np.int64)
        self.floor = np.nextafter(-np.inf if min_score is None else min_score, np.inf)
        self.scales = np.where(self.norms > 0, self.norms, 1)
        self.scaled = (vectors / self.scales[:, None]).astype(np.float32)
        # More than the rounding of a sum of products can add up to, twice.
        self.margin = 2 * (vectors.shape[1] + 8) * np.finfo(np.float32).eps
        self.seen = None
        if seen is not None:
            sizes = seen.value_lengths().fill_null(0).to_numpy()
            self.seen = np.repeat(np.arange(len(ids)), sizes), seen.flatten().to_numpy()

    def add(self, ids, vectors) -> None:
        # No score exceeds the product of the lengths: lists that can't improve any more are left alone.
        longest = np.linalg.norm(vectors, axis=1).max()
        most = self.norms * longest * (1 + 1e-9)
        open_rows = np.flatnonzero(~(most < self.scores[:, -1]))
        known = at = np.zeros(0, dtype=np.int64)
        if self.seen is not None and len(self.seen[1]):
            order = np.argsort(ids)
            at = order[np.minimum(np.searchsorted(ids, self.seen[1], sorter=order), len(ids) - 1)]
            here = ids[at] == self.seen[1]
            known, at = self.seen[0][here], at[here]
        # Lengths whose product is no normal number can't be scaled.
        single = np.isfinite(most).all() and (most[self.norms > 0] > np.finfo(float).tiny).all()
        scaled = (vectors / longest).astype(np.float32) if single else vectors
        step = max(1, TILE_SCORES // len(ids))
        for begin in range(0, len(open_rows), step):
            rows = open_rows[begin : begin + step]
            scores = (self.scaled if single else self.vectors)[rows] @ scaled.T
            if not single:
                scores[np.isnan(scores)] = -np.inf
            place = np.minimum(np.searchsorted(rows, known), len(rows) - 1)
            inside = rows[place] == known
            scores[place[inside], at[inside]] = -np.inf
            least = np.maximum(self.scores[rows, -1], self.floor)
            if single:
                with np.errstate(over="ignore"):
                    least = np.maximum(least / (self.scales[rows] * longest), -2)
            if len(ids) > self.k and np.isneginf(self.scores[rows, -1]).any():
                least = np.maximum(least, np.partition(scores, len(ids) - self.k, axis=1)[:, -self.k])
            if single:
                least = (least - self.margin).astype(np.float32)
            # A flat search is several times as fast as one by rows and columns.
            row, column = np.divmod(np.flatnonzero(scores >= least[:, None]), len(ids))
            score = self._exact(rows[row], vectors, column) if single else scores[row, column]
            good = score >= self.floor
            self._merge(rows, row[good], ids[column[good]], score[good])

    def _exact(self, rows, vectors, columns) -> np.ndarray:
        scores = np.empty(len(rows))
        for begin in range(0, len(rows), TILE_ROWS):
            part = slice(begin, begin + TILE_ROWS)
            scores[part] = np.einsum("ij,ij->i", self.vectors[rows[part]], vectors[columns[part]])
        return scores

    def _merge(self, rows, row, found, score) -> None:
        touched = np.unique(row)
        old = self.scores[rows[touched]]
        kept = ~np.isneginf(old)
        row = np.concatenate([np.repeat(touched, kept.sum(axis=1)), row])
        found = np.concatenate([self.found[rows[touched]][kept], found])
        score = np.concatenate([old[kept], score])
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        first = rank < self.k
        self.scores[rows[row[first]], rank[first]] = score[first]
        self.found[rows[row[first]], rank[first]] = found[first]

    def done(self):
        row, place = np.nonzero(~np.isneginf(self.scores))
        left, found, score = self.ids[row], self.found[row, place], self.scores[row, place]
        # Vectors that share an id also share its list.
        order = np.lexsort((found, -score, left))
        left, found, score = left[order], found[order], score[order]
        rank = np.arange(len(left)) - np.searchsorted(left, left)
        first = rank < self.k
        yield _ranked_batch(left[first], found[first], score[first], rank[first] + 1)


class _Rankings:
    """Every right id of each left vector, best first."""

    def __init__(self, ids, vectors, seen):
        self.ids, self.vectors, self.right, self.scores = ids, vectors, [], []

    def add(self, ids, vectors) -> None:
        self.right.append(ids)
        self.scores.append(self.vectors @ vectors.T)

    def done(self):
        right = np.concatenate(self.right)
        by_id = np.argsort(right)
        right = right[by_id]
        for left in np.unique(self.ids):
            # Vectors that share an id also share its list.
            rows = np.flatnonzero(self.ids == left)
            scores = np.concatenate([s[rows] for s in self.scores], axis=1)[:, by_id].T.ravel()
            order = np.argsort(np.where(np.isnan(scores), -np.inf, -scores), kind="stable")
            yield _ranked_batch(np.full(len(order), left), right[order // len(rows)], scores[order], np.arange(1, len(order) + 1))


def _lists(left: DataFrame, right: DataFrame, block_rows: int, start) -> DataFrame:
    n_blocks = _block_count(left.count(), block_rows, 2 * left.sparkSession.sparkContext.defaultParallelism)
    streamed = _streamed(left, right.withColumn("norm", norm(F.col("vec"))), n_blocks)
    return streamed.mapInArrow(lambda it: _finished_lists(it, start), RANKED_SCHEMA)


def top_k_pairs(left: DataFrame, right: DataFrame, k: int, min_score: float | None = None,
                block_rows: int | None = None) -> DataFrame:
    """Per left id, the ``k`` right ids with the highest dot product (ties by right id), with their rank.

    ``left`` and ``right`` come from :func:`usable_vectors`. With ``min_score`` only
    scores strictly above it are kept. Where ``left`` has a column ``seen``, an array of
    right ids, those are left out before ranking.
    """
    rows = block_rows or min(_size(left)[1], max(1, BLOCK_VALUES // (2 * k)))
    return _lists(left, right, rows, lambda *block: _Best(*block, k, min_score))


def ranked_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every (left, right) dot product of equal-length vectors, ranked per left id (ties by right id).

    A task ranks as many left ids at once as its memory allows, so no score is shuffled.
    """
    return _lists(left, right, max(1, RANKED_SCORES // max(1, right.count())), _Rankings)


def _blocks(vectors: DataFrame, n_blocks: int, prefix: str) -> DataFrame:
    """Group vectors into one row per (dim, block): an array for each of their other columns."""
    columns = [c for c in vectors.columns if c != "dim"]
    return (
        vectors.withColumn("blk", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
        .groupBy("dim", "blk")
        .agg(F.collect_list(F.struct(*columns)).alias("rows"))
        .select("dim", F.col("blk").alias(f"{prefix}_blk"), *(F.col(f"rows.{c}").alias(f"{prefix}_{c}") for c in columns))
    )


def block_pairs(items: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Every pair of blocks of equal dimension as one row, the one with the lower number first.

    Blocks are copied once per other block and meet on both block numbers, so the pairs
    spread over the cluster.
    """
    cores = items.sparkSession.sparkContext.defaultParallelism
    rows, fitting = _size(items)
    # Enough blocks for about two of the B (B + 1) / 2 pairs per core.
    n = _block_count(rows, block_rows or fitting, math.ceil(math.sqrt(4 * cores)))
    left = _blocks(items, n, "l").withColumn("r_blk", F.explode(F.sequence(F.col("l_blk"), F.lit(n - 1))))
    right = _blocks(items, n, "r").withColumn("l_blk", F.explode(F.sequence(F.lit(0), F.col("r_blk"))))
    # Several partitions a pair, so that few pairs share a task.
    key = ["dim", "l_blk", "r_blk"]
    return left.repartition(n * (n + 1), *key).join(right.repartition(n * (n + 1), *key), key)


def scored_pairs(blocks: DataFrame, hits, lists: bool = False) -> DataFrame:
    """Pairs of distinct ids, both ways, from the places and scores that ``hits`` finds.

    ``hits`` is called once per pair of blocks with two mappings from column names to arrays,
    and yields (left places, right places, scores). With ``lists`` a row holds many pairs of a
    left id, as arrays.
    """
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                sides = [{c[2:]: batch.column(c)[i].values for c in batch.schema.names if c[:2] == side and c[2:] != "blk"}
                         for side in ("l_", "r_")]
                same = batch.column("l_blk")[i].as_py() == batch.column("r_blk")[i].as_py()
                ids = [side["id"].to_numpy() for side in sides]
                for left, right, score in hits(*sides):
                    a, b = ids[0][left], ids[1][right]
                    keep = a != b
                    a, b, score = a[keep], b[keep], score[keep]
                    for x, y in ((a, b),) if same else ((a, b), (b, a)):
                        yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.array(score)],
                                                         names=["left_id", "right_id", "score"])

    if lists:
        return blocks.mapInArrow(lambda batches: _gathered(run(batches)), LISTS_SCHEMA)
    return blocks.mapInArrow(run, PAIR_SCHEMA)


def pairs_above(items: DataFrame, threshold: float, block_rows: int | None = None, lists: bool = False) -> DataFrame:
    """Ordered pairs of distinct ids whose dot product is strictly above ``threshold``.

    A self-join: only block pairs (a, b) with a <= b are scored, and each hit in two
    different blocks is emitted in both directions. For ``lists`` see :func:`scored_pairs`.
    """
    def hits(left, right):
        L, R = _matrix(left["vec"]), _matrix(right["vec"])
        step = max(1, TILE_SCORES // len(R))
        for begin in range(0, len(L), step):
            scores = L[begin : begin + step] @ R.T
            a, b = np.nonzero(scores > threshold)
            yield a + begin, b, scores[a, b]

    return scored_pairs(block_pairs(items, block_rows), hits, lists)


def _gathered(batches):
    """Pairs as one row per left id, with arrays of its right ids and scores, many pairs at a time."""
    def grouped(parts):
        left, right, score = (np.concatenate([b.column(i).to_numpy() for b in parts]) for i in range(3))
        order = np.argsort(left, kind="stable")
        left = left[order]
        firsts = np.flatnonzero(np.append(True, left[1:] != left[:-1]))
        ends = pa.array(np.append(firsts, len(left)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(values[order])) for values in (right, score)]
        return pa.RecordBatch.from_arrays([pa.array(left[firsts]), *lists], names=["left_id", "right_ids", "scores"])

    parts, held = [], 0
    for batch in batches:
        if batch.num_rows:
            parts.append(batch)
            held += batch.num_rows
        if held >= GATHERED_PAIRS:
            yield grouped(parts)
            parts, held = [], 0
    if parts:
        yield grouped(parts)


def lists_above(items: DataFrame, threshold: float, block_rows: int | None = None) -> DataFrame:
    """(left_id, found): the pairs of :func:`pairs_above` as one array of (right_id, score) per left id, best first.

    Tasks gather the pairs of an id before they are shuffled, so that a pair takes 16 bytes there.
    """
    parts = pairs_above(items, threshold, block_rows, lists=True)
    # Shuffled first, or each task would try in vain to join the lists it has.
    joined = parts.repartition("left_id").groupBy("left_id").agg(F.collect_list(F.struct("right_ids", "scores")).alias("parts"))
    pairs = F.arrays_zip(F.flatten("parts.right_ids").alias("right_id"), F.flatten("parts.scores").alias("score"))
    ordered = F.array_sort(F.transform(pairs, lambda p: F.struct((-p["score"]).alias("k"), p["right_id"].alias("right_id"), p["score"].alias("score"))))
    return joined.select("left_id", F.transform(ordered, lambda p: F.struct(p["right_id"].alias("right_id"), p["score"].alias("score"))).alias("found"))


def with_pair_scores(pairs: DataFrame, left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                     name: str = "score") -> DataFrame:
    """Add to each pair of ids the dot product of their vectors, NaN where an id has none.

    ``left`` and ``right`` have one row per ``id`` with its ``features``, all of one length. A
    join would shuffle a vector with every pair. Here each task holds a block of either
    side, and the pairs come to it without vectors; a vector is copied once per block of
    the other side.
    """
    dim = left.select(F.size("features")).first()
    fitting = max(1, LOOKUP_VALUES // max(1, dim[0] if dim else 1))
    least = math.ceil(math.sqrt(4 * pairs.sparkSession.sparkContext.defaultParallelism))
    n_left, n_right = (_block_count(side.count(), fitting, least) for side in (left, right))

    def cell(left_block, right_block):
        return (left_block * n_right + right_block).cast("int").alias("_cell")

    def block(column: str, n: int):
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(n))

    def copied(vectors: DataFrame, copies: int) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("other")
        return vectors.select("id", F.col("features").cast("array<float>").alias("vec"), other)

    lefts = copied(left, n_right).select(cell(block("id", n_left), F.col("other")), F.lit(0).alias("side"), "id", "vec")
    rights = copied(right, n_left).select(cell(F.col("other"), block("id", n_right)), F.lit(1).alias("side"), "id", "vec")
    columns = pairs.columns

    def score(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        found, known = [], np.ones(len(rows), dtype=bool)
        for side, column in enumerate((left_id, right_id)):
            mine = vectors.filter(pa.array(vectors.column("side").to_numpy() == side)).combine_chunks()
            ids, wanted = mine.column("id").to_numpy(), rows.column(column).to_numpy()
            order = np.argsort(ids)
            places = np.searchsorted(ids, wanted, sorter=order)
            known &= places < len(ids)
            places = order[np.minimum(places, len(ids) - 1)] if len(ids) else places
            known[known] = ids[places[known]] == wanted[known]
            found.append((mine.column("vec"), places))
        scores, at = np.full(len(rows), np.nan), np.flatnonzero(known)
        if len(at):
            (L, i), (R, j) = ((_matrix(v.combine_chunks()), places) for v, places in found)
            for begin in range(0, len(at), TILE_ROWS):
                part = at[begin : begin + TILE_ROWS]
                scores[part] = np.einsum("ij,ij->i", L[i[part]], R[j[part]], dtype=np.float64)
        return rows.select(columns).append_column(name, pa.array(scores))

    schema = T.StructType([*pairs.schema.fields, T.StructField(name, T.DoubleType())])
    placed = pairs.select(cell(block(left_id, n_left), block(right_id, n_right)), *columns)
    return placed.groupBy("_cell").cogroup(lefts.unionByName(rights).groupBy("_cell")).applyInArrow(
        score, schema)


def _dot_batches(batches, left: str, right: str, name: str):
    for batch in batches:
        a, b = batch.column(left), batch.column(right)
        if batch.num_rows == 0:
            continue
        A = a.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        B = b.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        dots = np.einsum("ij,ij->i", A, B)
        yield batch.append_column(name, pa.array(dots, pa.float64()))


def with_row_dot(df: DataFrame, left: str, right: str, name: str = "dot") -> DataFrame:
    """Add the dot product of two equal-length ``array<double>`` columns, computed on
    Arrow batches with NumPy (many rows of short vectors, no per-row Python)."""
    schema = T.StructType(list(df.schema.fields) + [T.StructField(name, T.DoubleType())])
    return df.mapInArrow(lambda it: _dot_batches(it, left, right, name), schema)
