"""Near-duplicate embeddings by binary codes of a random rotation.

A vector is rotated at random into CODE dimensions and kept as their signs, along with how
well the signs follow it. That gives an unbiased estimate of the cosine of two vectors
and a bound on its error; only pairs whose bound reaches the limit are compared exactly.
Vectors meet when a band of their code agrees.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.buckets import compare_buckets, spanning_links
from kestrel.llm.components import connected_components
from kestrel.llm.vectors import packed, unit, unpacked, usable
from kestrel.session import run_folder
from kestrel.sources.tables import table

CODE = 256
#: At a cosine of 0.93 two vectors share a band of 12 signs with a chance of 0.21, and one of 21 bands with 0.994.
BANDS, BAND_BITS = 21, 12
#: Standard errors added to an estimate: a pair in 30,000 is misjudged.
SURE = 4.0
SEED = 11
BLOCK = 4096
STEPS = 8


def rotation(dimension: int) -> np.ndarray:
    """CODE or more orthonormal directions, or whole rotations side by side, from a fixed seed."""
    size = max(CODE, dimension)
    turned, _ = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, dimension)))
    return turned.T * np.sqrt(size / dimension) if size == dimension else turned.T


class Codes:
    """Codes and exact vectors of some rows, to compare pairs of them."""

    def __init__(self, rows: pd.DataFrame, limit: float):
        self.limit = limit
        self.ids, self.copies = rows["id"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64)
        self.exact = unit(unpacked(rows["vector"]))
        self.turned = self.exact @ rotation(self.exact.shape[1])
        self.signs = np.where(self.turned > 0, 1.0, -1.0) / np.sqrt(self.turned.shape[1])
        self.align = rows["align"].to_numpy(np.float64)
        self.error = SURE * np.sqrt(np.maximum(0, 1 - self.align**2)) / self.align / np.sqrt(self.turned.shape[1] - 1)
        self.bands = np.frombuffer(b"".join(rows["bands"]), dtype="<u2").reshape(len(rows), BANDS)
        self.band = rows["band"].to_numpy(np.int64)

    def linked(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Which pairs reach the limit: estimated first, and exactly where that leaves a chance."""
        hit = np.zeros(len(one), dtype=bool)
        for at in range(0, len(one), 1 << 15):
            a, b = one[at : at + (1 << 15)], two[at : at + (1 << 15)]
            guess = np.einsum("ij,ij->i", self.signs[a], self.turned[b]) / self.align[a]
            open_ = np.flatnonzero(guess + self.error[a] >= self.limit)
            exact = (self.exact[a[open_]] * self.exact[b[open_]]).sum(axis=1)
            hit[at + open_[exact >= self.limit]] = True
        return hit

    def first_meeting(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether the pair's first common band is the one at hand, so it counts once."""
        return np.argmax(self.bands[one] == self.bands[two], axis=1) == self.band[one]

    def report(self, one: np.ndarray, two: np.ndarray, spans: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
        """Links of each vector (a, n) and links that connect them (a, b)."""
        new = self.first_meeting(one, two)
        ends, others = np.concatenate([one[new], two[new]]), np.concatenate([two[new], one[new]])
        totals = np.bincount(ends, weights=self.copies[others], minlength=len(self.ids)).astype(np.int64)
        some = np.flatnonzero(totals)
        counts = pd.DataFrame({"a": self.ids[some], "b": pd.array([None] * len(some), "Int64"), "n": totals[some]})
        links = pd.DataFrame({"a": self.ids[spans[0]], "b": pd.array(self.ids[spans[1]], "Int64"), "n": 0})
        return pd.concat([counts, links], ignore_index=True)

    def group(self, start: int, size: int, cut: int = 0) -> pd.DataFrame:
        """All pairs of a run of rows; with ``cut`` only those across it."""
        near = np.zeros((size, size), dtype=bool)
        for i in range(cut or size - 1):
            other = np.arange(max(i + 1, cut), size)
            near[i, other] = self.linked(np.full(len(other), start + i), start + other)
        one, two = np.nonzero(near)
        near |= near.T
        left, right = spanning_links(size, lambda i, rest: near[i, rest])
        return self.report(start + one, start + two, (start + left, start + right))


def link_vectors(vectors: DataFrame, limit: float) -> DataFrame:
    """(a, b, n): vector a has n further links, or, where b is given, a links with b.

    ``vectors`` holds distinct vectors: id, label, copies, vector, align and bands.
    """
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("bands", 2 * i + 1, 2)))
    posts = vectors.select("*", band.alias("band", "value"))
    posts = posts.select(
        F.xxhash64("label", F.length("vector"), "band", "value").alias("key"), "id", "copies", "vector", "align", "bands", "band"
    )

    def within(rows):
        keys = rows["key"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        taken = np.repeat(sizes > 1, sizes)
        found = []
        for _, part in rows[taken].groupby(rows["vector"].map(len)[taken], sort=False):
            codes, keys = Codes(part, limit), part["key"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            small = np.repeat(sizes <= STEPS, sizes)
            for step in range(1, min(STEPS, len(keys))):
                one = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
                one = one[codes.linked(one, one + step)]
                found.append(codes.report(one, one + step, (one, one + step)))
            found += [codes.group(s, n) for s, n in zip(starts[sizes > STEPS], sizes[sizes > STEPS])]
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "n": []})

    def between(one, two):
        return Codes(pd.concat([one, two], ignore_index=True), limit).group(0, len(one) + len(two), len(one))

    return compare_buckets(posts, within, between, "a long, b long, n long", BLOCK)


def near_duplicate_vectors(vectors: DataFrame, limit: float = 0.93) -> DataFrame:
    """Links and near-duplicate class of every vector.

    Vectors of the same label link when their cosine is at least ``limit``. Returns vec_id,
    n_links (other vectors linked directly), component_id (the smallest vec_id reachable)
    and kept (whether that is the vector itself). A null label, and an embedding that is
    null, zero or holds null or non-finite components, links with nothing, nor do embeddings
    of different lengths. Equal vectors are compared once and counted as often as they
    occur. Rows without a vec_id are left out; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector-duplicates")

    def encode(frames):
        for frame in frames:
            good = usable(frame["embedding"]) & frame["label"].notna().to_numpy()
            out = pd.DataFrame({"vec_id": frame["vec_id"], "label": frame["label"]})
            vector, align, bands = ([None] * len(frame) for _ in range(3))
            lengths = frame["embedding"].map(lambda v: 0 if v is None else len(v)).to_numpy()
            for size in set(lengths[good].tolist()):
                at = np.flatnonzero(good & (lengths == size))
                rows = packed(frame["embedding"].iloc[at])
                turned = unit(np.frombuffer(b"".join(rows), dtype="<f8").reshape(len(at), -1)) @ rotation(size)
                fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
                bits = (turned[:, : BANDS * BAND_BITS] > 0).reshape(len(at), BANDS, BAND_BITS)
                codes = (bits << np.arange(BAND_BITS)).sum(axis=2).astype("<u2")
                for i, row, a, code in zip(at, rows, fit, codes):
                    vector[i], align[i], bands[i] = row, a, code.tobytes()
            yield out.assign(vector=vector, align=align, bands=bands)

    label = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, vector binary, align double, bands binary"
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding", "label").mapInPandas(encode, schema)
    rows.write.parquet(f"{folder}/codes")
    rows = spark.read.schema(schema).parquet(f"{folder}/codes")
    same = rows.where("vector is not null").groupBy("label", "vector")
    distinct = same.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("align").alias("align"), F.min("bands").alias("bands"))
    links = link_vectors(distinct, limit)
    classes = connected_components(links.where("b is not null"), "a", "b")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    found = (
        distinct.select("label", "vector", "id", "copies")
        .join(counts, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("c"))
    )
    component = F.coalesce("c", "vec_id")
    return rows.select("vec_id", "label", "vector").join(found, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among the ``embeddings``, by label, from a cosine of 0.93."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
