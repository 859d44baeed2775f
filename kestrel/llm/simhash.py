"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints are compared through an inverted index on their bytes. Two fingerprints that
differ in at most ``max_bits`` (4) bits agree in at least four of their eight bytes, so
the index is keyed by triples of byte positions chosen so that any four positions hold
one of the triples. Within a bucket the equal bytes are tallied, pairs below four are
discarded, and the rest are verified by their number of differing bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.buckets import compare_buckets, spanning_links
from kestrel.llm.components import connected_components
from kestrel.session import run_folder
from kestrel.sources.tables import table

SEED = 42
BYTES = 8
MAX_BITS = 4
CHUNK = 1 << 16


def position_triples() -> list[tuple[int, int, int]]:
    """Twenty triples of the eight byte positions; any four positions contain one.

    The positions fall into three classes. A triple lies within a class, or has two
    positions in one class and one in the next.
    """
    group = [i % 3 for i in range(BYTES)]
    kept = []
    for triple in combinations(range(BYTES), 3):
        held = [sum(group[i] == g for i in triple) for g in range(3)]
        if 3 in held or any(held[g] == 2 and held[(g + 1) % 3] == 1 for g in range(3)):
            kept.append(triple)
    return kept


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the lower-cased word shingles of a text, as an unsigned number.

    Bit b is set when it is set in more than half of the shingles' XXH64 values.
    """
    tokens = (text or "").encode("utf-8").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(tokens) - words + 1)
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    starts = starts[:last].tolist()
    ones = np.zeros(64, dtype=np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, last, CHUNK):
        spans = zip(starts[at : at + CHUNK], ends[at : at + CHUNK])
        values = np.array([hashed(line[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every whole text; null counts as empty."""

    def run(frames):
        for frame in frames:
            values = np.array([fingerprint(t, words) for t in frame["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": values.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fingerprint long")


def _close(values: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Tally equal bytes, then verify the differing bits of the pairs with enough of them."""
    differ = np.ascontiguousarray(values ^ other)
    hit = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1) >= BYTES - max_bits
    hit[hit] = np.bitwise_count(differ[hit]) <= max_bits
    return hit


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``max_bits`` bits.

    ``prints`` holds distinct fingerprints. Of a densely linked bucket only links that keep
    it connected are returned.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie in 0..{MAX_BITS}")

    def key(number, triple):
        value = F.lit(number).cast("long")
        for i in triple:
            value = F.shiftleft(value, 8).bitwiseOR(F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255)))
        return value

    keys = F.array(*(key(n, t) for n, t in enumerate(position_triples())))
    postings = prints.select(F.explode(keys).alias("key"), "fingerprint")

    def links(values, left, right):
        return pd.DataFrame({"a": values[left].view(np.int64), "b": values[right].view(np.int64)})

    def spanned(values):
        left, right = spanning_links(len(values), lambda i, rest: _close(values[rest], values[i], max_bits))
        return links(values, left, right)

    def within(rows):
        keys, values = rows["key"].to_numpy(), rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        found = [spanned(values[s : s + n]) for s, n in zip(starts[sizes > 8], sizes[sizes > 8])]
        small = np.repeat(sizes <= 8, sizes)
        for step in range(1, min(8, len(keys))):
            left = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
            left = left[_close(values[left], values[left + step], max_bits)]
            found.append(links(values, left, left + step))
        return pd.concat(found) if found else links(values, [], [])

    def between(one, two):
        return spanned(pd.concat([one, two])["fingerprint"].to_numpy(np.int64).view(np.uint64))

    return compare_buckets(postings, within, between, "a long, b long", block)


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate class of every document.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id: the smallest
    doc_id reachable over links between fingerprints that differ in at most ``max_bits``
    bits. Texts without words, null ones included, have fingerprint zero and link like any
    other. Rows that repeat a doc_id are returned as often as they occur; rows without a
    doc_id get the class of their fingerprint, which is null if no other row has it. An
    empty table gives an empty result; columns besides doc_id and text are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    prints = fingerprints(docs, words)
    prints.write.parquet(f"{folder}/prints")
    prints = spark.read.schema(prints.schema).parquet(f"{folder}/prints")
    texts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    joined = connected_components(near_links(texts.select("fingerprint"), max_bits), "a", "b")
    joined = texts.join(joined, texts["fingerprint"] == joined["node"], "left")
    classes = joined.select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("class"))
    lowest = classes.groupBy("class").agg(F.min("lowest").alias("component_id"))
    named = classes.join(lowest, "class").select("fingerprint", "component_id")
    named.write.parquet(f"{folder}/classes")
    named = spark.read.schema(named.schema).parquet(f"{folder}/classes")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table: four-word shingles, four bits."""
    return near_duplicates(table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each near-duplicate class.

    Of rows that repeat a doc_id one is kept. Rows without a doc_id stay. All columns are
    returned unchanged.
    """
    classes = near_duplicates(docs.select("doc_id", "text"), words, max_bits)
    gone = classes.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))
