"""Identify languages in two steps: the family first, then the language within it.

Both steps let linear support vector machines, one for each pair of classes, vote on
hashed character sequences of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import table

#: ISO 639-1 codes of the larger families; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"
BUCKETS = 1024
EXAMPLES = 6000
PENALTY = 0.1
CHUNK = 1 << 20


def _hashed(data: np.ndarray) -> Iterable[np.ndarray]:
    """Buckets of all sequences of two, three and four bytes."""
    codes = data.astype(np.uint32)
    for size in (2, 3, 4):
        value = np.full(max(0, len(codes) - size + 1), size, dtype=np.uint32)
        for i in range(size):
            value = (value ^ codes[i : len(codes) - size + 1 + i]) * np.uint32(16777619)
        yield (value >> np.uint32(15)) % np.uint32(BUCKETS)


def profile(text: str) -> np.ndarray:
    """Hash bucket frequencies as a unit vector, with words set off by single blanks."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode("utf-8").split()) + b" ", dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(data), CHUNK):  # neighbouring chunks share three bytes
        for buckets in _hashed(data[at : at + CHUNK + 3]):
            counts += np.bincount(buckets, minlength=BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


@dataclass
class PairwiseVote:
    """Linear machines for each pair of classes; the class with most votes wins."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, shares: np.ndarray) -> tuple[str, float]:
        """The winner and how sure its closest duel was, from 0.5 upward when it won all."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.weights @ shares + self.offsets
        sure = 1 / (1 + np.exp(-2 * np.clip(margins, -30, 30)))
        votes, least = np.zeros(len(self.classes)), np.ones(len(self.classes))
        for (one, two), p in zip(self.pairs, sure):
            votes[one if p >= 0.5 else two] += 1
            least[one], least[two] = min(least[one], p), min(least[two], 1 - p)
        best = int(np.lexsort((-least, -votes))[0])
        return self.classes[best], float(least[best])


def fit_machine(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Weights and offset of a linear support vector machine with squared hinge loss.

    Each step solves the least squares problem of the rows inside the margin, until they
    stay the same.
    """
    rows = np.column_stack([rows, np.ones(len(rows), dtype=np.float32)])
    penalty = np.diag(np.full(rows.shape[1], PENALTY, dtype=np.float32))
    weights, inside = np.zeros(rows.shape[1], dtype=np.float32), np.ones(len(rows), dtype=bool)
    for _ in range(10):
        near = rows[inside]
        weights = np.linalg.solve(near.T @ near + penalty, near.T @ signs[inside])
        before, inside = inside, signs * (rows @ weights) < 1
        if (inside == before).all() or not inside.any():
            break
    return weights


def _fit_pairs(rows: np.ndarray, names: np.ndarray, classes: list[str]) -> PairwiseVote:
    pairs = list(combinations(range(len(classes)), 2))
    fitted = np.zeros((len(pairs), BUCKETS + 1), dtype=np.float32)
    for i, (a, b) in enumerate(pairs):
        taken = (names == classes[a]) | (names == classes[b])
        fitted[i] = fit_machine(rows[taken], np.where(names[taken] == classes[a], 1, -1).astype(np.float32))
    return PairwiseVote(classes, pairs, fitted[:, :-1], fitted[:, -1])


def fit_languages(labelled: DataFrame, examples: int = EXAMPLES) -> tuple[PairwiseVote, dict[str, PairwiseVote]]:
    """Fit the family vote and one vote per family on rows of text and lang.

    About ``examples`` documents are used, as many of each language as there are, chosen by
    a hash of the text; rows without text or lang teach nothing. Only their vectors of
    BUCKETS numbers reach the driver.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return PairwiseVote([UNKNOWN], [], np.empty((0, BUCKETS)), np.empty(0)), {}
    each = examples / len(sizes)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53

    def run(frames):
        for frame in frames:
            yield pd.DataFrame({"lang": frame["lang"], "profile": [profile(t).tobytes() for t in frame["text"]]})

    sample = labelled.where(draw < share[F.col("lang")]).mapInPandas(run, "lang string, profile binary").toPandas()
    rows = np.frombuffer(b"".join(sample["profile"]), dtype=np.float32).reshape(-1, BUCKETS)
    langs = sample["lang"].to_numpy(str)
    families = np.array([FAMILY.get(lang, lang) for lang in langs])
    members: dict[str, list[str]] = {}
    for lang in sorted(set(langs.tolist())):
        members.setdefault(FAMILY.get(lang, lang), []).append(lang)
    return _fit_pairs(rows, families, sorted(members)), {f: _fit_pairs(rows, langs, m) for f, m in members.items()}


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score from 0 to 1) of every whole text.

    ``labelled`` gives the texts and langs to learn from; only the text decides a prediction.
    A text that is null or has no letter is ``und`` with score 0, as is every text when
    there is nothing to learn from. Repeated rows are returned as often as they occur.
    """
    families, languages = fit_languages(labelled)

    def predict(text: str | None) -> tuple[str, float]:
        if text is None or not languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        shares = profile(text)
        family, sure = families.predict(shares)
        lang, surer = languages[family].predict(shares)
        return lang, sure * surer

    def run(frames):
        for frame in frames:
            found = [predict(t) for t in frame["text"]]
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
            )

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learnt from three quarters of its labelled rows."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
