"""Score toxic language after undoing disguised spellings.

A disguised word is seen as the output of a noisy channel: letters written as digits or
signs, drawn out, or set apart by signs or blanks. Every such chunk becomes a lattice of
letters, in which a Viterbi search finds the likeliest original under a character model
of the whole corpus. A linear model then scores the words and word beginnings restored.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.sources.tables import table

#: Letters that digits and signs stand for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
}
SEPARATORS = set(" .-_*~'/\\,:;#%&=^")
LETTERS = 28  # a blank, a to z, any other letter
ORDER = 4
SWAP, SKIP, BREAK = 1.0, 0.5, 3.0
STEMS = (4, 5)
EXAMPLES = 20_000
FEATURES = 2_000
CACHED = 150_000
CHUNK = 1 << 20
TOGETHER = 500
WINDOW = 128
#: Three or more letters or short fragments in a row, set apart by any white space.
SPACED = re.compile(r"(?<!\S)\S{1,3}+(?:\s++\S{1,3}+(?!\S)){2,}+")
DRAWN_OUT = re.compile(r"(.)\1\1")
LONG_RUN = re.compile(r"(.)\1{3,}")
#: Numbers and amounts, whose digits and signs stand for themselves.
NUMBER = re.compile(r"[$|!]?[\d.,:;/%^*=~+()-]*[$!|]?")
EDGES = ".,;:?\"'`)]}>[{<*%#&=~^_-/\\"
WORDS = re.compile(r"[^\W\d_]+")

_CODES = np.zeros(256, dtype=np.int32)
_CODES[ord("a") : ord("z") + 1] = _CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CODES[128:] = 27


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a character after three others, counted over all texts."""
    size = LETTERS**ORDER

    def run(frames):
        counts = np.zeros(size, dtype=np.int64)
        for texts in (f["text"].iloc[at : at + TOGETHER] for f in frames for at in range(0, len(f), TOGETHER)):
            data = np.frombuffer("   ".join(t for t in texts if t).encode("utf-8"), dtype=np.uint8)
            for at in range(0, len(data), CHUNK):
                codes = _CODES[data[at : at + CHUNK + ORDER - 1]]
                # Runs of blanks, signs and other letters count as one.
                codes = codes[np.append(True, codes[1:] != codes[:-1]) | (codes > 0) & (codes < 27)]
                grams = np.zeros(max(0, len(codes) - ORDER + 1), dtype=np.int32)
                for i in range(ORDER):
                    grams = grams * LETTERS + codes[i : len(grams) + i]
                counts += np.bincount(grams, minlength=size)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"gram": seen.astype(np.int32), "n": counts[seen]})

    # At most LETTERS^ORDER rows, whatever the size of the corpus.
    found = docs.select("text").mapInPandas(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(size, 0.02)
    counts[found["gram"].to_numpy(np.int64)] += found["n"].to_numpy(np.float64)
    counts = counts.reshape(-1, LETTERS)
    return np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32).reshape(-1)


def restore(chunk: str, model: np.ndarray) -> str:
    """The likeliest original of a lower-case chunk; words are set apart by blanks."""
    states = {0: (0.0, "")}  # the last three codes -> cost and text so far
    keep = LETTERS ** (ORDER - 1)
    before = ""
    for at, char in enumerate(chunk + " "):
        options = []
        if char.isalpha():
            options.append((char, 0.0))
            if char == before and char * 3 in chunk[max(0, at - 2) : at + 3]:
                options.append(("", SKIP))
        elif at == len(chunk):
            options.append((" ", 0.0))
        else:
            options += [(letter, SWAP) for letter in LOOKALIKES.get(char, "")]
            options.append((" ", BREAK if char in LOOKALIKES else SKIP))
            if char in SEPARATORS or char == before:
                options.append(("", SKIP))
        following: dict[int, tuple[float, str]] = {}
        for state, (cost, text) in states.items():
            for letter, price in options:
                if not letter or letter == " " and text.endswith(" "):
                    to, total, grown = state, cost + price, text
                else:
                    gram = state * LETTERS + _code(letter)
                    to, total, grown = gram % keep, cost + price - float(model[gram]), text + letter
                if to not in following or total < following[to][0]:
                    following[to] = (total, grown)
        states, before = following, char
    return min(states.values())[1]


class Reader:
    """Words and word beginnings of texts, disguised ones restored; chunks are remembered."""

    def __init__(self, model: np.ndarray, wanted: dict[str, int] | None = None):
        self.model, self.wanted = model, wanted
        self.known: dict[str, tuple] = {}

    def _features(self, words: list[str]) -> tuple:
        found = {f for w in words for f in (w, *(f"{w[:n]}-" for n in STEMS if len(w) >= n))}
        return tuple(sorted(found)) if self.wanted is None else tuple(sorted(self.wanted[f] for f in found if f in self.wanted))

    def _read(self, chunk: str) -> tuple:
        plain = chunk.strip(EDGES)
        while len(plain) > 3 and plain[-1] in "$!|+(@" and plain[-3:] == plain[-1] * 3:
            plain = plain.rstrip(plain[-1]).rstrip(EDGES)
        if plain.isalpha() and not DRAWN_OUT.search(plain):
            return self._features([plain])
        words = WORDS.findall(plain)
        if words or not NUMBER.fullmatch(plain):
            words += self._restored(plain)
        return self._features(words)

    def _restored(self, disguised: str) -> list[str]:
        """The words of a disguised stretch, a long one decoded in windows that overlap by half.

        A word cut by the edge of a window is left to the next window, where it is whole.
        """
        if len(disguised) > WINDOW:
            disguised = LONG_RUN.sub(r"\1\1\1", disguised)
        words = []
        for at in range(0, max(1, len(disguised) - WINDOW // 2), WINDOW // 2):
            found = restore(disguised[at : at + WINDOW], self.model).split()
            if at + WINDOW < len(disguised):
                found = found[:-1]
            words += found[1:] if at else found
        return words

    def read(self, text: str | None) -> set:
        """The features of a whole text."""
        text = (text or "").lower()
        if len(self.known) > CACHED:
            self.known.clear()
        known, found = self.known, set()
        for chunk in set(text.split()):
            features = known.get(chunk)
            if features is None:
                features = known[chunk] = self._read(chunk)
            if features:
                found.update(features)
        for spaced in SPACED.findall(text):
            spaced = " ".join(spaced.split())
            features = known.get(spaced)
            if features is None:
                features = known[spaced] = self._features(self._restored(spaced))
            found.update(features)
        return found


def fit_weights(labelled: DataFrame, model: np.ndarray, examples: int = EXAMPLES) -> tuple[dict[str, float], float]:
    """Feature weights and offset, learnt from rows of text and toxic (0 or 1).

    About ``examples`` rows are used, chosen by a hash of the text. The FEATURES features
    whose share of toxic texts departs most from the average take part.
    """
    spark = labelled.sparkSession
    labelled = labelled.where("toxic is not null").select("text", F.col("toxic").cast("double").alias("label"))
    rows = labelled.count()
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53

    def run(frames):
        reader = Reader(model)
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "words": [sorted(reader.read(t)) for t in frame["text"]]})

    schema, folder = "label double, words array<string>", run_folder(spark, "toxicity")
    labelled.where(draw < min(1.0, examples / max(1, rows))).mapInPandas(run, schema).write.parquet(folder)
    sample = spark.read.schema(schema).parquet(folder)
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < toxic < total:
        return {}, -30.0 if not toxic else 30.0
    share = toxic / total
    surplus = (F.sum("label") - share * F.count("*")) / F.sqrt(F.count("*") * share * (1 - share))
    words = (
        sample.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), surplus.alias("surplus"))
        .where("n >= 3 and abs(surplus) >= 3")
        .orderBy(F.abs("surplus").desc(), "word")
        .limit(FEATURES)
    )
    words = [r["word"] for r in words.collect()]
    if not words:
        return {}, math.log(share / (1 - share))
    vectors = CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="features", minTF=0.0)
    fitted = LogisticRegression(regParam=2e-4, maxIter=80, standardization=False).fit(vectors.transform(sample).select("features", "label"))
    return dict(zip(words, fitted.coefficients.toArray().tolist())), fitted.intercept


def score_toxicity(docs: DataFrame, labelled: DataFrame, column: str = "toxicity") -> DataFrame:
    """Add the score ``column`` (0 to 1) to the documents, replacing a column of that name.

    ``labelled`` holds texts and their ``toxic`` labels; only its text decides a document's
    score. The character model covers all of ``docs``. Null and empty texts are scored like
    texts without any known word. Without labels every score is near 0; with labels of one
    kind alone it is near that kind. Repeated rows score alike; an empty table stays empty.
    """
    model = character_model(docs)
    weights, offset = fit_weights(labelled, model)
    places = {word: i for i, word in enumerate(weights)}
    values = list(weights.values())
    names = [c for c in docs.columns if c != column]

    def run(frames):
        reader = Reader(model, places)
        for frame in frames:
            sums = (offset + math.fsum(values[i] for i in reader.read(t)) for t in frame["text"])
            frame[column] = [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums]
            yield frame

    kept = docs.select(*names)
    return kept.mapInPandas(run, kept.withColumn(column, F.lit(0.0)).schema)


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with labels, but for the fifth of the documents that is held out."""
    labels = labels.where("toxic is not null and crc32(cast(doc_id as string)) % 5 != 0").select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic")


def score_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learnt from four fifths of the ``labels``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, _labelled(docs, table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        F.expr("crc32(cast(doc_id as string)) % 5 = 0").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Keep the documents that score below ``limit``, with their columns unchanged."""
    score = "toxicity"
    while score in docs.columns:
        score += "_"
    return score_toxicity(docs, _labelled(docs, labels), score).where(F.col(score) < limit).select(*docs.columns)
