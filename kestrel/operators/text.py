"""Text operators: whitespace tokens, exact term weights, dictionary segmentation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

from pyspark.ml.feature import Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words of a dictionary that every task may hold as a trie.
TRIE_WORDS = 1_000_000
#: Relative difference below which sums of logarithms don't decide between two splits.
CLOSE = 1e-9


def tokenize(df: DataFrame, text: str, out: str = "tokens") -> DataFrame:
    """Lower-case and split at each single whitespace character.

    Inner and leading empty tokens stay, trailing ones go, an empty text gives one
    empty token (``pyspark.ml`` ``Tokenizer`` semantics, run in the JVM).
    """
    return Tokenizer(inputCol=text, outputCol=out).transform(df)


def term_weights(tokens: DataFrame, doc: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """Exact TF-IDF per (document, term) with ``weight = tf * ln((N + 1) / (df + 1))``.

    Empty tokens are dropped. Term counts per document combine map-side; document
    frequencies come from the (document, term) pairs, one row per term, joined back on
    the term (AQE splits the partitions of very common terms).
    """
    n_docs = tokens.count()
    pairs = (
        tokens.select(doc, F.explode(tokens_col).alias("term"))
        .filter(F.col("term") != "")
        .groupBy(doc, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    doc_freq = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    return pairs.join(doc_freq, "term").select(doc, "term", "tf", "df", (F.col("tf") * idf).alias("weight"))


def load_dictionary(lexicon: DataFrame, word: str = "word", min_length: int = 2) -> DataFrame:
    """Distinct trimmed words of at least ``min_length`` characters."""
    trimmed = F.trim(F.col(word))
    return lexicon.select(trimmed.alias("word")).filter(F.length("word") >= min_length).distinct()


def _candidates(text: Column, lengths: list[int]) -> Column:
    """Array of (start, length, substring) for every substring of the given lengths."""
    def at_length(n):
        starts = F.sequence(F.lit(1), F.length(text) - n + 1)
        grams = F.transform(starts, lambda p: F.struct(p.alias("start"), n.alias("len"),
                                                       F.substring(text, p, n).alias("word")))
        empty = F.array().cast("array<struct<start:int,len:int,word:string>>")
        return F.when(F.length(text) >= n, grams).otherwise(empty)

    return F.flatten(F.transform(F.array(*map(F.lit, lengths)), at_length))


def word_trie(words: Iterable[str]) -> dict:
    """Nested dictionaries by character; the word that ends at a node is kept under ``''``."""
    root: dict = {}
    for word in words:
        node = root
        for char in word:
            node = node.setdefault(char, {})
        node[""] = word
    return root


def words_at(trie: dict, text: str, start: int) -> Iterator[str]:
    """The words of a trie that begin at a place in a text, shortest first."""
    node = trie
    for at in range(start, len(text)):
        node = node.get(text[at])
        if node is None:
            return
        if "" in node:
            yield node[""]


def _joined_words(docs: DataFrame, dictionary: DataFrame, text: str, min_length: int) -> DataFrame:
    """Word hits of each row through a join with the dictionary, however large that is."""
    sizes = dictionary.select(F.length("word").alias("n")).where(F.col("n") >= min_length).distinct()
    lengths = sorted(r["n"] for r in sizes.collect()) or [min_length]
    numbered = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    grams = numbered.select("_row", F.explode(_candidates(F.col(text), lengths)).alias("g")).select("_row", "g.*")
    hits = grams.join(dictionary.select("word"), "word").groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("start", "len", "word"))).alias("_hits"))
    found = numbered.join(hits, "_row", "left").drop("_row")
    return found.withColumn("_words", F.coalesce(F.col("_hits")["word"], F.array().cast("array<string>"))).drop("_hits")


def segment(docs: DataFrame, dictionary: DataFrame, doc: str, text: str, keep: list[str] | None = None,
            sep: str | None = None, out: str = "tokens", min_length: int = 2,
            trie_words: int = TRIE_WORDS) -> DataFrame:
    """Every dictionary word occurring in ``text``, overlaps included, by start then length.

    A dictionary of up to ``trie_words`` words travels to the tasks as a trie, and one pass
    over each text finds its words without a shuffle. A larger one is joined with the texts'
    substrings. Rows without a match keep an empty list; rows without a text are left out.
    With ``sep`` the tokens are joined into one string.
    """
    keep = keep or []
    base = docs.filter(F.col(text).isNotNull()).select(doc, *keep, text)
    dictionary = dictionary.filter(F.length("word") >= min_length)
    words = [r["word"] for r in dictionary.select("word").limit(trie_words + 1).collect()]
    if len(words) > trie_words:
        found = _joined_words(base, dictionary, text, min_length)
    else:
        def run(frames):
            trie = word_trie(words)
            for frame in frames:
                frame["_words"] = [[w for at in range(len(t)) for w in words_at(trie, t, at)] for t in frame[text]]
                yield frame

        found = base.mapInPandas(run, T.StructType([*base.schema, T.StructField("_words", T.ArrayType(T.StringType()))]))
    tokens = F.col("_words") if sep is None else F.array_join("_words", sep)
    return found.select(doc, *keep, tokens.alias(out))


class LikeliestSplit:
    """Cuts texts into words and single characters so that the product of their weights is greatest.

    A word weighs its frequency divided by the sum of all; a single character that is no
    word weighs as much as the rarest word. Among equally likely splits the one whose first
    differing piece is longer wins.
    """

    def __init__(self, frequencies: dict[str, int]):
        self.frequencies, self.trie = frequencies, word_trie(frequencies)
        self.total, self.rarest = sum(frequencies.values()), min(frequencies.values(), default=1)

    def _weight(self, piece: str) -> int:
        return self.frequencies.get(piece, self.rarest)

    def _beats(self, text: str, at: int, one: int, two: int, sizes: list[int]) -> bool:
        """Whether a first piece of ``one`` characters is at least as likely as one of ``two``, exactly.

        From where both splits meet again they are the same, so only what lies before counts.
        """
        ends, weights, pieces = [at + one, at + two], [self._weight(text[at : at + one]), self._weight(text[at : at + two])], [1, 1]
        while ends[0] != ends[1]:
            behind = ends.index(min(ends))
            start = ends[behind]
            ends[behind] = start + sizes[start]
            weights[behind] *= self._weight(text[start : ends[behind]])
            pieces[behind] += 1
        return weights[0] * self.total ** pieces[1] >= weights[1] * self.total ** pieces[0]

    def split(self, text: str) -> list[str]:
        """The pieces of a text, from its end backwards in the search and in order here."""
        likely, sizes = [0.0] * (len(text) + 1), [1] * len(text)
        for at in range(len(text) - 1, -1, -1):
            best, size = None, 1
            lengths = sorted({1, *map(len, words_at(self.trie, text, at))})
            for length in lengths:
                value = likely[at + length] + math.log(self._weight(text[at : at + length]) / max(1, self.total))
                if best is None or value > best + CLOSE * (1 + abs(best)):
                    best, size = value, length
                elif value >= best - CLOSE * (1 + abs(best)) and self._beats(text, at, length, size, sizes):
                    best, size = value, length
            likely[at], sizes[at] = best, size
        pieces, at = [], 0
        while at < len(text):
            pieces.append(text[at : at + sizes[at]])
            at += sizes[at]
        return pieces


def segment_likeliest(docs: DataFrame, lexicon: DataFrame, doc: str, text: str, keep: list[str] | None = None,
                      sep: str = "/", out: str = "segmented") -> DataFrame:
    """The words of each text's likeliest split (see :class:`LikeliestSplit`), joined by ``sep``.

    ``lexicon`` has ``word`` and ``freq``. Blanks around words don't count, nor do empty
    words and frequencies below 1; of repeated words the highest frequency holds. Single
    characters are left out of the result, and so are rows without a text. The lexicon
    travels to the tasks whole, so it must fit in their memory.
    """
    keep = keep or []
    rows = lexicon.select(F.trim("word").alias("word"), "freq").where("word != '' and freq >= 1").groupBy("word").agg(F.max("freq").alias("freq"))
    frequencies = {r["word"]: r["freq"] for r in rows.collect()}
    base = docs.filter(F.col(text).isNotNull()).select(doc, *keep, text)

    def run(frames):
        splitter = LikeliestSplit(frequencies)
        for frame in frames:
            frame[text] = [sep.join(p for p in splitter.split(t) if len(p) > 1) for t in frame[text]]
            yield frame

    return base.mapInPandas(run, base.schema).withColumnRenamed(text, out)
