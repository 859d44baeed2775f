import math
from fractions import Fraction
from itertools import product
from math import prod

import numpy as np
from kestrel.operators.text import LikeliestSplit, load_dictionary, segment, segment_likeliest, tokenize
from kestrel.plans import text as X

from conftest import assert_same_rows


def test_tokenize_keeps_inner_empty(spark):
    df = spark.createDataFrame([(1, "A  b "), (2, "")], "id long, s string")
    got = {r.id: r.tokens for r in tokenize(df, "s").collect()}
    assert got[1] == ["a", "", "b"] and got[2] == [""]


def test_segment_example(spark):
    docs = spark.createDataFrame([(1, "大数据分析"), (2, "无"), (3, "")], "id long, t string")
    lex = spark.createDataFrame([("大",), ("大数据",), ("数据",), (" 分析 ",), ("数据",)], "word string")
    got = {r.id: r.seg for r in segment(docs, load_dictionary(lex), "id", "t", sep="/", out="seg").collect()}
    assert got == {1: "大数据/数据/分析", 2: "", 3: ""}


def test_segment_brute_force(spark, sf001):
    sentences = spark.read.parquet(f"{sf001}/sentences.parquet").filter("sentence is not null")
    words = {r.word for r in load_dictionary(spark.read.parquet(f"{sf001}/lexicon.parquet")).collect()}
    got = {r.sentence_id: r.tokens for r in X.segment_tokens_job(spark, sf001).collect()}
    for r in sentences.collect():
        s = r.sentence
        want = [s[i:i + n] for i in range(len(s)) for n in range(2, 9) if i + n <= len(s) and s[i:i + n] in words]
        assert got[r.sentence_id] == want
    assert len(got) == sentences.count()


def test_large_dictionaries_are_joined(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/sentences.parquet")
    words = load_dictionary(spark.read.parquet(f"{sf0001}/lexicon.parquet"))
    trie = segment(docs, words, "sentence_id", "sentence", keep=["label"], sep="/")
    joined = segment(docs, words, "sentence_id", "sentence", keep=["label"], sep="/", trie_words=10)
    assert sorted(map(tuple, trie.collect())) == sorted(map(tuple, joined.collect()))
    assert "Exchange" not in trie._jdf.queryExecution().executedPlan().toString()


def test_likeliest_split_matches_all_splits():
    """Short made-up texts against every way to cut them, with exact weights and many ties."""
    rng = np.random.default_rng(1)
    for _ in range(150):
        words = {"".join(rng.choice(list("abc"), rng.integers(1, 4))) for _ in range(rng.integers(1, 9))}
        frequencies = {w: int(rng.choice([1, 2, 4, 8])) for w in words}
        total, rarest = sum(frequencies.values()), min(frequencies.values())
        text = "".join(rng.choice(list("abcd"), rng.integers(0, 8)))
        best = None
        for cuts in product([False, True], repeat=max(0, len(text) - 1)):
            places = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(text)]
            pieces = [text[a:b] for a, b in zip(places, places[1:])] if text else []
            if all(len(p) == 1 or p in frequencies for p in pieces):
                weight = prod(Fraction(frequencies.get(p, rarest), total) for p in pieces)
                best = max(best or (weight, [], []), (weight, [len(p) for p in pieces], pieces))
        assert LikeliestSplit(frequencies).split(text) == best[2]


def test_likeliest_words_of_sentences(spark, sf0001, tmp_path):
    lexicon = spark.createDataFrame(
        [("研究", 60), (" 研究生 ", 30), ("研究生", 2), ("生命", 50), ("命", 10), ("", 900), ("生", 0)], "word string, freq long")
    docs = spark.createDataFrame([(1, "研究生命"), (2, None), (3, ""), (4, "x 研究生")], "id int, t string")
    rows = segment_likeliest(docs, lexicon, "id", "t").collect()
    assert {r.id: r.segmented for r in rows} == {1: "研究/生命", 3: "", 4: "研究生"}
    for _ in range(2):  # the second run overwrites the first
        out = X.segment_likeliest_words_job(spark, sf0001, table_name="likeliest_test", location=str(tmp_path / "words"))
    want = spark.read.parquet(f"{sf0001}/sentences.parquet").filter("sentence is not null").count()
    assert out.count() == spark.table("likeliest_test").count() == want
    assert out.filter("segmented like '%/%'").count() > 0


def test_segment_and_store_table(spark, sf001, tmp_path):
    df = X.segment_and_store_job(spark, sf001, table_name="seg_test", location=str(tmp_path / "seg"))
    assert df.count() == spark.table("seg_test").count()


def test_term_tfidf_matches_sql(spark, sf001):
    assert_same_rows(X.term_tfidf_job(spark, sf001), X.TERM_TFIDF_SQL, sf001, ["sentences"])


def test_hashed_tfidf_properties(spark, sf001):
    rows = X.sentence_tfidf_hashed_job(spark, sf001).collect()
    kept = spark.read.parquet(f"{sf001}/sentences.parquet").filter("sentence is not null").count()
    assert len(rows) == kept and all(len(r.features) == 20 for r in rows)
    assert all(v >= 0 for r in rows for v in r.features)


def test_text_classifier_learns(spark, data_root):
    # 700 training sentences (the 0.01 folder) are too few for 4,096 features; use the 0.1 folder.
    sf01 = f"{data_root}/sf0.1"
    r = X.text_logistic_holdout_job(spark, sf01).collect()[0]
    kept = spark.read.parquet(f"{sf01}/sentences.parquet").filter("sentence is not null")
    assert r.train_rows == kept.filter("sentence_id % 10 < 7").count()
    assert r.test_rows == kept.filter("sentence_id % 10 >= 7").count()
    assert r.auc >= 0.7


def test_segmented_tfidf(spark, sf001):
    rows = X.segmented_tfidf_job(spark, sf001).collect()
    n = len(rows)
    assert n == spark.read.parquet(f"{sf001}/sentences.parquet").filter("sentence is not null").count()
    assert all(len(r.features) == 20 and min(r.features) >= 0 for r in rows)
    assert all(sum(r.features) == 0 for r in rows if not r.tokens)
    # Document frequency per bucket, recomputed from the tokens with Spark's term hashing.
    from pyspark.ml.feature import HashingTF

    h = HashingTF(numFeatures=20)
    df = [0] * 20
    for r in rows:
        for b in {h.indexOf(t) for t in r.tokens}:
            df[b] += 1
    for r in rows:
        counts = [0] * 20
        for t in r.tokens:
            counts[h.indexOf(t)] += 1
        want = [c * math.log((n + 1) / (df[b] + 1)) for b, c in enumerate(counts)]
        assert np.allclose(r.features, want)


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, written out from the published algorithm for this check."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_buckets_follow_murmur3(spark, sf001):
    rows = X.sentence_tfidf_hashed_job(spark, sf001).collect()
    tokens = {r.sentence_id: r.tokens for r in X.tokenize_sentences_job(spark, sf001).collect()}
    n = len(rows)

    def bucket(t):
        return _murmur3_32(t.encode("utf-8")) % 20

    df = [0] * 20
    for toks in tokens.values():
        for b in {bucket(t) for t in toks}:
            df[b] += 1
    for r in rows[:300]:
        counts = [0] * 20
        for t in tokens[r.sentence_id]:
            counts[bucket(t)] += 1
        want = [c * math.log((n + 1) / (df[b] + 1)) for b, c in enumerate(counts)]
        assert np.allclose(r.features, want)


def _python_tokens(text):
    import re

    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_match_python(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/odd"):
        texts = {r.sentence_id: r.sentence for r in spark.read.parquet(f"{folder}/sentences.parquet").collect()
                 if r.sentence is not None}
        got = {r.sentence_id: r.tokens for r in X.tokenize_sentences_job(spark, folder).collect()}
        assert got == {i: _python_tokens(t) for i, t in texts.items()}
