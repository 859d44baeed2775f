"""Document operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import language, mixing, packing, pii, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, toxicity string"


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))


def made(spark, texts, **columns):
    """Rows made up for a test, with extra columns whose names the operators use too."""
    base = {"lang": None, "source": None, "n_chars": None, "copy": "mine", "toxicity": "mine"} | columns
    rows = [(i, t, *(v[i] if isinstance(v, list) else v for v in base.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def simhash_of(text, words=4):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values)) if values else 0


def test_secrets_and_accounts_are_found(spark):
    """Made-up secrets and account numbers; the codes without a name are learnt from the others."""
    rng = np.random.default_rng(8)
    code = lambda n, signs="0123456789abcdef": "".join(rng.choice(list(signs), n))
    named = [f'set {w}{code(30)}x1" here' for w in ("password = ", 'token: "', "api_key=", "secret : ") for _ in range(60)]
    words = [f"the {code(18, 'abcdefghij')} of commit {code(40)}" for _ in range(200)]
    plain = ["Password: required, the secret: nothing"]
    plain += ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32", f"AK{code(18, 'ABCDEFGH01234567')}7 was here"]
    found = {r.doc_id: r.spans for r in pii.list_personal_data(made(spark, plain + named + words)).collect()}
    assert [found[i] for i in range(4)] == ["", "iban:5:32", "", "code:0:21"]
    assert all(found[i].startswith("secret:4:") for i in range(4, 4 + len(named)))
    assert not any(found[i] for i in range(4 + len(named), len(found)))


def test_many_matches_take_linear_time(spark):
    text = "192.0.2.1 " * 20_000
    (row,) = pii.list_personal_data(made(spark, [text])).collect()
    assert row.n_ip == 20_000 and row.spans.endswith(",ip:199990:199999")
    (row,) = pii.redact_personal_data(made(spark, [text])).collect()
    assert row.text == "[IP] " * 20_000


def test_position_triples_cover_every_four():
    triples = simhash.position_triples()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"Word{i}" for i in range(4000)]
    long = [" ".join(rng.choice(words, 3000)) for _ in range(6)]
    texts = [*long, *(t.replace(" ", "\t", 5) for t in long), *(t + " one more" for t in long), *(t[:-9] for t in long)]
    texts += [None, "", " \n ", "three short words", "THREE short words", "É a", "x" * 50_000, long[0]]
    prints = [simhash_of(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(made(spark, texts)).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.drop_near_duplicates(made(spark, texts).unionByName(made(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicates(made(spark, [])).count() == 0


def test_large_buckets_are_compared_block_by_block(spark):
    rng = np.random.default_rng(5)
    middle = int(rng.integers(1 << 62))
    values = {middle}
    while len(values) < 300:
        flips = rng.choice(64, rng.integers(1, 4), replace=False)
        values.add(int(np.uint64(middle ^ int(sum(1 << int(b) for b in flips))).astype(np.int64)))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.near_links(prints, block=40).collect()
    group = {v: v for v in values}
    for _ in range(12):
        for a, b in ((r.a, r.b) for r in links):
            group[a] = group[b] = min(group[a], group[b])
    assert len(set(group.values())) == 1
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 4 for r in links)


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def base_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return {
            "email": lambda: True,
            "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern) in enumerate(BASE.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))


def test_personal_data_matches_the_plain_patterns(spark, documents):
    # Addresses and numbers made up for the test.
    texts = [
        "é a@b.c_d@e.f x@y z@w..com 1.2.3.4.5.6.7.8 4111 1111 1111 1111- 4111-1111-1111-1111  1",
        "+1 (017) 555-7713 tel 12-- 4111111111111111 0000.1.1.1 256.1.1.1",
        None,
        "",
        "9" * 20_000 + " @" + "a" * 20_000,
        "1.2.3.4.5@ex.com.a@b.c. 4111 1111 1111 11115 a@b.c@d.e.f",
    ]
    docs = made(spark, texts).select("doc_id", "text").union(documents.selectExpr("doc_id + 100", "text"))
    wanted = {r.doc_id: base_spans(r.text) for r in docs.collect()}
    found = pii.list_personal_data(docs).collect()
    assert {r.doc_id: r.base_sha256 for r in found} == {
        i: hashlib.sha256(spans.encode()).hexdigest() for i, spans in wanted.items()
    }
    assert all(set(wanted[r.doc_id].split(",")) - {""} <= set(r.spans.split(",")) for r in found)
    redacted = {r.doc_id: r for r in pii.redact_personal_data(made(spark, texts)).collect()}
    assert redacted[1].text.startswith("[PHONE] tel 12-- 4111111111111111 [IP] 256")
    assert redacted[1].n_chars == len(redacted[1].text) and redacted[2].text is None and redacted[3].text == ""
    assert pii.list_personal_data(made(spark, [])).count() == 0


def test_personal_data_in_unlisted_forms(spark):
    # Addresses, numbers and tokens made up for the test.
    listed = [f"so +1 ({200 + i}) 555-{2000 + 7 * i} or ann.{i}@mail{i % 9}.example.com" for i in range(300)]
    codes = [f"so x{1234567 + 991 * i}ab and b{7654321 - 13 * i}c9" for i in range(300)]
    unlisted = [f"tel ({200 + i}) 555-{2001 + 7 * i} or bob.{i} [at] mail{i % 9}.example.com" for i in range(300)]
    found = {r.doc_id: r.spans for r in pii.list_personal_data(made(spark, listed + codes + unlisted)).collect()}
    assert all(found[i].count(":") == 4 and "phone" in found[i] for i in range(300))
    assert not any(found[i] for i in range(300, 600))
    assert all("number:4:18" in found[i] and "address:22:" in found[i] for i in range(600, 900))


def test_spelled_out_addresses_need_no_sign_or_digit(spark):
    # Addresses made up for the test.
    rows = pii.with_candidates(made(spark, ["john [at] example.com", "john(at)example.com", "at home"])).orderBy("row.doc_id").collect()
    assert [[m.value for m in r["loose"]] for r in rows] == [["john [at] example.com"], ["john(at)example.com"], []]


def test_languages_held_out(spark, documents):
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify_languages(documents, documents.where(~held)).join(documents.where(held), "doc_id")
    rows = [r for r in found.collect() if r.lang and r.lang_pred != "und"]
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)
    odd = language.identify_languages(made(spark, [None, "", "12 !", "the " * 9]), documents).collect()
    assert [r.lang_pred for r in sorted(odd)] == ["und", "und", "und", "en"]
    assert {r.lang_pred for r in language.identify_languages(made(spark, ["a word"]), made(spark, [])).collect()} == {"und"}


def test_toxicity_undoes_disguises(spark):
    # Insults and their disguises are made up for the test.
    calm = "you are at an old mill and a river runs past"
    texts = [f"{calm} {i}" for i in range(60)] + [f"{calm} {('idiot', 'moron')[i % 2]} {i}" for i in range(60)]
    labelled = spark.createDataFrame([(t, int(i >= 60)) for i, t in enumerate(texts)], "text string, toxic int")
    docs = made(spark, [*texts, "an 1d10t", "i d i o t", "a mooooron", "the old mill", None, ""])
    scores = [r.toxicity for r in toxicity.score_toxicity(docs, labelled).orderBy("doc_id").collect()][len(texts) :]
    assert min(scores[:3]) > 0.5 > max(scores[3:])
    assert {r.toxicity < 0.1 for r in toxicity.score_toxicity(docs, labelled.limit(0)).collect()} == {True}
    assert toxicity.score_toxicity(made(spark, []), labelled).count() == 0


@pytest.fixture(scope="module")
def toxic_reader(spark):
    # Sentences and insults made up for the test.
    texts = ["you are an idiot and a moron", "what an ass you are", "it is in an old mill and a river runs past"] * 20
    return toxicity.Reader(toxicity.character_model(made(spark, texts)))


def test_long_chunks_and_signs_are_restored(toxic_reader):
    joined = "it_is_in_an_old_mill_and_a_river_runs_past_" * 4
    for at in range(0, len(joined), 43):
        assert "idiot" in toxic_reader.read(joined[:at] + "you_are_an_1d10t_and_" + joined[at:])
    assert "idiot" in toxic_reader.read(".".join("youareanidiotandamoronitisinanoldmillandariverrunspast"))
    assert "ass" in toxic_reader.read("what an 4$$ you are")
    assert not toxic_reader.read("455 $455 45$ 1,455.5 +1(455)")


@pytest.mark.parametrize("spaced", ["i  d  i  o  t", "i\td\ti\to\tt", "i\nd\n i\no\nt", "id i ot", "an idi ot"])
def test_letters_and_fragments_set_apart_are_joined(toxic_reader, spaced):
    assert "idiot" in toxic_reader.read(f"you are {spaced}")
    assert "idiot" not in toxic_reader.read("it is in an old mill")


def test_mixing_reaches_its_weights(spark):
    sources = ["big"] * 6000 + ["small"] * 2000 + [None] * 2000
    docs = made(spark, ["same text"] * 10_000, source=sources)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1, "": 2})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns[:5] + ["toxicity", "copy"]
    for source, share in (("big", 0.25), ("small", 0.25), (None, 0.5)):
        assert abs(counts[source] / 10_000 - share) < 0.03
    copies = mixed.where("source = 'small'").groupBy("doc_id").count()
    # With a mean of 1.25, a share of 1 - exp(-1.25) occurs at all.
    assert abs(copies.count() / 2000 - 0.713) < 0.04
    again = mixing.mix_sources(docs.repartition(7), {"big": 1, "small": 1, "": 2})
    assert sorted((r.doc_id, r.copy) for r in mixed.collect()) == sorted((r.doc_id, r.copy) for r in again.collect())
    assert mixing.mix_sources(made(spark, [])).count() == 0


def test_null_texts_count_as_empty(spark):
    docs = made(spark, ["x" * 99] * 100 + [None] * 400 + [""] * 400, source=["full"] * 100 + ["null"] * 400 + ["empty"] * 400)
    rates = {r.source: r.rate for r in mixing.repetition_rates(docs, {"full": 1, "null": 1, "empty": 1}, 0.5).collect()}
    assert rates["null"] == rates["empty"] == pytest.approx(10_800 / 3 / 400)


def test_many_repetitions_keep_their_mean(spark):
    docs = made(spark, ["x" * 99] * 200, source=["all"] * 199 + ["one"])
    assert 60 < mixing.mix_sources(docs, {"all": 1, "one": 1}).where("source = 'one'").count() < 140


def test_growing_moves_rows_only_into_the_new_shard(spark, documents):
    docs = documents.unionByName(documents.limit(50)).unionByName(documents.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    rows = sharding.shard_documents(docs, [1.0] * 6 + [2.0], [1.0] * 6 + [2.0, 1.0]).collect()
    assert len(rows) == docs.count()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {7}
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert 0.18 < sum(r.shard == 6 for r in rows) / len(rows) < 0.32
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in rows:
        if r.doc_id is not None:
            assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 8, zlib.crc32(texts[r.doc_id].encode()))


def test_packing_round_trip(spark, documents):
    vocabulary = packing.read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    odd = ["It's  WE'LL ΟΔΟΣ. İ \x1c <|endoftext|> X", None, "", "don't''s 中文 🙂\x85ẞ", "word " * 9000]
    docs = made(spark, odd).select("doc_id", "text").union(documents.selectExpr("doc_id + 100", "text"))
    rows = packing.pack_documents(docs, vocabulary).collect()
    texts, pieces, places = {r.doc_id: r.text or "" for r in docs.collect()}, {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for doc, text in texts.items():
        ids = [i for _, _, part in sorted(pieces[doc]) for i in part]
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 0]
        assert [s for _, s, _ in sorted(pieces[doc])] == list(range(0, len(ids), 2048))
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048
    tokens = sum(r.length for r in rows)
    assert len(places) <= 1.05 * tokens / 2048 + 4


def test_the_fullest_bin_closes_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0), (2, 8)]


def test_trees_learn_from_every_span(spark, tmp_path, monkeypatch):
    """Made-up codes, half of them called tokens: none of the 21,000 is left out."""
    monkeypatch.setattr(pii, "run_folder", lambda *_: str(tmp_path / "spans"))
    docs = spark.range(21_000).selectExpr("concat(if(id % 2 = 0, 'token=', 'commit '), md5(string(id))) as text")
    assert pii.fit_scorer(docs, pii.GROUPS[1]) is not None
    assert spark.read.parquet(str(tmp_path / "spans")).count() == 21_000
