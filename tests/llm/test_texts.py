"""License scans, run detection and fill-in-the-middle against brute force and round trips."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import fill_middle, licenses, periodic_runs
from kestrel.llm.license_texts import MIT, PHRASES, TEMPLATES

SCHEMA = "doc_id long, text string, labels string, runs int, output string"


def made(spark, texts):
    """Rows made up for a test, with extra columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "mine", 1, "mine") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nothing, odd white space, other scripts, long and repeated ones."""
    rng = np.random.default_rng(11)
    words = ["cc", "by", "CC BY", "apache", "license", "mit License\n", "gnu general", "public", "a.", "é!", "中文", "<P", "\t"]
    random = [" ".join(rng.choice(words, n)) for n in (1, 5, 40, 40, 400, 30_000)]
    return [None, "", "\n", " \n\n", "no end", "one\ntwo\n", "İ K\x85\xa0x", "cc-by apache_license", "a <M> b\nc", *random, random[2]]


# License scans


def mit_text(holder="2020 Example Holder", last="DEALINGS IN THE SOFTWARE."):
    """The license with its replaceable regions filled in."""
    text = re.sub(r"<<(begin|end)Optional>>", "", MIT).replace("<<var;words=40>>", holder)
    return text.replace("<<var;words=12>>", "THE AUTHORS").replace("DEALINGS IN THE SOFTWARE.", last)


def test_names_match_a_plain_search(spark, texts):
    want = {}
    for doc, text in enumerate(texts):
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
        found = []
        for label, phrase in PHRASES:
            wanted = phrase.lower().split()
            found += [(i, label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
        places = [i for i, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        want[doc] = (len(words), len(found), min(places, default=None), max(places, default=None), labels)
    rows = licenses.scan_licenses(made(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == want
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} for r in rows)
    assert any(r.n_base for r in rows)


def test_mandatory_wording_must_match(spark):
    cases = {
        mit_text(): "mit",
        "# " + mit_text("(c) 2001-2020, A. N. Other & friends").replace("\n", "\n# ") + "\ncode()": "mit",
        mit_text().replace("(including the next paragraph)", ""): "mit",
        mit_text(last="DEALINGS IN THIS SOFTWARE."): "",
        mit_text().replace("sublicense, ", ""): "",
        mit_text("word " * 41): "mit",
        mit_text().replace("THE AUTHORS", "word " * 13): "",
    }
    found = licenses.find_licenses(made(spark, list(cases)), phrases=()).orderBy("doc_id").collect()
    assert [",".join(q.label for q in r.quotes) for r in found] == list(cases.values())
    assert found[0].share == 1 and found[3].share == 0
    # Without its first lines the license still matches, from its first mandatory word on.
    assert found[5].quotes[0].start > 41


def test_versions_of_notices(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "the GNU General Public License as published by the Free Software Foundation; either version 2 of the "
        "License, or (at your option) any later version.": "gpl,gpl-2.0,gpl-2.0-or-later",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "Creative Commons Attribution-ShareAlike 3.0 License": "cc-by-sa-3.0",
        "A license to print": "",
    }
    rows = licenses.scan_licenses(made(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(cases.values())
    assert licenses.scan_licenses(made(spark, [])).count() == 0


def test_templates_match_like_patterns():
    """Random markup over few words accepts what the same regular expression accepts."""
    rng = np.random.default_rng(2)
    for _ in range(300):
        markup, pattern = "a", "a "
        for _ in range(rng.integers(1, 6)):
            word, kind = "abc"[rng.integers(3)], rng.integers(3)
            if kind == 0:
                markup, pattern = f"{markup} {word}", f"{pattern}{word} "
            elif kind == 1:
                markup, pattern = f"{markup} <<beginOptional>>{word} b<<endOptional>>", f"{pattern}(?:{word} b )?"
            else:
                markup, pattern = f"{markup} <<var;words=2>>", f"{pattern}(?:\\w )" + "{0,2}"
        words = [w.encode() for w in rng.choice(["a", "b", "c", "d"], 12)]
        found = {start: end for _, start, end in licenses.TemplateAutomaton([markup]).find(words)}
        free, want = 0, {}
        for start in range(len(words)):
            ends = [e for e in range(start + 1, len(words) + 1) if re.fullmatch(pattern, b" ".join(words[start:e]).decode() + " ")]
            if ends and start >= free:
                want[start] = free = max(ends)
        assert found == want, markup


def test_bad_markup_is_refused():
    for markup in ("<<var;words=3>> a", "a <<beginOptional>> b", "a <<endOptional>>", "<<beginOptional>>a<<endOptional>>"):
        with pytest.raises(ValueError):
            licenses.TemplateAutomaton([markup])
    assert len({label for label, _ in TEMPLATES}) > 20


# Run detection


def plain_runs(words):
    """All runs by trying every period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and not any(s <= i and j + q <= s + n for s, n, _ in found):
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_every_period_tried():
    rng = np.random.default_rng(4)
    for _ in range(300):
        texts = []
        for _ in range(rng.integers(1, 5)):
            words = rng.integers(0, rng.choice([1, 2, 3, 50]), rng.choice([0, 3, 6, 30, 200]))
            if len(words):
                start, period = rng.integers(len(words)), 1 + rng.integers(8)
                for i in range(start + period, len(words) - rng.integers(3)):
                    words[i] = words[i - period]
            texts.append([str(w).encode() for w in words])
        numbers, bounds = periodic_runs._numbered(texts)
        want = [(s + at, s + at + n, q) for at, t in zip(bounds, texts) for s, n, q in plain_runs(t)]
        assert [tuple(r) for r in periodic_runs.runs_of(numbers, bounds).tolist()] == want


def test_runs_of_odd_texts(spark, texts):
    texts = [*texts, "x " * 5, "x\n" * 6, "a b c " * 40_000 + "a b", ("long words of a page " * 300 + "end ") * 5]
    rows = {r.doc_id: r for r in periodic_runs.find_runs(made(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert rows[doc].n_words == len(words)
        if len(words) < 1000:
            assert [tuple(r) for r in rows[doc].runs] == plain_runs(words)
    assert [tuple(r) for r in rows[len(texts) - 2].runs] == [(0, 120_002, 3)]
    assert rows[len(texts) - 2].collapsed == "a b c"
    assert (0, 7505, 1501) in [tuple(r) for r in rows[len(texts) - 1].runs]
    assert rows[1].collapsed == "" and rows[4].collapsed == "no end"
    assert periodic_runs.find_runs(made(spark, [])).count() == 0
    summary = {r.doc_id: r for r in periodic_runs.summarize_runs(made(spark, texts)).collect()}
    assert summary[1].n_runs == 0 and summary[1].length is None
    assert summary[len(texts) - 2][1:6] == (1, 0, 120_002, 3, 40_000_666)


# Fill in the middle


def test_wavelet_matrix_counts_and_finds():
    rng = np.random.default_rng(6)
    for size in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 4, size).astype(np.uint8)
        matrix = fill_middle.WaveletMatrix(symbols)
        for symbol in range(4):
            places = np.flatnonzero(symbols == symbol)
            assert [matrix.rank(symbol, end) for end in range(size + 1)] == [int((places < end).sum()) for end in range(size + 1)]
            assert [matrix.select(symbol, i) for i in range(len(places))] == places.tolist()


UNIT_PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "word": r"[^ \t\r\f\v\n]*[ \t\r\f\v\n]|[^ \t\r\f\v\n]+", "sentence": r"[^.!?\n]*[.!?\n]|[^.!?\n]+"}


@pytest.mark.parametrize("unit", ["line", "word", "sentence"])
def test_cuts_match_a_plain_reading(spark, texts, unit):
    result = fill_middle.fill_in_middle(made(spark, texts), seed=3, unit=unit, percent=80, suffix_first=30)
    rows = result.withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form"))).collect()
    forms = set()
    for row in rows:
        text = texts[row.doc_id] or ""
        units = re.findall(UNIT_PATTERNS[unit], text)
        digest = hashlib.sha256(f"3:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        assert row.n_units == len(units) and row.restored == text
        forms.add(row.form)
        if not text or "<M>" in text or h[2] % 100 >= 80:
            assert (row.form, row.prefix_chars, row.middle_chars, row.output) == ("plain", None, None, text)
            continue
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
        form = "spm" if h[3] % 100 < 30 else "psm"
        want = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (row.form, row.output) == (form, want)
    assert len(rows) == len(texts) and forms == {"plain", "psm", "spm"}


def test_fill_in_middle_of_no_rows_and_no_id(spark):
    assert fill_middle.fill_in_middle(made(spark, []), seed=7).count() == 0
    row = fill_middle.fill_in_middle(spark.createDataFrame([(None, "a\nb")], "doc_id long, text string"), seed=7).first()
    assert row.doc_id is None and row.n_units == 2
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(made(spark, []), seed=7, unit="page")
