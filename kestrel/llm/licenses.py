"""Find license texts and notices with token automata compiled from template markup.

A template is a license's wording in which ``<<beginOptional>>...<<endOptional>>`` encloses
words that may be missing and ``<<var;words=N>>`` stands for up to N words of any kind, such
as the holder of the copyright. All other words are mandatory: a place in a text matches only
if they stand there one after the other. Upper case, signs and line breaks don't matter.

All templates form one automaton over words. Its sets of simultaneous positions are worked
out when first met and remembered, so that reading on costs one lookup a word.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.license_texts import PHRASES, TEMPLATES
from kestrel.sources.tables import table

MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=[0-9]+)>>")
#: Remembered steps of the automaton; beyond them it starts to learn anew.
REMEMBERED = 200_000
_BLANK = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_PLAIN = bytes.maketrans(_BLANK, b" " * len(_BLANK))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: digits, other than ASCII signs, and letters, A-Z lower-cased."""
    return (text or "").encode("utf-8").lower().translate(_PLAIN).split()


class _Stand:
    """A set of positions in the templates that the words so far can lead to."""

    __slots__ = ("places", "complete", "after")

    def __init__(self, places: frozenset[int], complete: tuple[int, ...]):
        self.places, self.complete = places, complete
        self.after: dict[bytes, _Stand | None] = {}


class TemplateAutomaton:
    """One automaton for several templates; :meth:`find` lists where each of them matches."""

    def __init__(self, templates: Sequence[str]):
        self.words: list[bytes | None] = []  # the word that leads to the next place; None: any
        self.skips: dict[int, list[int]] = {}
        self.ends: dict[int, int] = {}
        starts = set()
        for number, markup in enumerate(templates):
            first = len(self.words)
            self._compile(markup)
            self.ends[len(self.words)] = number
            self.words.append(b"")  # no word is empty, so nothing leads on
            reached = self._reach({first})
            if len(self.words) - 1 in reached or any(self.words[i] is None for i in reached):
                raise ValueError(f"template {number} must begin with words of its own")
            starts |= reached
        self.firsts = {self.words[i] for i in starts}
        self.known: dict[frozenset[int], _Stand] = {}
        self.steps = 0
        self.start = self._stand(frozenset(starts))
        self.count = len(templates)

    def _compile(self, markup: str) -> None:
        opened = []
        for at, piece in enumerate(MARKUP.split(markup)):
            if at % 2 == 0:
                self.words += words_of(piece)
            elif piece == "beginOptional":
                opened.append(len(self.words))
            elif piece == "endOptional":
                if not opened:
                    raise ValueError("an optional region ends that didn't begin")
                self.skips.setdefault(opened.pop(), []).append(len(self.words))
            else:
                size, first = int(piece.partition("=")[2]), len(self.words)
                for place in range(first, first + size):
                    self.skips.setdefault(place, []).append(first + size)
                self.words += [None] * size
        if opened:
            raise ValueError("an optional region doesn't end")

    def _reach(self, places: set[int]) -> set[int]:
        """The places and all that follow them without a word."""
        found, left = set(places), list(places)
        while left:
            for place in self.skips.get(left.pop(), ()):
                if place not in found:
                    found.add(place)
                    left.append(place)
        return found

    def _stand(self, places: frozenset[int]) -> _Stand:
        if places not in self.known:
            self.known[places] = _Stand(places, tuple(self.ends[p] for p in sorted(places) if p in self.ends))
        return self.known[places]

    def _step(self, stand: _Stand, word: bytes) -> _Stand | None:
        if self.steps >= REMEMBERED:
            self.known.clear()
            self.start.after.clear()
            self.steps = 0
        self.steps += 1
        places = self._reach({p + 1 for p in stand.places if self.words[p] is None or self.words[p] == word})
        following = stand.after[word] = self._stand(frozenset(places)) if places else None
        return following

    def find(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(template, first word, end) of all matches; the longest at each start.

        Matches of the same template don't overlap: the search goes on behind each.
        """
        if self.firsts.isdisjoint(words):
            return []
        found, free = [], [0] * self.count
        for start, word in enumerate(words):
            if word not in self.firsts:
                continue
            longest, stand, end = {}, self.start, start
            while end < len(words):
                word = words[end]
                stand = stand.after[word] if word in stand.after else self._step(stand, word)
                if stand is None:
                    break
                end += 1
                for number in stand.complete:
                    longest[number] = end
            for number, end in longest.items():
                if start >= free[number]:
                    free[number] = end
                    found.append((number, start, end))
        return found


def _covered(matches: list[tuple[int, int, int]]) -> int:
    """Number of words inside matches, which are ordered by start."""
    total = reach = 0
    for _, start, end in matches:
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def find_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Where whole texts name or quote licenses.

    ``phrases`` and ``templates`` are pairs of a label and its markup. Returns doc_id,
    n_words, ``names`` and ``quotes`` (arrays of label, start and end in words, for the
    phrases and the templates, by start) and ``share``, the part of the words that lies in
    any of them. A null or empty text has no words, no matches and share 0. Repeated rows are
    returned as often as they occur, other columns aren't read, and an empty table gives an
    empty result.
    """
    labels = [label for label, _ in (*phrases, *templates)]
    markup = [text for _, text in (*phrases, *templates)]
    named = len(phrases)
    place = "array<struct<label: string, start: long, end: long>>"

    def run(frames):
        automaton = TemplateAutomaton(markup)
        for frame in frames:
            rows = []
            for text in frame["text"]:
                words = words_of(text)
                found = automaton.find(words)
                places = [[], []]
                for number, start, end in found:
                    places[number >= named].append({"label": labels[number], "start": start, "end": end})
                rows.append((len(words), *places, _covered(found) / len(words) if found else 0.0))
            out = pd.DataFrame(rows, columns=["n_words", "names", "quotes", "share"])
            out.insert(0, "doc_id", pd.array(frame["doc_id"], dtype="string").astype("Int64"))
            yield out

    schema = f"doc_id long, n_words long, names {place}, quotes {place}, share double"
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, schema)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: how often and where licenses are named, and all labels found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from the names alone;
    ``labels`` adds those of quoted license texts and of notices with a version. ``score`` is
    the part of the words that belongs to any of them.
    """
    starts, names = F.col("names")["start"], F.col("names")["label"]
    return find_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, F.col("quotes")["label"])), ",").alias("labels"),
        F.col("share").alias("score"),
    )


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses in the ``documents`` table."""
    return scan_licenses(table(spark, data_dir, "documents"))
