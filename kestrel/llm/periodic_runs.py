"""Find stretches of text that repeat themselves, on a grammar of each text.

Re-Pair turns the words of a text into a grammar: pairs of neighbours that occur more than
once become a new symbol, over and over. What is left is joined by a balanced tree of
further rules. A run of repeated words crosses the boundary between the two parts of the
lowest rule that holds it whole, so each rule is searched once, for runs across its boundary
only. What is found there holds wherever the symbol was put, and of overlapping stretches
of one period the longest is the run.

Texts are joined to slices, so that each step handles many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST, REPEATS = 6, 4
#: Words handled together, and comparisons made at once.
SLICE, AT_ONCE = 400_000, 1 << 20
#: No word has this number; it stands behind the last word.
NOTHING = -1


class Rules(NamedTuple):
    """Where symbols of two parts stand: number of the symbol, its start, boundary and end."""

    symbol: np.ndarray
    start: np.ndarray
    boundary: np.ndarray
    end: np.ndarray


def repair(words: np.ndarray, shortest: int = SHORTEST) -> tuple[Rules, np.ndarray]:
    """Re-Pair grammar of a sequence: uses of its rules, and the starts of the symbols left.

    Each round replaces every repeated pair that is more frequent than the pairs that
    overlap it, so that many pairs are replaced at once. Symbols between pairs that occur
    only once can't change any more and are put aside. Rules of fewer than ``shortest``
    words aren't returned.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words), dtype=np.int64)
    sizes, fresh = np.ones(len(words), dtype=np.int64), int(words.max(initial=0)) + 1
    settled, used = [], []
    order = np.random.default_rng(7)
    while len(symbols) > 1:
        joined = starts[:-1] + sizes[:-1] == starts[1:]
        equal = joined & (symbols[:-1] == symbols[1:])
        if equal.any():  # of a row of equal symbols every second pair counts
            at = np.arange(len(equal))
            odd = equal & ((at - np.maximum.accumulate(np.where(equal, -1, at))) % 2 == 0)
        else:
            odd = equal
        counted = np.flatnonzero(joined & ~odd)
        pairs, kind, times = np.unique(
            symbols[counted] << 32 | symbols[counted + 1], return_inverse=True, return_counts=True
        )
        often = times[kind] > 1
        if not often.any():
            break
        weight = np.zeros(len(symbols) + 1, dtype=np.int64)  # of the pair that begins one before
        weight[counted[often] + 1] = (times * len(pairs) + order.permutation(len(pairs)))[kind[often]]
        best = (weight[1:-1] > weight[:-2]) & (weight[1:-1] > weight[2:])
        first = np.flatnonzero(best)
        kinds = np.zeros(len(symbols), dtype=np.int64)
        kinds[counted] = kind
        whole = sizes[first] + sizes[first + 1]
        long = whole >= shortest
        place = starts[first[long]]
        used.append((fresh + kinds[first[long]], place, place + sizes[first[long]], place + whole[long]))
        # Pairs that occur once stay so, whatever becomes of their two symbols.
        free = np.zeros(len(symbols) + 1, dtype=bool)
        free[1:-1] = joined
        free[counted[~often] + 1] = False
        left, right = free[:-1].copy(), free[1:].copy()
        symbols[first], sizes[first], right[first] = fresh + kinds[first], whole, right[first + 1]
        fresh += len(pairs)
        kept = np.ones(len(symbols), dtype=bool)
        kept[first + 1] = False
        live = kept & (left | right)
        settled.append(starts[kept & ~live])
        symbols, starts, sizes = symbols[live], starts[live], sizes[live]
    rules = Rules(*(np.concatenate(c) for c in zip((np.empty(0, dtype=np.int64),) * 4, *used)))
    return rules, np.sort(np.concatenate([*settled, starts]))


def joining_rules(tops: np.ndarray, bounds: np.ndarray, shortest: int = SHORTEST) -> Rules:
    """Rules of a balanced tree over the symbols left of each text; ``bounds`` are the texts' edges."""
    text = np.searchsorted(bounds, tops, side="right") - 1
    first = np.searchsorted(tops, bounds)
    at = np.arange(len(tops)) - first[text]
    reach = at & -at  # the boundary before a symbol joins as many symbols on either side
    inner = np.flatnonzero(reach)
    text, reach = text[inner], reach[inner]
    behind = inner + reach
    end = np.where(behind < first[text + 1], np.append(tops, 0)[np.minimum(behind, len(tops))], bounds[text + 1])
    start = tops[inner - reach]
    long = end - start >= shortest
    return Rules(-1 - inner[long], start[long], tops[inner[long]], end[long])


def _agreeing(words: np.ndarray, one: int, two: int, most: int, step: int) -> int:
    """How many words from two places on are the same, going forward or (step -1) back."""
    done, block = 0, 32
    while done < most:
        size = min(block, most - done)
        if step > 0:
            same = words[one + done : one + done + size] == words[two + done : two + done + size]
        else:
            same = (words[one - done - size + 1 : one - done + 1] == words[two - done - size + 1 : two - done + 1])[::-1]
        if not same.all():
            return done + int(same.argmin())
        done, block = done + size, block * 4
    return most


def _likely(words: np.ndarray, rules: Rules, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rule, period, whether it lies behind the boundary) that the words next to it allow.

    Half of a run's words lie on one side of the boundary, so at least one period repeats
    there. Its first words are compared here.
    """
    size = rules.end - rules.start
    for behind in (True, False):
        side = rules.end - rules.boundary if behind else rules.boundary - rules.start
        periods = np.minimum(size // repeats, side // 2)
        ends = np.cumsum(periods)
        cuts = np.searchsorted(ends, np.arange(AT_ONCE, int(ends[-1]) if len(ends) else 0, AT_ONCE)) + 1
        for part in np.split(np.arange(len(periods)), np.unique(cuts)):
            rule = np.repeat(part, periods[part])
            if not len(rule):
                continue
            period = np.arange(len(rule)) - np.repeat(np.cumsum(periods[part]) - periods[part], periods[part]) + 1
            for place in range(4):
                one = rules.boundary[rule] + (place if behind else -1 - place)
                two = one + (period if behind else -period)
                fits = (words[one] == words[two]) | (place >= np.maximum(period, 3 - period))
                rule, period = rule[fits], period[fits]
            yield rule, period, np.full(len(rule), behind)


def crossing_runs(words: np.ndarray, rules: Rules, shortest: int, repeats: int) -> list[tuple[int, int, int, int]]:
    """(rule, start, end, period) of the runs within each rule that cross its boundary.

    ``words`` must end with some NOTHING.
    """
    found = [np.concatenate(c) for c in zip(*_likely(words, rules, repeats))]
    if not found:
        return []
    order = np.lexsort((found[1], found[0]))
    rule, period, behind = (c[order] for c in found)
    edges = np.flatnonzero(np.diff(rule, prepend=-1, append=-1))
    runs = []
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        number, periods, sides, known = int(rule[low]), period[low:high], behind[low:high], []
        first, middle, last = int(rules.start[number]), int(rules.boundary[number]), int(rules.end[number])
        while len(periods):
            q = int(periods[0])
            anchor = middle if sides[0] else middle - q
            end = anchor + q + _agreeing(words, anchor, anchor + q, last - anchor - q, 1)
            start = anchor - _agreeing(words, anchor - 1, anchor + q - 1, anchor - first, -1)
            if end - start >= max(shortest, repeats * q) and start < middle < end:
                if not any(s <= start and end <= e for s, e in known):
                    known.append((start, end))
                    runs.append((number, start, end, q))
            # Multiples of the period that stay inside this stretch would only find it again.
            again = (periods % q == 0) & np.where(sides, middle + periods < end, middle - 1 - periods >= start)
            again[0] = True
            periods, sides = periods[~again], sides[~again]
    return runs


def runs_of(words: np.ndarray, bounds: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """(start, end, period) of the runs of several texts, ordered by start and period.

    ``words`` holds the texts one after another as numbers; no two texts share a number.
    ``bounds`` has the start of each text and the end of the last.
    """
    rules, tops = repair(words, shortest)
    joining = joining_rules(tops, bounds, shortest)
    padded = np.append(words, np.full(4, NOTHING, dtype=words.dtype))
    _, once, which = np.unique(rules.symbol, return_index=True, return_inverse=True)
    uses = np.split(rules.start[np.argsort(which, kind="stable")], np.cumsum(np.bincount(which))[:-1])
    found = [np.empty((0, 3), dtype=np.int64)]
    for number, start, end, period in crossing_runs(padded, Rules(*(c[once] for c in rules)), shortest, repeats):
        places = uses[number] - rules.start[once[number]]
        found.append(np.column_stack([places + start, places + end, np.full(len(places), period)]))
    found += [np.array([run[1:]]) for run in crossing_runs(padded, joining, shortest, repeats)]
    runs = np.concatenate(found)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    # Drop stretches inside another one of the same period: their ends don't reach further.
    reach = runs[:, 1] + runs[:, 2] * (len(words) + 1)
    longest = np.diff(np.maximum.accumulate(reach), prepend=-1) > 0
    runs = runs[longest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Words as numbers that no two texts share, and the edges of the texts."""
    numbers, after = [], 0
    for words in texts:
        known = {word: number for number, word in enumerate(set(words), after)}
        numbers.append(np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words)))
        after += len(known)
    bounds = np.cumsum([0, *map(len, texts)])
    return np.concatenate(numbers), bounds


def _without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The text with one space between words and the first period of each run only."""
    if len(runs):
        kept = np.ones(len(words), dtype=bool)
        for start, end, period in runs.tolist():
            kept[start + period : end] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode("utf-8")


def find_runs(docs: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """Runs of whole texts: stretches of words in which the same words come again and again.

    A run has a smallest period of q words, at least ``repeats`` periods (4 or more) and
    ``shortest`` words (at least 6), and neither neighbouring word goes on with it. Words
    are what stands between ASCII white space.

    Returns doc_id, n_words, ``runs`` (array of start, length and period in words, by start
    and period) and ``collapsed``: the words joined by one space, without those that only
    repeat the first period of a run. A null or empty text has no runs. Repeated rows are
    returned as often as they occur, other columns aren't read, and an empty table gives an
    empty result.
    """
    if repeats < 4 or shortest < 6:
        raise ValueError("a run needs at least four periods and six words")

    def slices(frames):
        ids, texts, size = [], [], 0
        for frame in frames:
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids.append(doc)
                texts.append((text or "").encode("utf-8").split())
                size += len(texts[-1])
                if size >= SLICE:
                    yield ids, texts
                    ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def run(frames):
        for ids, texts in slices(frames):
            words, bounds = _numbered(texts)
            runs = runs_of(words, bounds, shortest, repeats)
            cuts = np.searchsorted(runs[:, 0], bounds)
            rows = []
            for number, text in enumerate(texts):
                own = runs[cuts[number] : cuts[number + 1]] - [bounds[number], bounds[number], 0]
                listed = [{"start": s, "length": e - s, "period": q} for s, e, q in own.tolist()]
                rows.append((len(text), listed, _without_repeats(text, own)))
            out = pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])
            out.insert(0, "doc_id", pd.array(ids, dtype="string").astype("Int64"))
            yield out

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, schema)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest one and digests of all runs and of the collapsed text."""
    longest = "array_min(transform(runs, r -> struct(-r.length as length, r.start as start, r.period as period)))"
    listed = F.array_join(F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"), "")
    return (
        find_runs(docs)
        .withColumn("longest", F.expr(longest))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            F.col("longest.start").alias("start"),
            (-F.col("longest.length")).alias("length"),
            F.col("longest.period").alias("period"),
            F.expr("-longest.length * 1000 div longest.period").alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
