"""Turn documents into fill-in-the-middle examples.

A text is cut at two unit ends into prefix, middle and suffix, and written with the middle
last, so that a model learns to fill gaps. Each text gets a wavelet matrix over the classes
of its characters. The ranks of the classes that end a unit add up to the number of units
before any place, and select, or a bisection on those ranks, finds the place of a cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import table

#: Classes of characters.
OTHER, BLANK, LINE, STOP = range(4)
#: The classes that end a unit, which includes the character that ends it.
UNITS = {"line": (LINE,), "word": (BLANK, LINE), "sentence": (STOP, LINE)}
MARKS = ("<P>", "<S>", "<M>")
_CLASSES = np.zeros(128, dtype=np.uint8)
_CLASSES[[ord(c) for c in " \t\r\f\v"]] = BLANK
_CLASSES[ord("\n")] = LINE
_CLASSES[[ord(c) for c in ".!?"]] = STOP


class BitRanks:
    """A bit vector with the number of ones before every 64th place."""

    def __init__(self, bits: np.ndarray):
        self.size = len(bits)
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(packed) // 8 + 1, dtype="<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words) + 1, dtype=np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])

    def ones(self, end: int) -> int:
        """Number of ones before ``end``."""
        word, bit = divmod(end, 64)
        return int(self.before[word]) + (int(self.words[word]) & ((1 << bit) - 1)).bit_count()

    def place(self, bit: int, number: int) -> int:
        """Place of the one or zero with that number, from 0."""
        starts = self.before if bit else np.arange(len(self.before)) * 64 - self.before
        word = int(np.searchsorted(starts, number, side="right")) - 1
        left = int(self.words[word]) if bit else ~int(self.words[word]) & ((1 << 64) - 1)
        for _ in range(number - int(starts[word])):
            left &= left - 1
        return 64 * word + (left & -left).bit_length() - 1


class WaveletMatrix:
    """Ranks and places of small symbols, one bit vector for each of their bits."""

    def __init__(self, symbols: np.ndarray, bits: int = 2):
        self.size, self.levels = len(symbols), []
        for shift in reversed(range(bits)):
            ones = (symbols >> shift & 1).astype(bool)
            ranks = BitRanks(ones)
            self.levels.append((shift, ranks, self.size - ranks.ones(self.size)))
            if shift:  # zeros first, in order, then ones
                symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, end: int) -> int:
        """How often the symbol occurs before ``end``."""
        start = 0
        for shift, ranks, zeros in self.levels:
            if symbol >> shift & 1:
                start, end = zeros + ranks.ones(start), zeros + ranks.ones(end)
            else:
                start, end = start - ranks.ones(start), end - ranks.ones(end)
        return end - start

    def select(self, symbol: int, number: int) -> int:
        """Place of the symbol's occurrence with that number, from 0."""
        start = 0
        for shift, ranks, zeros in self.levels:
            start = zeros + ranks.ones(start) if symbol >> shift & 1 else start - ranks.ones(start)
        place = start + number
        for shift, ranks, zeros in reversed(self.levels):
            bit = symbol >> shift & 1
            place = ranks.place(bit, place - zeros if bit else place)
        return place


class TextUnits:
    """The units of a text: their number and where each ends, in code points."""

    def __init__(self, text: str, ends: Sequence[int]):
        points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        classes = np.where(points < 128, _CLASSES[np.minimum(points, 127)], np.uint8(OTHER))
        self.matrix, self.ends = WaveletMatrix(classes), ends
        self.size = len(points)
        # Characters behind the last unit end are a unit of their own.
        self.count = self.before(self.size) + (self.size > 0 and int(classes[-1]) not in ends)

    def before(self, place: int) -> int:
        """Number of units that end before or at a place."""
        return sum(self.matrix.rank(c, place) for c in self.ends)

    def end(self, number: int) -> int:
        """The place behind the first ``number`` units."""
        if number == 0:
            return 0
        if number > self.before(self.size):
            return self.size
        if len(self.ends) == 1:
            return self.matrix.select(self.ends[0], number - 1) + 1
        low, high = number, self.size
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.before(middle) >= number else (middle + 1, high)
        return low


def rearrange(text: str, draws: Sequence[int], unit: str, percent: int, suffix_first: int) -> tuple:
    """(number of units, form, prefix and middle length, output) of one text.

    ``draws`` are four whole numbers: two for the cuts, one for whether the text is
    rearranged, one for the order.
    """
    units = TextUnits(text, UNITS[unit])
    if not text or any(m in text for m in MARKS) or draws[2] % 100 >= percent:
        return units.count, "plain", None, None, text
    first, second = sorted(units.end(d % (units.count + 1)) for d in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    p, s, m = MARKS
    if draws[3] % 100 < suffix_first:
        return units.count, "spm", len(prefix), len(middle), f"{s}{suffix}{p}{prefix}{m}{middle}"
    return units.count, "psm", len(prefix), len(middle), f"{p}{prefix}{s}{suffix}{m}{middle}"


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output, as the marks tell its parts apart."""
    parts = F.split(output, "|".join(MARKS), -1)
    psm = F.concat(parts[1], parts[3], parts[2])
    spm = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle(
    docs: DataFrame, seed: int, unit: str = "line", percent: int = 100, suffix_first: int = 50
) -> DataFrame:
    """Rearrange whole texts for fill-in-the-middle training.

    Cuts fall at the ends of units: ``line``, ``word`` or ``sentence``. ``percent`` of the
    texts are rearranged, and ``suffix_first`` percent of these put the suffix first (form
    spm instead of psm). Empty texts and those that contain a mark stay plain. The seed and
    the doc_id decide all this, so retries and partitions change nothing; rows with the same
    doc_id draw alike, and those without one draw as if it were empty.

    Returns doc_id, n_units, form, prefix_chars and middle_chars (code points; null if
    plain) and output. A null text counts as empty. Repeated rows are kept, other columns
    aren't read, and an empty table gives an empty result.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")

    def run(frames):
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                digest = hashlib.sha256(f"{seed}:{doc or ''}".encode()).hexdigest()
                draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
                rows.append(rearrange(text or "", draws, unit, percent, suffix_first))
            out = pd.DataFrame(rows, columns=["n_units", "form", "prefix_chars", "middle_chars", "output"])
            out = out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
            out.insert(0, "doc_id", pd.array(frame["doc_id"], dtype="string").astype("Int64"))
            yield out

    schema = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, schema)


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the rearranged ``documents`` table and of the texts restored from it."""
    return fill_in_middle(table(spark, data_dir, "documents"), seed=7).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
