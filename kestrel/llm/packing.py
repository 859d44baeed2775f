"""Pack tokenized documents into training sequences by bounded-space best fit."""

from __future__ import annotations

import gc
import os
import unicodedata
import zlib

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from kestrel.sources.tables import table

VOCABULARY = "word_bpe_49k.json"
LENGTH = 2048
OPEN_BINS = 16_384
CACHED = 350_000
TOGETHER = 400
REMEMBERED = 10
SORTED = 2_000
_ENCODERS: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of whole texts for a vocabulary that splits words at white space.

    Ids of a chunk between white space don't depend on its neighbours, so those of short
    chunks are kept and looked up when the chunk comes again. Chunks of letters, digits and ASCII signs are
    cut into words by the vocabulary's own pattern and new words are encoded together;
    everything else goes through the full tokenizer.
    """

    def __init__(self, vocabulary: str):
        self.full = Tokenizer.from_str(vocabulary)
        self.words = Tokenizer(self.full.model)
        split = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.words.pre_tokenizer = pre_tokenizers.Sequence(split)
        self.pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        self.plain = regex.compile(r"[\p{L}\p{N}\x21-\x7e]+")
        vocab = self.full.get_vocab()
        self.ends = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.chunks: dict[bytes, bytes] = {}

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words, encoded in lines and cut at the ids that end a word."""
        lines = [" ".join(words[i : i + 256]) for i in range(0, len(words), 256)]
        if not lines:
            return {}
        ids = np.concatenate([e.ids for e in self.words.encode_batch_fast(lines, add_special_tokens=False)])
        cuts = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(cuts) != len(words):
            raise ValueError("the vocabulary doesn't mark the ends of words")
        raw = ids.astype("<u4").tobytes()
        return {word: raw[a:b] for word, a, b in zip(words, [0, *cuts], cuts)}

    def _new(self, chunks: set[bytes]) -> dict[bytes, bytes]:
        split, other = {}, []
        for chunk in chunks:
            text = chunk.decode("utf-8")
            if text.isalpha():
                split[chunk] = [text]
            elif self.plain.fullmatch(text):
                split[chunk] = self.pattern.findall(text)
            else:
                other.append((chunk, text))
        ids = self._words(list({w for words in split.values() for w in words})).__getitem__
        found = {chunk: b"".join(map(ids, words)) for chunk, words in split.items()}
        for (chunk, _), full in zip(other, self.full.encode_batch_fast([t for _, t in other], add_special_tokens=False)):
            found[chunk] = np.array(full.ids, dtype="<u4").tobytes()
        return found

    def _chunks(self, text: str) -> list[bytes]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        return text.replace("Σ", "σ").lower().encode("utf-8").split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as unsigned little-endian 32-bit numbers."""
        if len(self.chunks) > CACHED:
            self.chunks.clear()
        # Texts that may name special tokens aren't lower-cased as a whole.
        split = [None if "<|" in t else self._chunks(t) for t in texts]
        flat = [chunk for parts in split if parts for chunk in parts]
        ids = list(map(self.chunks.get, flat))
        new = [i for i, found in enumerate(ids) if found is None]
        learnt = self._new({flat[i] for i in new})
        for i in new:
            ids[i] = learnt[flat[i]]
        # Longer chunks seldom come again.
        self.chunks.update({chunk: found for chunk, found in learnt.items() if len(chunk) <= REMEMBERED})
        out, at = [], 0
        for text, parts in zip(texts, split):
            if parts is None:
                found = self.full.encode(text, add_special_tokens=False).ids
                out.append(np.array(found, dtype="<u4").tobytes())
            else:
                out.append(b"".join(ids[at : at + len(parts)]))
                at += len(parts)
        return out


def shared_encoder(vocabulary: str) -> WordEncoder:
    """The Python process's encoder for a vocabulary, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and threads keep memory
    key = zlib.crc32(vocabulary.encode("utf-8"))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(vocabulary)
    return _ENCODERS[key]


class OpenBins:
    """A fixed number of open sequences in a bitset keyed by their free space.

    A piece goes where it leaves the least space free. When it fits nowhere and all
    sequences are in use, the fullest one is closed.
    """

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.bits, self.count, self.started = 0, 0, 0
        self.free: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, free: int) -> int:
        number = self.free[free].pop()
        if not self.free[free]:
            self.bits &= ~(1 << free)
        self.count -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """(number of the sequence, offset in it) of the next piece."""
        fitting = self.bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.count == self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, number = self.length, self.started
            self.started += 1
        left = free - size
        if left:
            self.free[left].append(number)
            self.bits |= 1 << left
            self.count += 1
        return number, self.length - free


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer file's text, from ``folder`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(
    docs: DataFrame, vocabulary: str, length: int = LENGTH, open_bins: int = OPEN_BINS, with_ids: bool = True
) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most ``length`` tokens.

    A document is its token ids and a closing id 0. Documents up to ``length`` stay whole;
    longer ones are cut into pieces of ``length``, the last of which may be shorter. Returns
    per piece: doc_id, piece (from 0), start (ids before it in its document), length,
    ids_crc32, sequence_id, offset in the sequence, and ``ids`` if asked for. A null or
    empty text is the closing id alone. Repeated rows are packed as often as they occur,
    and a null doc_id is kept as it is. An empty table gives an empty result.

    Each task packs the rows it reads, larger pieces of some thousand first, so no text is
    shuffled; a task leaves at most ``open_bins`` sequences partly filled. ``vocabulary``
    is the tokenizer file's text and travels with the task.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def cut(encoder, frame):
        """The pieces of some documents, larger ones first."""
        rows, ids = [], []
        texts = [t or "" for t in frame["text"]]
        encoded_texts = (e for at in range(0, len(texts), TOGETHER) for e in encoder.encode(texts[at : at + TOGETHER]))
        for doc, encoded in zip(frame["doc_id"].array, encoded_texts):
            encoded += b"\0\0\0\0"
            for piece, at in enumerate(range(0, len(encoded), 4 * length)):
                part = encoded[at : at + 4 * length]
                rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                if with_ids:
                    ids.append(np.frombuffer(part, dtype="<i4"))
        out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        if with_ids:
            out["ids"] = ids
        out["doc_id"] = out["doc_id"].astype("Int64")
        return out.sort_values("length", ascending=False, kind="stable")

    def run(frames):
        encoder = shared_encoder(vocabulary)
        bins, first = OpenBins(length, open_bins), TaskContext.get().partitionId() << 36
        try:
            for frame in (f.iloc[at : at + SORTED] for f in frames for at in range(0, len(f), SORTED)):
                gc.disable()  # it would walk the encoder's tables again and again
                out = cut(encoder, frame)
                placed = [bins.place(size) for size in out["length"].tolist()]
                out["sequence_id"] = [first + number for number, _ in placed]
                out["offset"] = [offset for _, offset in placed]
                gc.enable()
                yield out
        finally:  # the worker lives on, perhaps for other jobs
            gc.enable()
            encoder.chunks.clear()

    return docs.select("doc_id", "text").mapInPandas(run, columns + ", ids array<int>" * with_ids)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table goes in sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), read_vocabulary(), with_ids=False)
