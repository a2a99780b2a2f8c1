"""Packing tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). Pieces are placed longest first, each into the open
sequence that would keep the smallest weighted residual norm among those where
every capacity still holds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from closebook.llm.storage import cut_lineage
from closebook.llm.words import NON_SPACE, Words, span_hashes, split, text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
GROUP_PIECES = 10_000
WEIGHTS = (1.0, 1e-3, 1e-3)
_CACHED_WORDS = 800_000
_TOKENISED_AT_ONCE = 5_000
_CLOSING = np.isin(np.arange(256), list(b".,;:!?"))


def _without_closing_signs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, with a sign that follows a letter as a word of its own, and each text's first word.

    The tokenizer never joins a letter with the sign after it.
    """
    data, starts, ends = words.data, words.starts, words.ends
    long = ends - starts > 2
    before = np.where(long, ends - 2, 0)
    plain = ((data[before] | 0x20) >= 0x61) & ((data[before] | 0x20) <= 0x7A)
    accented = (data[before - 1] == 0xC3) & (data[before] != 0x97) & (data[before] != 0xB7)  # U+00C0 to U+00FF
    closed = long & _CLOSING[data[ends - 1]] & (plain | accented)
    own = np.arange(len(starts)) + np.cumsum(closed) - closed
    new_starts, new_ends = np.empty((2, len(starts) + int(closed.sum())), np.int64)
    new_starts[own], new_ends[own] = starts, ends - closed
    new_starts[own[closed] + 1], new_ends[own[closed] + 1] = ends[closed] - 1, ends[closed]
    return new_starts, new_ends, np.append(own, len(new_starts))[words.first]


class _WordEncoder:
    """Token ids of texts, built from the ids of their words.

    The tokenizer never joins across white space, so a text's ids are its
    words' ids in a row. Words are told apart by a 64-bit hash that ignores the case of
    A-Z. Each distinct word is tokenised once per task process, apart from a sign
    that closes it. When the cache is full, the words that came last go,
    since frequent ones come early. It is kept in flat arrays, because an object
    for each word would take many times the memory of its ids.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.keys = np.zeros(0, np.uint64)  # of the cached words, sorted
        self.begins = np.zeros(0, np.int64)  # of each word's ids in ``ids``
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")  # as the words came

    def _tokenise(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        for low in range(0, len(texts), _TOKENISED_AT_ONCE):  # what the tokenizer returns is large
            part = [text.decode() for text in texts[low : low + _TOKENISED_AT_ONCE]]
            for encoded in self.tokenizer.encode_batch_fast(part, add_special_tokens=False):
                yield np.array(encoded.ids, "<u4")

    def _forget_late_words(self) -> None:
        end = int(np.partition(self.begins, _CACHED_WORDS // 2)[_CACHED_WORDS // 2])
        early = self.begins < end
        self.keys, self.begins, self.sizes = self.keys[early], self.begins[early], self.sizes[early]
        self.ids = self.ids[:end].copy()

    def _add(self, keys: np.ndarray, texts: list[bytes]) -> None:
        """Cache new words; ``keys`` are sorted."""
        ids = list(self._tokenise(texts))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, column: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        words = split(column, NON_SPACE)
        starts, ends, first = _without_closing_signs(words)
        keys, example, place = np.unique(span_hashes(words.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > _CACHED_WORDS:
            self._forget_late_words()
        missing = np.flatnonzero(np.searchsorted(self.keys, keys) == np.searchsorted(self.keys, keys, side="right"))
        if len(missing):
            bounds = zip(starts[example[missing]].tolist(), ends[example[missing]].tolist())
            self._add(keys[missing], [words.data[a:b].tobytes() for a, b in bounds])

        word = np.searchsorted(self.keys, keys)[place]
        lengths = self.sizes[word]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.begins[word] - totals[:-1], lengths) + np.arange(totals[-1])
        ids = self.ids[source].tobytes()
        edges = (4 * totals[first]).tolist()
        encoded = [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]
        if b"<|" in words.data.tobytes():  # special tokens are written so, keep their case and may hold anything
            for row, text in enumerate(column.to_pylist()):
                if text and "<|" in text:
                    encoded[row] = next(self._tokenise([text.encode()])).tobytes()
        return encoded


@lru_cache(maxsize=2)
def _encoder(path: str) -> _WordEncoder:
    return _WordEncoder(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and cut those that are longer than a sequence.

    Reads ``doc_id`` and ``text``. Each document is its token ids and one closing
    id. Returns ``doc_id``, ``piece``, ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian 32-bit). Null and empty texts are the closing id
    alone. The tokenizer must not join words across white space and must ignore
    case, as word-level BPE vocabularies do.
    """
    closing = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    step = 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for rows in text_slices(batch):
                pieces = [
                    (doc, at // step, at // 4, ids[at : at + step])
                    for doc, ids in zip(rows["doc_id"].to_pylist(), (ids + closing for ids in encoder.encode(rows["text"])))
                    for at in range(0, len(ids), step)
                ]
                doc, piece, start, ids = zip(*pieces)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc, pa.int64()),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(
    lengths: np.ndarray,
    tokens: int = SEQUENCE_TOKENS,
    documents: int = SEQUENCE_TOKENS,
    attention: int = SEQUENCE_TOKENS**2,
    weights: tuple[float, float, float] = WEIGHTS,
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence (numbered from 0) and its offset there.

    A piece that exceeds a capacity by itself gets a sequence of its own.
    """
    capacity = np.array([tokens, documents, attention], float)
    weight = np.array(weights) / capacity**2
    free = np.empty((len(lengths), 3))
    number = np.empty(len(lengths), int)  # of the sequences that are still open
    sequence, offset = np.empty(len(lengths), int), np.empty(len(lengths), int)
    opened = still_open = 0
    smallest = lengths.min(initial=tokens)
    for item in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[item], 1, float(lengths[item]) ** 2])
        left = free[:still_open] - need
        norm = np.where((left >= 0).all(axis=1), left**2 @ weight, np.inf)
        at = int(norm.argmin()) if still_open else 0
        if not still_open or norm[at] == np.inf:
            at, still_open = still_open, still_open + 1
            free[at], number[at] = capacity, opened
            opened += 1
        sequence[item], offset[item] = number[at], tokens - free[at, 0]
        free[at] -= need
        if free[at, 0] < smallest or free[at, 1] < 1 or free[at, 2] < smallest**2:
            still_open -= 1
            free[at], number[at] = free[still_open], number[still_open]
    return sequence, offset


def pack_pieces(pieces: DataFrame, group_pieces: int = GROUP_PIECES, **capacities: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces are dealt at random into groups of about ``group_pieces`` that are packed side by
    side; each group leaves about one sequence partly filled. ``capacities`` are those of
    ``best_fit``. All other columns stay; earlier ``sequence_id`` and ``offset`` are replaced.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    groups = pieces.count() // group_pieces + 1

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group["length"].to_numpy(), **capacities)
        packed = group.drop_columns("pack_group")
        packed = packed.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32), pa.int64()))
        return packed.append_column("offset", pa.array(offset, pa.int64()))

    schema = StructType(pieces.schema.fields).add("sequence_id", LongType()).add("offset", LongType())
    dealt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("pack_group", dealt).groupBy("pack_group").applyInArrow(pack, schema)
