"""Vectorised word splitting and hashing of Arrow text columns.

Python tasks of this package see whole Arrow batches. The helpers here turn a
text column into numpy arrays (one entry per word, grouped by document) without
creating a Python object per word, so a task's cost per word stays at a few
nanoseconds. Null text counts as empty.

Words are compared by 64-bit hashes. Two different words agree with a
probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1_000_000
SLOTS = 1 << 22

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z
_PLACE_VALUES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    member = np.zeros(256, dtype=bool)
    for low, high in ranges:
        member[low : high + 1] = True
    return member


# Letters, digits and everything outside ASCII.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Everything but ASCII white space.
NON_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (in a new array)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class _Powers:
    """Powers of the hash base and of its inverse; those for a word longer than a chunk are not kept."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= CHUNK_BYTES:
            cls.up, cls.down = cls._first(CHUNK_BYTES + 1)
        return (cls.up, cls.down) if n <= len(cls.up) else cls._first(n)

    @staticmethod
    def _first(n: int) -> tuple[np.ndarray, np.ndarray]:
        powers = np.array([[_BASE], [_BASE_INVERSE]], dtype=np.uint64).repeat(n, axis=1)
        powers[:, 0] = 1
        return tuple(np.multiply.accumulate(powers, axis=1))


@dataclass
class Words:
    """The words of some documents: word i of document d is at first[d] + i."""

    hashes: np.ndarray  # uint64 per word
    starts: np.ndarray  # byte position of each word in data
    ends: np.ndarray
    first: np.ndarray  # per document, plus one closing entry
    data: np.ndarray  # the documents' bytes
    offsets: np.ndarray  # byte offset per document, plus one closing entry

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(column: pa.Array | pa.ChunkedArray, member: np.ndarray) -> Words:
    """Split each text into maximal runs of the bytes in ``member``; A-Z hash like a-z."""
    data, offsets = text_buffer(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = member[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a document begins here
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the words that stand at ``starts`` to ``ends``, in blocks of whole words to save memory."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + CHUNK_BYTES, side="right")))
        block = data[starts[low] : ends[high - 1]]
        up, down = _Powers.get(len(block) + 1)
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * up[: len(block)], out=total[1:])
        first, last = starts[low:high] - starts[low], ends[low:high] - starts[low]
        hashes[low:high] = mix((total[last] - total[first]) * down[first])
        low = high
    return hashes


def gram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within one document.

    Returns the hashes and, per document, the index of its first one (plus a
    closing entry). Documents with fewer words have none.
    """
    n = max(0, len(words.hashes) - size + 1)
    hashes = np.zeros(n, dtype=np.uint64)
    for place in range(size):
        hashes += words.hashes[place : place + n] * _PLACE_VALUES[place]
    counts = np.maximum(words.counts - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    # Runs that cross into the next document are dropped.
    within = np.repeat(words.first[:-1] - first[:-1], counts) + np.arange(first[-1])
    return mix(hashes[within] + np.uint64(size)), first


def sequence_hash(hashes: np.ndarray) -> int:
    """Hash of one whole sequence of fewer words than a gram holds, equal to its gram hash."""
    total = (hashes * _PLACE_VALUES[: len(hashes)]).sum(keepdims=True)
    return int(mix(total + np.uint64(len(hashes)))[0])


def text_slices(batch: pa.RecordBatch, most_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most CHUNK_BYTES of text, one row at least."""
    total = text_buffer(batch["text"])[1][1:]
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + CHUNK_BYTES, side="right")))
        stop = min(stop, start + most_rows)
        yield batch.slice(start, stop - start)
        start = stop


def slot_table(hashes: DataFrame) -> np.ndarray:
    """A fixed-size table of the slots that 64-bit hashes fall into, for testing membership in tasks.

    ``hashes`` has one long column. At most SLOTS numbers reach the driver,
    however many rows there are. A hash outside the set may share a slot, so a
    join has to confirm what passes.
    """
    table = np.zeros(SLOTS, dtype=bool)
    column = F.col(hashes.columns[0])
    taken = hashes.where(column.isNotNull()).select(F.pmod(column, F.lit(SLOTS)).cast("int").alias("slot")).distinct()
    table[taken.toArrow()["slot"].to_numpy()] = True
    return np.packbits(table)


def in_slots(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes fall into a taken slot."""
    slots = hashes & np.uint64(SLOTS - 1)
    return (table[slots >> np.uint64(3)] >> (np.uint64(7) - (slots & np.uint64(7))).astype(np.uint8)) & 1 > 0


class Tally:
    """Counts of 64-bit values over many arrays, kept sorted and small by merging."""

    def __init__(self, most: int = 4_000_000):
        self.most = most
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count more values; gives out what has gathered once it is large."""
        self.parts.append(np.unique(values, return_counts=True))
        if sum(len(part) for part, _ in self.parts) > self.most:
            self._merge()
            if len(self.parts[0][0]) > self.most // 2:
                yield from self.flush()

    def _merge(self) -> None:
        values, place = np.unique(np.concatenate([part for part, _ in self.parts]), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([counts for _, counts in self.parts])).astype(np.int64)
        self.parts = [(values, counts)]

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            self._merge()
            values, counts = self.parts.pop()
            for low in range(0, len(values), 100_000):
                part = slice(low, low + 100_000)
                yield pa.RecordBatch.from_pydict({"value": values[part].view(np.int64), "n": counts[part]})


def tally(rows: DataFrame, values_of: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """How often each value occurs in all rows: ``value``, ``n``.

    ``values_of`` turns a slice of rows into an array of 64-bit values. Tasks
    count before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Tally()
        for batch in batches:
            for part in text_slices(batch):
                yield from counter.add(values_of(part))
        yield from counter.flush()

    return rows.mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
