"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is the
product of its letters' vectors, each rotated by its place; a text is the sum
of its trigrams. The texts of one language add up to that language's prototype,
and a text belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.words import text_buffer, text_slices

DIMENSIONS = 1024
UNDETERMINED = "und"
_ROWS = 1000
_TRIGRAMS = 8192


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point up to 0xFFFF its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x10000, np.uint32)
    for code in range(0x10000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


@lru_cache(maxsize=100_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(code)).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def _letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one sequence of lower-case letters, with 0 between words.

    Returns the letters, the row of each and how many letters each row has.
    """
    data, offsets = text_buffer(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = (data & 0xC0) != 0x80
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(np.append(0, np.cumsum(starts))[offsets]))
    letters = _letters()[np.minimum(codes, 0xFFFF)]
    for code in np.unique(codes[codes > 0xFFFF]):
        letters[codes == code] = code if chr(code).isalpha() else 0
    counts = np.bincount(rows[letters > 0], minlength=len(offsets) - 1)
    # Of a run of other characters one stays, as the edge of a word.
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0) | (rows[1:] != rows[:-1])
    return letters[keep], rows[keep], counts


def profile(column: pa.Array, group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum the trigram vectors of all texts of a group; also return each text's number of letters."""
    letters, rows, counts = _letter_runs(column)
    total = np.zeros((groups, DIMENSIONS), np.float32)
    if len(letters) < 3:
        return total, counts
    alphabet, index = np.unique(letters, return_inverse=True)
    size = len(alphabet)
    grams = (index[:-2] * size + index[1:-1]) * size + index[2:]
    inside = rows[:-2] == rows[2:]
    grams, owner = grams[inside], group[rows[:-2][inside]]
    if size**3 <= 1 << 24:
        seen = np.bincount(grams, minlength=size**3) > 0
        distinct, place = np.flatnonzero(seen), (np.cumsum(seen) - 1)[grams]
    else:
        distinct, place = np.unique(grams, return_inverse=True)
    vectors = np.stack([_letter_vector(int(code)) for code in alphabet])
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for low in range(0, len(distinct), _TRIGRAMS):
        part = distinct[low : low + _TRIGRAMS]
        bound = first[part // size**2] * second[part // size % size] * vectors[part % size]
        chosen = slice(None) if len(distinct) <= _TRIGRAMS else (place >= low) & (place < low + _TRIGRAMS)
        cells = owner[chosen] * len(part) + place[chosen] - low
        occurrences = np.bincount(cells, minlength=groups * len(part)).reshape(groups, len(part))
        total += occurrences.astype(np.float32) @ bound.astype(np.float32)
    return total, counts


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            langs = rows["lang"].dictionary_encode()
            for low in range(0, len(langs.dictionary), _ROWS):
                names = langs.dictionary.slice(low, _ROWS)
                codes = langs.indices.to_numpy() - low
                mine = (codes >= 0) & (codes < len(names))
                vectors, _ = profile(rows["text"].filter(pa.array(mine)), codes[mine], len(names))
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(list(vectors.astype(np.float64)), pa.list_(pa.float64()))], names=["lang", "vector"]
                )


def learn_prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and their prototype vectors, from all rows with ``text`` and ``lang``.

    One vector per distinct language reaches the driver. Rows with a null
    language are ignored; texts without letters add nothing.
    """
    summed = (
        labelled.where("lang is not null")
        .select("text", "lang")
        .mapInArrow(_bundle, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    names, index = np.unique(np.array(summed["lang"].to_pylist(), dtype=object), return_inverse=True)
    prototypes = np.zeros((len(names), DIMENSIONS))
    prototypes[index, summed["pos"].to_numpy()] = summed["total"].to_numpy()
    heard = prototypes.any(axis=1)
    return list(names[heard]), prototypes[heard]


def identify_language(documents: DataFrame, names: list[str], prototypes: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1) to the rows' ``doc_id`` and ``text``.

    A null text or one without letters is undetermined (``und``, score 0), and
    so is every text when no language was learned. A text too short for a
    trigram gets the first language with score 0. Other columns are dropped.
    """
    norms = np.linalg.norm(prototypes, axis=1, keepdims=True) if len(names) else 1.0
    directions = (prototypes / norms).astype(np.float32)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, _ROWS):
                vectors, letters = profile(rows["text"], np.arange(rows.num_rows), rows.num_rows)
                known = letters > 0
                best, score = np.zeros(rows.num_rows, int), np.zeros(rows.num_rows)
                if names:
                    cosine = vectors @ directions.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                    best, score = cosine.argmax(axis=1), cosine.max(axis=1).clip(0, 1) * known
                found = [names[i] if k and names else UNDETERMINED for i, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(found, pa.string()), pa.array(score, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double"
    )
