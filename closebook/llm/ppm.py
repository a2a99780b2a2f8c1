"""Text probability by partial matching (PPM) with all byte contexts of the training texts.

The model is how often each byte followed each context of up to ORDER bytes. A
byte is predicted from the longest known context; if it never followed there,
an escape leads to the next shorter context, where the bytes already ruled out
are excluded. After the shortest context every byte left is equally likely. The
escape probability is that of method C: distinct followers over followers plus
distinct followers.

A byte and the ORDER bytes before it are one number, a gram. Its lowest bytes
are the same byte after a shorter context. Only followers that were seen are
stored. The probability of each distinct gram of the texts to score is worked
out once on Spark, whatever the size of the model. Tasks look up the most
frequent grams in a table of fixed size; the others are left to a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.storage import cut_lineage
from closebook.llm.words import tally, text_buffer

ORDER = 4
EDGE = 0xFF  # before and after every text; never part of UTF-8
GROUP_GRAMS = 100_000
SLOT_BITS = 22
_NO_GRAM = np.uint64(2**64 - 1)


def _with_edges(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in a row with ORDER edge bytes around each.

    Returns the bytes, the positions to predict (every byte and one edge after
    it) and where each text's predictions begin.
    """
    data, offsets = text_buffer(column)
    sizes = np.diff(offsets)
    padded = np.full(len(data) + ORDER * (len(sizes) + 1), EDGE, np.uint8)
    starts = offsets[:-1] + ORDER * np.arange(1, len(sizes) + 1)
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    predicted = np.arange(first[-1]) + np.repeat(starts - first[:-1], sizes + 1)
    inner = np.ones(len(predicted), bool)
    inner[first[1:] - 1] = False
    padded[predicted[inner]] = data
    return padded, predicted, first


def text_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all texts and where each text's begin."""
    padded, predicted, first = _with_edges(column)
    grams = np.zeros(len(predicted), np.uint64)
    for back in range(ORDER, -1, -1):
        grams = (grams << np.uint64(8)) | padded[predicted - back]
    return grams, first


def probabilities(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability of the last byte of each distinct gram after the bytes before it.

    ``counts`` is how often each gram occurs in training, 0 included. ``grams``
    has to hold every training gram whose last two context bytes are those of
    any gram in it. ``pairs`` counts all training bytes by the byte before.
    """
    before, byte = (grams >> 8) & 255, grams & 255
    singles = pairs.sum(axis=0)
    seen = [singles[byte], pairs[before, byte]]  # of the byte after each context length
    # Per context length: followers, distinct followers, and followers of the next shorter context among those bytes.
    sums = [
        (np.full(len(grams), singles.sum()), np.full(len(grams), (singles > 0).sum()), np.zeros(len(grams))),
        (pairs.sum(axis=1)[before], (pairs > 0).sum(axis=1)[before], ((pairs > 0) @ singles)[before]),
    ]
    for length in range(2, ORDER + 1):
        followers, one, row = np.unique(grams & ((1 << 8 * (length + 1)) - 1), return_index=True, return_inverse=True)
        found = np.bincount(row, weights=counts)
        context = np.unique(followers >> 8, return_inverse=True)[1]
        known = found > 0
        sums.append(
            tuple(np.bincount(context, weights=w)[context][row] for w in (found, known, known * seen[-1][one]))
        )
        seen.append(found[row])
    result, escape, open_ = np.zeros(len(grams)), np.ones(len(grams)), np.ones(len(grams), bool)
    ruled_out = distinct_out = 0
    for here, (followers, distinct, shorter) in zip(reversed(seen), reversed(sums)):
        left, kinds = followers - ruled_out, distinct - distinct_out
        total = np.maximum(left + kinds, 1)
        hit = open_ & (here > 0)
        result[hit] = (escape * here / total)[hit]
        open_ &= ~hit
        escape = np.where(left > 0, escape * kinds / total, escape)
        ruled_out, distinct_out = shorter, distinct
    return np.where(open_, escape / np.maximum(256 - distinct_out, 1), result)


def _slot(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def gram_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """log10 probability of each distinct gram in the ``text`` of ``documents``.

    Returns ``value`` (the gram), ``n`` (how often the documents have it),
    ``slot`` and ``log10``. Null texts count as empty. Without any training text
    every byte is equally likely.
    """
    learned, asked = (tally(rows.select("text"), lambda part: text_grams(part["text"])[0]) for rows in (training, documents))
    none = F.lit(0).cast("long")
    grams = cut_lineage(
        learned.select("value", F.col("n").alias("seen"), none.alias("n"))
        .union(asked.select("value", none, "n"))
        .groupBy("value")
        .agg(F.sum("seen").alias("seen"), F.sum("n").alias("n"))
    )
    pairs = np.zeros(1 << 16)
    last_two = grams.groupBy(F.col("value").bitwiseAND(F.lit(0xFFFF)).alias("pair")).agg(F.sum("seen").alias("n")).toArrow()
    pairs[last_two["pair"].to_numpy()] = last_two["n"].to_numpy()
    pairs, bits = pairs.reshape(256, 256), SLOT_BITS

    def score(group: pa.Table) -> pa.Table:
        value = group["value"].to_numpy()
        log10 = np.log10(probabilities(value, group["seen"].to_numpy(), pairs)).astype(np.float32)
        slot = _slot(value.view(np.uint64), bits).astype(np.int32)
        scored = pa.table({"value": value, "n": group["n"], "slot": slot, "log10": log10})
        return scored.filter(pa.array(group["n"].to_numpy() > 0))

    groups = grams.count() // GROUP_GRAMS + 1
    context = F.shiftright("value", 8).bitwiseAND(F.lit(0xFFFF))
    dealt = grams.withColumn("gram_group", F.pmod(F.xxhash64(context), F.lit(groups)))
    return cut_lineage(dealt.groupBy("gram_group").applyInArrow(score, "value long, n long, slot int, log10 float"))


@dataclass
class GramTable:
    """The most frequent gram of each slot with its log10 probability."""

    grams: np.ndarray
    log10: np.ndarray

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum over the grams of each text that are in the table; the other grams and where each text's begin."""
        grams, first = text_grams(column)
        slot = _slot(grams, len(self.grams).bit_length() - 1)
        found = self.grams[slot] == grams
        known = np.add.reduceat(np.where(found, self.log10[slot], 0), first[:-1], dtype=np.float64)
        return known, grams[~found], np.append(0, np.cumsum(~found))[first]


def frequent_grams(scores: DataFrame) -> GramTable:
    """The table for scoring tasks; at most one gram per slot reaches the driver."""
    best = scores.groupBy("slot").agg(F.max_by(F.struct("value", "log10"), F.struct("n", "value")).alias("best"))
    rows = best.select("slot", "best.value", "best.log10").toArrow()
    table = GramTable(np.full(1 << SLOT_BITS, _NO_GRAM), np.zeros(1 << SLOT_BITS, np.float32))
    table.grams[rows["slot"].to_numpy()] = rows["value"].to_numpy().view(np.uint64)
    table.log10[rows["slot"].to_numpy()] = rows["log10"].to_numpy()
    return table
