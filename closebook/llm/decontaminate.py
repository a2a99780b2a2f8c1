"""Benchmark passages in documents: a prefix-filtered set join over item-sized windows.

A benchmark item is cut into windows of WINDOW_WORDS consecutive words (a
shorter item is one window). A document contains a window only if it contains
every shingle of it, so one shingle per window is enough to find all candidate
places: the one that is rarest in the documents. Positions then bound where the
window can start, and the window's words are compared in full.

The documents are scanned twice, once to count the benchmark's shingles and
once to look up the chosen ones. Both scans drop almost all words inside the
task by a table of fixed size; what remains is joined on Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm import words as w
from closebook.llm.storage import cut_lineage

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window and shingle in it: the window's words, the shingle, its place in the window."""
    for batch in batches:
        for rows in w.text_slices(batch):
            words = w.split(rows["text"], w.ALPHANUMERIC)
            out: dict[str, list] = {"item_id": [], "window": [], "shingle": [], "place": [], "size": []}
            for item, first, count in zip(rows["item_id"].to_pylist(), words.first, words.counts):
                length = min(count, WINDOW_WORDS)
                size = min(count, SHINGLE_WORDS)
                for start in range(first, first + count - length + 1 if count else first):
                    window = words.hashes[start : start + length]
                    for place in range(length - size + 1):
                        out["item_id"].append(item)
                        out["window"].append(window.view(np.int64))
                        out["shingle"].append(np.uint64(w.sequence_hash(window[place : place + size])).astype(np.int64))
                        out["place"].append(place)
                        out["size"].append(size)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out["item_id"], pa.string()),
                    pa.array(out["window"], pa.list_(pa.int64())),
                    pa.array(out["shingle"], pa.int64()),
                    pa.array(out["place"], pa.int32()),
                    pa.array(out["size"], pa.int32()),
                ],
                names=list(out),
            )


def _shingle_places(words: w.Words, sizes: list[int], table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles whose slot is taken and the index of their first word, for each shingle size."""
    for size in sizes:
        grams, first = w.gram_hashes(words, size)
        found = np.flatnonzero(w.in_slots(table, grams))
        row = np.searchsorted(first, found, side="right") - 1
        yield grams[found], words.first[row] + found - first[row]


def _counter(sizes: list[int], table: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.text_slices(batch):
                for grams, _ in _shingle_places(w.split(rows["text"], w.ALPHANUMERIC), sizes, table):
                    values, counts = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"shingle": values.view(np.int64), "n": counts})

    return count


def _finder(sizes: list[int], table: np.ndarray):
    before, after = WINDOW_WORDS - 1, WINDOW_WORDS

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.text_slices(batch):
                words = w.split(rows["text"], w.ALPHANUMERIC)
                places = list(_shingle_places(words, sizes, table))
                shingle = np.concatenate([np.zeros(0, np.uint64)] + [p[0] for p in places])
                at = np.concatenate([np.zeros(0, np.int64)] + [p[1] for p in places])
                order = np.argsort(at, kind="stable")
                shingle, at = shingle[order], at[order]
                row = np.searchsorted(words.first, at, side="right") - 1
                low = np.maximum(at - before, words.first[row])
                size = np.minimum(at + after, words.first[row + 1]) - low
                ends = np.cumsum(size)
                nearby = np.repeat(low - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
                found = pa.StructArray.from_arrays(
                    [
                        pa.array(shingle.view(np.int64)),
                        pa.array(at - words.first[row]),
                        pa.array((at - low).astype(np.int32)),
                        pa.ListArray.from_arrays(
                            np.append(0, ends).astype(np.int32), words.hashes[nearby].view(np.int64)
                        ),
                    ],
                    names=["shingle", "position", "lead", "nearby"],
                )
                bounds = np.searchsorted(at, words.first).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(bounds, found)],
                    names=["doc_id", "n_words", "found"],
                )

    return find


_FOUND = (
    "doc_id long, n_words long, "
    "found array<struct<shingle: long, position: long, lead: int, nearby: array<long>>>"
)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure how much of each document is covered by benchmark passages.

    Reads ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text``
    of the benchmark; other columns are ignored. Words are runs of letters,
    digits and non-ASCII characters; A-Z equal a-z.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any benchmark window), ``n_items`` and ``items_sha256`` (the items
    whose windows occur, as their number and as the digest of their sorted
    comma-joined ids) and ``contaminated``. Null and empty texts have no words,
    on either side. An item without an id still marks words. Documents without
    an id are left out.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    # Equal items share their windows, so copies of an item do not multiply the matches.
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
        .groupBy("text")
        .agg(F.to_json(F.collect_set("item_id")).alias("item_id"))
    )
    windows = cut_lineage(
        items.select("item_id", "text").mapInArrow(
            _windows, "item_id string, window array<long>, shingle long, place int, size int"
        )
    )
    sizes = [row.size_ for row in windows.select(F.col("size").alias("size_")).distinct().collect()]
    rarity = (
        texts.select("text")
        .mapInArrow(_counter(sizes, w.slot_table(windows.select("shingle"))), "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    # A window with a shingle that no document has cannot occur; the join drops that shingle, not the window.
    anchors = cut_lineage(
        windows.join(rarity, "shingle")
        .groupBy("item_id", "window")
        .agg(F.min(F.struct("n", "shingle", "place")).alias("rarest"))
        .select("item_id", "window", "rarest.shingle", "rarest.place")
    )
    scanned = cut_lineage(texts.mapInArrow(_finder(sizes, w.slot_table(anchors.select("shingle"))), _FOUND))
    start = F.col("position") - F.col("place")
    same_words = F.slice("nearby", F.col("lead") - F.col("place") + 1, F.size("window")) == F.col("window")
    hits = (
        scanned.select("doc_id", F.inline("found"))
        .join(anchors, "shingle")
        .where(start >= 0)
        .where(F.when(F.col("lead") >= F.col("place"), same_words))
        .select("doc_id", "item_id", start.alias("start"), (start + F.size("window")).alias("end"))
    )
    reached = F.max("end").over(Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(reached, F.lit(0))))
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("items", lambda x: F.from_json(x, "array<string>")))))
    per_document = (
        hits.groupBy("doc_id", "start", "end")
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("fresh", fresh)
        .groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
        .select("doc_id", "n_hit", ids.alias("items"))
    )
    no_items = F.array().cast("array<string>")
    return scanned.select("doc_id", "n_words").join(per_document, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.coalesce("items", no_items)), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
