"""Document quality from compression with dictionaries of good and bad text.

A text compresses better with a Zstandard dictionary built from texts like it.
The difference between its compressed sizes with the dictionary of bad and of
good texts, per byte, and the size with the good one, per byte, become a
probability through a logistic curve fitted on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.storage import cut_lineage
from closebook.llm.words import text_buffer, text_slices

SAMPLE_TEXTS = 2000
SLICES = 8000  # that a dictionary learns from, besides one for each text
SLICE_CHARS = 1000
DICTIONARY_BYTES = 200_000
LEVEL = 3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray  # intercept, size difference, size


def _compressor(dictionary: bytes) -> zstd.ZstdCompressor:
    shared = zstd.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return zstd.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)


def _features(texts: Iterator[bytes], good: zstd.ZstdCompressor, bad: zstd.ZstdCompressor) -> np.ndarray:
    sizes = np.array([(len(good.compress(t)), len(bad.compress(t)), max(len(t), 1)) for t in texts], float).reshape(-1, 3)
    with_good, with_bad, plain = sizes.T
    return np.stack([np.ones(len(sizes)), (with_bad - with_good) / plain, np.minimum(with_good / plain, 2)], axis=1)


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _fit_logistic(features: np.ndarray, target: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by damped Newton steps with a small ridge."""
    scale = np.maximum(np.abs(features).max(axis=0), 1e-9)
    scaled, weights = features / scale, np.zeros(features.shape[1])
    ridge = 1e-4 * np.eye(len(weights))
    for _ in range(100):
        p = _probability(scaled, weights)
        slope = (scaled * share[:, None]).T @ (target - p) - ridge @ weights
        bend = (scaled * (share * p * (1 - p))[:, None]).T @ scaled + ridge
        step = np.linalg.solve(bend, slope)
        weights += step * min(1, 5 / np.abs(step).max(initial=1e-9))
    return weights / scale


def _slices() -> Column:
    """Slices of ``text`` from its beginning to its end at equal distances, by its share of all text of its ``quality``.

    Together they cover every text if SLICES are enough for that.
    """
    length = F.char_length("text")
    distance = F.greatest(F.sum(length).over(Window.partitionBy("quality")) / SLICES, F.lit(SLICE_CHARS))
    number = F.ceil(length / distance).cast("int")
    return F.transform(
        F.sequence(F.lit(0), number - 1),
        lambda i: F.substring("text", F.floor(length * i / number).cast("int") + 1, F.lit(SLICE_CHARS)),
    )


def learn_quality(labelled: DataFrame, texts: DataFrame, sample: int = SAMPLE_TEXTS) -> QualityModel | None:
    """Fit the model on ``labelled`` (``doc_id``, ``quality`` 1 or 0) and the documents' ``text``.

    Uses at most ``2 * sample`` labelled documents of each class, chosen by a
    hash of their id. One half is for the dictionaries, which learn from slices
    spread evenly over all their text; the other is for the curve, which is fitted on
    whole texts, weighted by how common each label is among all of ``labelled``.
    Returns None if a class has too few texts to build a dictionary from.
    """
    labelled = labelled.where("doc_id is not null and quality in (0, 1)")
    labelled = labelled.select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {row["quality"]: row["count"] for row in labelled.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [labelled.where(F.col("quality") == q).orderBy(order, "doc_id").limit(2 * sample) for q in (0, 1)]
    sampled = cut_lineage(
        texts.select("doc_id", "text")
        .where("text != ''")
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # at most 4 * sample short rows
        .withColumn("place", F.row_number().over(Window.partitionBy("quality").orderBy(order, "doc_id", "text")))
    )
    slices = (
        sampled.where("place % 2 = 1")
        .select("quality", "place", _slices().alias("slices"))
        .orderBy("quality", "place")
        .select("quality", F.explode("slices").alias("text"))
        .toArrow()
        .to_pylist()
    )
    try:
        bad, good = (
            zstd.train_dictionary(DICTIONARY_BYTES, [r["text"].encode() for r in slices if r["quality"] == q]).as_bytes()
            for q in (0, 1)
        )
    except zstd.ZstdError:
        return None

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressor(good), _compressor(bad)
        for batch in batches:
            features = _features((text.encode() for text in batch["text"].to_pylist()), *compressors)
            yield pa.RecordBatch.from_pydict(
                {"quality": batch["quality"], "place": batch["place"], "features": pa.array(list(features), pa.list_(pa.float64()))}
            )

    curve = sampled.where("place % 2 = 0").mapInArrow(measure, "quality int, place int, features array<double>")
    rows = curve.orderBy("quality", "place").toArrow()
    target = rows["quality"].to_numpy()
    share = np.array([counts[q] / (target == q).sum() for q in target])
    features = np.array(rows["features"].to_pylist()).reshape(-1, 3)
    return QualityModel(good, bad, _fit_logistic(features, target, share / share.sum()))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality_score``, the probability that a text is good, to all rows and columns.

    Whole texts are compressed. Null and empty texts score 0. Without a model
    every text with content scores 1, so nothing is rejected. A column
    already named ``quality_score`` is replaced.
    """
    documents = documents.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = (_compressor(model.good), _compressor(model.bad)) if model else (None, None)
        for batch in batches:
            for rows in text_slices(batch):
                data, offsets = text_buffer(rows["text"])
                filled = np.diff(offsets) > 0
                scores = filled.astype(float)
                if model:
                    parts = (data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:]))
                    scores *= _probability(_features(parts, good, bad), model.weights)
                yield rows.append_column("quality_score", pa.array(scores, pa.float64()))

    schema = documents.withColumn("quality_score", F.lit(None).cast("double")).schema
    return documents.mapInArrow(score, schema)
