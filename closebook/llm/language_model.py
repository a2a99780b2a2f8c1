"""Language-model scores of documents: a word-frequency baseline and the PPM model.

The vocabulary of a large corpus does not fit into one process. Words that make
up at least a millionth of the training tokens, a million at most, are looked
up inside the scoring tasks; the rarer words of each document are joined with
the vocabulary on Spark. The byte contexts of the PPM model are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import words as w
from closebook.llm.ppm import frequent_grams, gram_scores
from closebook.llm.storage import cut_lineage

COMMON_WORDS = 1_000_000
_END = np.uint64(1)  # hash of the token that ends every text


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, an end after each, and where each text's tokens begin."""
    words = w.split(column, w.NON_SPACE)
    return np.insert(words.hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score whole texts with models learned from all ``training`` texts.

    Reads ``doc_id`` and ``text``; other columns are ignored. Tokens are words
    between ASCII white space, A-Z equal to a-z, and one end per text. Returns
    ``doc_id``; ``n_tokens``; ``n_known`` (tokens seen in training);
    ``train_tokens``; ``word_score``, the sum over tokens of log10((count + 1) /
    (train_tokens + vocabulary + 1)); and ``score``, the log10 probability of the
    text under the PPM model. Null text counts as empty: its end is its only
    token. Documents without an id are left out; a repeated id returns one row
    per row.
    """
    training = training.select("text")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    grams = gram_scores(documents, training)
    frequent = frequent_grams(grams)
    vocabulary = cut_lineage(w.tally(training, lambda rows: _tokens(rows["text"])[0]))
    size, total = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = vocabulary.where(F.col("n") * COMMON_WORDS >= total).orderBy("value").toArrow()
    order = np.argsort(common["value"].to_numpy().view(np.uint64))
    known = common["value"].to_numpy().view(np.uint64)[order]
    known_log = np.log10(common["n"].to_numpy()[order] + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.text_slices(batch):
                tokens, first = _tokens(rows["text"])
                at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
                found = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
                logs = np.where(found, known_log[at], 0.0) if len(known) else np.zeros(len(tokens))
                rare = np.append(0, np.cumsum(~found))[first].astype(np.int32)
                gram_log, rare_grams, first_gram = frequent.score(rows["text"])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.array(np.diff(first)),
                        pa.array(np.add.reduceat(found.astype(np.int64), first[:-1])),
                        pa.array(np.add.reduceat(logs, first[:-1])),
                        pa.array(gram_log),
                        pa.ListArray.from_arrays(rare, tokens[~found].view(np.int64)),
                        pa.ListArray.from_arrays(first_gram.astype(np.int32), rare_grams.view(np.int64)),
                    ],
                    names=["doc_id", "n_tokens", "n_common", "common_log", "gram_log", "rare", "rare_grams"],
                )

    scored = cut_lineage(
        documents.mapInArrow(
            score,
            "doc_id long, n_tokens long, n_common long, common_log double, gram_log double, "
            "rare array<long>, rare_grams array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        scored.select("row", F.explode("rare").alias("value"))
        .join(vocabulary.where(F.col("n") * COMMON_WORDS < total), "value")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    rare_grams = (
        scored.select("row", F.explode("rare_grams").alias("value"))
        .join(grams.select("value", "log10"), "value")
        .groupBy("row")
        .agg(F.sum("log10").alias("rare_gram_log"))
    )
    zero = F.lit(0)
    counted = F.col("common_log") + F.coalesce("rare_log", zero)
    return scored.join(rare, "row", "left").join(rare_grams, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.log10(F.lit(float(total + size + 1)))).alias("word_score"),
        (F.col("gram_log") + F.coalesce("rare_gram_log", zero)).alias("score"),
    )
