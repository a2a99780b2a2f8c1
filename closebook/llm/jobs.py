"""Corpus jobs over a folder of tables, with their production settings.

Each function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet``, ``pages.parquet``, ``embeddings.parquet``
and ``conversations.parquet``, and covers its whole table. Models are trained on one
part of the documents, chosen by a hash of ``doc_id``, so the rest measures them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import (
    chats,
    decontaminate,
    exact_duplicates,
    language,
    language_model,
    licenses,
    near_duplicates,
    packing,
    quality,
    set_join,
    spelling,
    urls,
    whitening,
)

ACCEPTED_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; three quarters of the labelled ones train the profiles."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _held_out(4, 2)
    names, prototypes = language.learn_prototypes(documents.where(~held_out))
    return language.identify_language(documents, names, prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = licenses.license_scan(_table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; six sevenths of them train the models."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _held_out(7, 2)
    scored = language_model.score_documents(documents, documents.where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("word_score").alias("base_score"), "score",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document; four fifths of the labels train the model."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _held_out(5, 0)
    model = quality.learn_quality(_table(spark, tables_dir, "labels").where(~held_out), documents)
    return quality.score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED_QUALITY).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"))


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that no longer one continues, rendered as training text."""
    return chats.render_conversations(_table(spark, tables_dir, "conversations"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays."""
    return exact_duplicates.duplicate_groups(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it is benchmark text."""
    return decontaminate.benchmark_overlap(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near copies it belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences, with a checksum of its token ids."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_path())
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checked)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the 32 leading components, scaled to unit variance."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group whose word five-grams overlap by 80 % or more."""
    return set_join.overlap_groups(_table(spark, tables_dir, "documents"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the corpus with the spelling they probably stand for; misspellings are planted at a known rate."""
    counts = spelling.word_counts(_table(spark, tables_dir, "documents"), typo_rate=spelling.TYPO_RATE)
    return spelling.spelling_variants(counts.where(F.col("n") >= spelling.LEAST_COUNT))
