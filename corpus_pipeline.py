"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables. All stages but the last return documents with
the columns they came with. ``run`` stores every stage's result in the shared
folder that ``spark.checkpoint.dir`` names, so a lost executor never costs more
than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import decontaminate, exact_duplicates, near_duplicates, packing, quality
from closebook.llm.jobs import ACCEPTED_QUALITY, tokenizer_path
from closebook.llm.storage import cut_lineage
from closebook.session import shared_dir

ROW_KEY = "closebook_row_key"
SHARED = "closebook_shared_key"


def _keyed(docs: DataFrame, bits: int = 64) -> DataFrame:
    """Add a key that only rows with the same ``doc_id`` and ``text`` share; either may be null.

    The key is a hash of ``bits`` bits. Different rows that share one are found by a second hash, which
    then becomes their key, so two rows are confused only if 128 bits agree.
    """
    content = ["doc_id", "text", *(F.col(name).isNull() for name in ("doc_id", "text"))]
    first, second = (F.xxhash64(F.lit(seed), *content) for seed in (1, 2))
    first = F.shiftright(first, 64 - bits)
    hashes = docs.select(first.alias("first"), second.alias("second")).distinct()
    shared = cut_lineage(hashes.groupBy("first").count().where("count > 1").select(F.col("first").alias(ROW_KEY), F.lit(True).alias(SHARED)))
    # n documents share about n * n / 2**65 hashes: 70 for 50 billion documents.
    marked = docs.withColumn(ROW_KEY, first).join(F.broadcast(shared), ROW_KEY, "left")
    return marked.withColumn(ROW_KEY, F.when(F.col(SHARED), second).otherwise(F.col(ROW_KEY))).select(*docs.columns, ROW_KEY)


def _by_key(keyed: DataFrame) -> DataFrame:
    """The rows as the operators read them, with the key in place of ``doc_id``."""
    return keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")


def _one_of_each(keyed: DataFrame, groups: DataFrame, choice: Column) -> DataFrame:
    """One row of each group; ``groups`` has the ``group`` of every key (as ``doc_id``), ``choice`` picks a key."""
    members = groups.select(F.col("doc_id").alias(ROW_KEY), "group").distinct()
    kept = (
        members.join(keyed.select(ROW_KEY, "doc_id").distinct(), ROW_KEY)
        .groupBy("group")
        .agg(choice.alias(ROW_KEY))
    )
    return keyed.dropDuplicates([ROW_KEY]).join(kept, ROW_KEY, "left_semi").drop(ROW_KEY)


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold; the labels of ``sf_dir`` train the model."""
    model = quality.learn_quality(spark.read.parquet(f"{sf_dir}/labels.parquet"), docs)
    own = "closebook_own_quality_score"  # keeps a column of the documents that is named like the score
    scored = quality.score_quality(docs.withColumnRenamed("quality_score", own), model)
    accepted = scored.where(F.col("quality_score") >= ACCEPTED_QUALITY).drop("quality_score")
    return accepted.withColumnRenamed(own, "quality_score").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text: that with the largest ``doc_id``."""
    keyed = _keyed(docs)
    groups = exact_duplicates.duplicate_groups(_by_key(keyed))
    largest = F.max_by(ROW_KEY, F.struct("doc_id", ROW_KEY))  # a null id is the smallest
    return _one_of_each(keyed, groups.withColumnRenamed("text_sha256", "group"), largest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest ``doc_id``."""
    keyed = _keyed(docs)
    groups = near_duplicates.near_duplicate_groups(_by_key(keyed))
    smallest = F.min_by(ROW_KEY, F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))
    return _one_of_each(keyed, groups.withColumnRenamed("component_id", "group"), smallest)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark in ``sf_dir``."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = _keyed(docs)
    clean = decontaminate.benchmark_overlap(_by_key(keyed), benchmark).where("not contaminated")
    return keyed.join(clean.select(F.col("doc_id").alias(ROW_KEY)), ROW_KEY, "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence and place there.

    Groups are smaller than usual because their pieces carry the token ids.
    """
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_path()), group_pieces=2500)


STAGES = [
    ("quality", accept_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
