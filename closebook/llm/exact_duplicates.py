"""Exact duplicates by skew-safe combining.

Copies are combined in three stages: inside each input partition, then per
digest and salt, then across salts. Every stage groups by the full text beside
its digest, and each passes on one row per group. Documents then find their
group by digest and part, so a text that a third of all documents share never
meets in one task. Only DataFrame expressions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.skew import join_groups, part_of, parts_held

SALTS = 16


def normalised_text() -> Column:
    """The ``text`` column with A-Z in lower case, everything else as it is; null is empty."""
    text = F.coalesce("text", F.lit(""))
    ascii_only = F.char_length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def duplicate_groups(documents: DataFrame, salts: int = SALTS) -> DataFrame:
    """Group documents with the same text; of each group the largest ``doc_id`` stays.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts are equal
    when identical after lower-casing A-Z. Returns one row per document:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Null text counts as empty. Documents without an id are left out. A repeated
    ``doc_id`` counts and returns once per row.
    """
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), normalised_text().alias("text")
    )
    digested = texts.withColumns({"digest": F.unhex(F.sha2("text", 256)), "part": part_of("doc_id")})
    winners = (
        digested.groupBy("digest", "text", (F.col("part") % salts).alias("salt"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), parts_held().alias("parts"))
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.bit_or("parts").alias("parts"))
    )
    # Members find their group by digest; this stops if two texts ever share one.
    one_text = F.when(F.count("*") == 1, F.max("keep_id")).otherwise(
        F.raise_error(F.lit("two different texts have the same SHA-256 digest"))
    )
    groups = winners.groupBy("digest").agg(
        one_text.cast("long").alias("keep_id"), F.max("group_size").alias("group_size"), F.max("parts").alias("parts")
    )
    return join_groups(digested.drop("text"), groups, ["digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
