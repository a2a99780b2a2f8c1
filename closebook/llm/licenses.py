"""License phrases and notices in documents, found by diagonal voting.

All runs of words (k-grams) of all documents are joined with the k-grams of the
templates. A hit at word i of a document and word j of a template votes for the
diagonal i - j, which is where the template would start. A phrase stands where
one diagonal holds every k-gram of it. A longer notice may have words added or
left out, so the votes of neighbouring diagonals are merged. Any passage of a
notice counts, whichever part it is: the span has to hold PASSAGE_GRAMS different
k-grams of it, or most of a notice that is shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.llm import words as w
from closebook.llm.license_notices import NOTICES

# Label and text of the phrases that are reported place by place.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# Short phrases that add a label but are not counted as places.
OTHER_PHRASES = [
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("all-rights-reserved", "all rights reserved"),
]
PHRASE_GRAM = 2
NOTICE_GRAM = 3
NEAR_DIAGONALS = 3
PASSAGE_GRAMS = 20  # warranty clauses of different licenses share up to about 12
COVERED = 0.6  # of a notice too short for such a passage


def _template_grams(spark: SparkSession) -> DataFrame:
    """One row per template and k-gram in it, as a local table whose size Spark knows."""
    columns: dict[str, list] = {
        name: [] for name in ("gram", "template", "label", "counted", "phrase", "place", "n_grams")
    }
    for number, (label, text) in enumerate(PHRASES + OTHER_PHRASES + NOTICES):
        counted = number < len(PHRASES)
        phrase = number < len(PHRASES + OTHER_PHRASES)
        grams, _ = w.gram_hashes(w.split(pa.array([text]), w.ALPHANUMERIC), PHRASE_GRAM if phrase else NOTICE_GRAM)
        for place, gram in enumerate(grams.view(np.int64)):
            for column, value in zip(columns.values(), (gram, number, label, counted, phrase, place, len(grams))):
                column.append(value)
    return spark.createDataFrame(pa.table(columns))


def _document_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All short k-grams of a document, then all long ones."""
    for batch in batches:
        for rows in w.text_slices(batch):
            words = w.split(rows["text"], w.ALPHANUMERIC)
            sizes = [w.gram_hashes(words, size) for size in (PHRASE_GRAM, NOTICE_GRAM)]
            counts = sum(np.diff(first) for _, first in sizes)
            starts = np.append(0, np.cumsum(counts))
            grams = np.empty(starts[-1], np.int64)
            shift = starts[:-1]
            for values, first in sizes:
                own = np.diff(first)
                grams[np.repeat(shift - first[:-1], own) + np.arange(first[-1])] = values.view(np.int64)
                shift = shift + own
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"],
                    pa.array(words.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(starts.astype(np.int32), grams),
                ],
                names=["doc_id", "n_words", "grams"],
            )


def license_scan(documents: DataFrame) -> DataFrame:
    """Find license phrases and notices in whole texts.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are runs of letters, digits and
    non-ASCII characters; A-Z equal a-z. Returns one row per ``doc_id``: ``n_words``; ``n_phrases``, ``first_word``
    and ``last_word`` (how many phrases stand in the text, and the first and last word at which one starts);
    ``phrase_labels`` and ``labels`` (those of the counted phrases, and of everything found; sorted, comma-joined);
    ``score`` (how much of any phrase, or of a passage long enough to count, was found at most). Null and empty texts have no words and no labels.
    Documents without an id are left out.
    """
    short_grams = F.greatest(F.col("n_words") - (PHRASE_GRAM - 1), F.lit(0))
    position = F.when(F.col("pos") < short_grams, F.col("pos")).otherwise(F.col("pos") - short_grams)
    hits = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .where("doc_id is not null")
        .mapInArrow(_document_grams, "doc_id long, n_words long, grams array<long>")
        .select("doc_id", "n_words", F.posexplode_outer("grams").alias("pos", "gram"))
        .join(_template_grams(documents.sparkSession), "gram", "left")
        # One row of each document stays even if nothing was found in it.
        .where("template is not null or coalesce(pos, 0) = 0")
        .withColumn("diagonal", (position - F.col("place")).cast("long"))
    )
    diagonals = hits.groupBy("doc_id", "template", "diagonal").agg(
        F.max("n_words").alias("n_words"),
        F.first("label").alias("label"),
        F.first("counted").alias("counted"),
        F.first("phrase").alias("phrase"),
        F.first("n_grams").alias("n_grams"),
        F.collect_set("place").alias("places"),
    )
    by_template = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(by_template) > NEAR_DIAGONALS)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(by_template))
        .groupBy("doc_id", "template", "span")
        .agg(
            F.max("n_words").alias("n_words"),
            F.first("label").alias("label"),
            F.first("counted").alias("counted"),
            F.first("phrase").alias("phrase"),
            F.min("diagonal").alias("start"),
            F.first("n_grams").alias("n_grams"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"),
        )
    )
    passage = F.least(F.ceil(F.col("n_grams") * COVERED), F.lit(PASSAGE_GRAMS))
    share = F.col("matched") / F.when(F.col("phrase"), F.col("n_grams")).otherwise(passage)
    found = share >= 1
    stands = F.col("counted") & found
    joined = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(stands).alias("n_phrases"),
        F.min(F.when(stands, F.col("start"))).alias("first_word"),
        F.max(F.when(stands, F.col("start"))).alias("last_word"),
        joined(stands).alias("phrase_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.least(F.max(share), F.lit(1.0)), F.lit(0.0)).alias("score"),
    )
