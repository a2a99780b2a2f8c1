"""The journal through time: every version of each line with the time it held.

A change record holds from its ``changed_at`` on, unless a record with a higher
``change_seq`` came into force before. So a late record of an older change never takes over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.merge import JOURNAL_COLUMNS
from closebook.sources.schemas import CHANGE_IMAGE


def journal_versions(journal: DataFrame, changes: DataFrame) -> DataFrame:
    """All versions of all journal lines, with ``valid_from`` and ``valid_to`` (null while it holds).

    The journal's own line holds from its ``entered_at`` until the first change. Deleted lines
    have no version from the deletion on. ``line_text`` is always that of the journal's line.
    Replayed rows count once; versions with equal values stay apart.
    """
    columns = ["doc_no", *CHANGE_IMAGE, "line_text"]
    original = journal.dropDuplicates(["doc_no"]).select(
        *columns, F.col("entered_at").alias("valid_from"), F.lit(None).cast("long").alias("change_seq"), F.lit("I").alias("op")
    )
    changed = changes.dropDuplicates(["change_seq"]).withColumn("line_text", F.lit(None).cast("string")).select(
        *columns, F.col("changed_at").alias("valid_from"), "change_seq", "op"
    )
    line = Window.partitionBy("doc_no")
    in_time = line.orderBy("valid_from", F.desc_nulls_last("change_seq"))
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    return (
        original.union(changed)
        .withColumn("line_text", F.max("line_text").over(line))
        .withColumn("highest_before", F.max("change_seq").over(before))
        .withColumn("is_first", F.row_number().over(in_time) == 1)
        # The journal's own line has no number and counts only while no change has come.
        .where(F.col("is_first") | F.coalesce(F.col("change_seq") > F.coalesce("highest_before", F.col("change_seq") - 1), F.lit(False)))
        .withColumn("valid_to", F.lead("valid_from").over(in_time))
        .where("op != 'D'")
        .select(*JOURNAL_COLUMNS, "valid_from", "valid_to")
    )


def journal_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The journal as it stood at ``moment``, from the table of versions."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*JOURNAL_COLUMNS)


# Reference SQL (DuckDB): a record decides if none with a higher number is in force when it begins.
_IMAGE = ", ".join(f"r.{name}" for name in CHANGE_IMAGE)
JOURNAL_AS_OF_SQL = f"""
WITH base AS (SELECT DISTINCT ON (doc_no) * FROM gl_postings),
feed AS (SELECT DISTINCT ON (change_seq) * FROM gl_changes),
deciding AS (
  SELECT r.doc_no, {_IMAGE}, r.op, r.changed_at AS valid_from FROM feed r
  WHERE NOT EXISTS (SELECT 1 FROM feed o WHERE o.doc_no = r.doc_no AND o.changed_at <= r.changed_at AND o.change_seq > r.change_seq)
  UNION ALL
  SELECT r.doc_no, {_IMAGE}, 'I', r.entered_at FROM base r
  WHERE NOT EXISTS (SELECT 1 FROM feed o WHERE o.doc_no = r.doc_no AND o.changed_at <= r.entered_at))
SELECT * EXCLUDE (op) FROM (
  SELECT r.doc_no, {_IMAGE}, b.line_text, r.op, valid_from, LEAD(valid_from) OVER (PARTITION BY r.doc_no ORDER BY valid_from) AS valid_to
  FROM deciding r LEFT JOIN base b ON b.doc_no = r.doc_no) WHERE op <> 'D'
"""
