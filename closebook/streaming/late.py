"""Late postings: lines that reached the ledger after their period closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.calendar import period_label


def period_close_date(post_date: str = "post_date", grace_days: int = 5):
    """First day of the month after the posting date, plus ``grace_days`` days."""
    next_month = F.add_months(F.trunc(F.col(post_date), "month"), 1)
    return F.date_add(next_month, grace_days)


def flag_late_postings(lines: DataFrame, grace_days: int = 5) -> DataFrame:
    """Late lines with days_late; works on a batch or a stream.

    A line is late when it has a posting date and was entered at or after
    00:00 of its period's close date. days_late counts calendar days from the
    close date to the entry date. Lines entered before their posting date are
    never late.
    """
    close_date = period_close_date("post_date", grace_days)
    late = F.col("post_date").isNotNull() & (F.col("entered_at") >= close_date.cast("timestamp_ntz"))
    return lines.filter(late).select(
        "doc_no",
        "post_date",
        period_label(F.year("post_date"), F.month("post_date")).alias("period"),
        "entered_at",
        F.datediff(F.to_date("entered_at"), close_date).alias("days_late"),
    )


def late_postings(lines: DataFrame, grace_days: int = 5) -> DataFrame:
    """One row per late doc_no; replayed lines count once."""
    return flag_late_postings(lines, grace_days).dropDuplicates(["doc_no"])


LATE_POSTINGS_SQL = """
SELECT DISTINCT doc_no, post_date, strftime(post_date, 'P%m/%Y') AS period, entered_at,
       CAST(date_diff('day', date_trunc('month', post_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY,
                      CAST(entered_at AS DATE)) AS INTEGER) AS days_late
FROM gl_postings
WHERE post_date IS NOT NULL
  AND entered_at >= CAST(date_trunc('month', post_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)
"""
