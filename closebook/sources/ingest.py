"""Validated ingest: valid rows to the table, rejected rows with a reason to a quarantine.

Validation never alters a row: no trimming, case change, sign change or
de-duplication. Valid plus quarantined rows are exactly the input rows. Both
outputs are written with overwrite, so a rerun on the same input gives the
same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.sources import readers
from closebook.sources.schemas import INVOICE_STATUSES


def journal_rejection_reason() -> Column:
    """First failing check of a journal line, or null when it passes all three."""
    return (
        F.when(F.col("post_date").isNull(), F.lit("missing_post_date"))
        .when(F.col("gl_account").isNull(), F.lit("missing_gl_account"))
        .when(F.col("amount_lc").isNull(), F.lit("missing_amount"))
    )


def invoice_rejection_reason() -> Column:
    """First failing check of an invoice row, or null when it is valid."""
    return (
        F.when(F.col("invoice_amt").isNull(), F.lit("missing_amount"))
        .when(F.col("status").isNull(), F.lit("missing_status"))
        .when(~F.col("status").isin(*INVOICE_STATUSES), F.lit("unknown_status"))
    )


# The filters below are plain column checks, which reach the Parquet scan; the
# reason is worked out for rejected rows only.


def valid_journal_lines(journal: DataFrame) -> DataFrame:
    """Lines with post_date, gl_account and amount_lc all present."""
    return journal.filter("post_date is not null and gl_account is not null and amount_lc is not null")


def journal_quarantine(journal: DataFrame) -> DataFrame:
    """Lines missing a required field, each with the first failing reason."""
    rejected = journal.filter("post_date is null or gl_account is null or amount_lc is null")
    return rejected.withColumn("reason", journal_rejection_reason())


def valid_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices with an amount and a status of exactly 'OPEN', 'PAID' or 'OVERDUE'."""
    return invoices.filter(F.col("invoice_amt").isNotNull() & F.col("status").isin(*INVOICE_STATUSES))


def invoice_quarantine(invoices: DataFrame) -> DataFrame:
    """Rejected invoices, each with the first failing reason."""
    unknown = ~F.col("status").isin(*INVOICE_STATUSES)
    rejected = invoices.filter(F.col("invoice_amt").isNull() | F.col("status").isNull() | unknown)
    return rejected.withColumn("reason", invoice_rejection_reason())


def _ingest(valid: DataFrame, rejected: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write both outcomes; the two write jobs are submitted side by side."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [
            pool.submit(valid.write.mode("overwrite").parquet, table_path),
            pool.submit(rejected.write.mode("overwrite").parquet, quarantine_path),
        ]
        for future in done:
            future.result()


def ingest_journal(
    spark: SparkSession,
    source_path: str,
    journal_path: str,
    quarantine_path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Read journal files by column name, write valid lines and the quarantine, return the valid lines.

    The quarantine pass only reads what its null checks need from row groups
    that can hold a null, because the IsNull filters reach the Parquet scan.
    """
    source = readers.read_journal(spark, source_path, fmt)
    _ingest(valid_journal_lines(source), journal_quarantine(source), journal_path, quarantine_path)
    return readers.read_journal(spark, journal_path)


def ingest_invoices(
    spark: SparkSession,
    source_path: str,
    invoices_path: str,
    quarantine_path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Read invoice files by column name, write valid invoices and the quarantine, return the valid ones."""
    source = readers.read_invoices(spark, source_path, fmt)
    _ingest(valid_invoices(source), invoice_quarantine(source), invoices_path, quarantine_path)
    return readers.read_invoices(spark, invoices_path)


# Reference SQL (DuckDB) for ingest outcomes.
JOURNAL_INGEST_SQL = """
SELECT * FROM gl_postings WHERE post_date IS NOT NULL AND gl_account IS NOT NULL AND amount_lc IS NOT NULL
"""

JOURNAL_QUARANTINE_SQL = """
SELECT *, CASE WHEN post_date IS NULL THEN 'missing_post_date'
               WHEN gl_account IS NULL THEN 'missing_gl_account'
               ELSE 'missing_amount' END AS reason
FROM gl_postings WHERE post_date IS NULL OR gl_account IS NULL OR amount_lc IS NULL
"""

INVOICE_INGEST_SQL = """
SELECT * FROM ar_invoices WHERE invoice_amt IS NOT NULL AND status IN ('OPEN', 'PAID', 'OVERDUE')
"""

INVOICE_QUARANTINE_SQL = """
SELECT *, CASE WHEN invoice_amt IS NULL THEN 'missing_amount'
               WHEN status IS NULL THEN 'missing_status'
               ELSE 'unknown_status' END AS reason
FROM ar_invoices WHERE invoice_amt IS NULL OR status IS NULL OR status NOT IN ('OPEN', 'PAID', 'OVERDUE')
"""

# Streaming ingest keeps one row per doc_no among valid lines (replays are identical).
JOURNAL_STREAM_INGEST_SQL = """
SELECT DISTINCT * FROM gl_postings WHERE post_date IS NOT NULL AND gl_account IS NOT NULL AND amount_lc IS NOT NULL
"""
