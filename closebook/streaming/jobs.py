"""Streaming jobs over the input tables: each takes a session and the folder holding them.

The table files of ``tables_dir`` are read as arriving files; every job
drains what has arrived (``availableNow``) and returns its output table as a
batch DataFrame. Outputs and checkpoints live in a folder fixed per job and
input under the shared folder named by ``spark.checkpoint.dir``, so running a
job again resumes from its checkpoints and neither loses nor repeats input.
"""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from closebook.session import job_dir
from closebook.sources import readers
from closebook.streaming import cash, pipelines, sources, tables

# One lock per job folder: two threads draining the same checkpoint would
# start the same streaming query twice, and Spark stops the earlier run.
_FOLDER_LOCKS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


def _drain_once(folder: str, start) -> None:
    with _FOLDER_LOCKS[folder]:
        pipelines.drain(start())


def _arriving(tables_dir: str, table: str) -> str:
    """A path that a stream can read whether the table is a single file or a folder of files."""
    return f"{readers.table_path(tables_dir, table)}*"


def _journal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.journal_stream(spark, _arriving(tables_dir, "gl_postings"))


def journal_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "journal_stream_ingest", tables_dir)
    tables.create_lines(spark, f"{out}/journal")
    _drain_once(out, lambda: pipelines.start_journal_ingest(
        _journal_lines(spark, tables_dir), f"{out}/journal", f"{out}/quarantine", f"{out}/checkpoints"
    ))
    return readers.read_journal(spark, f"{out}/journal")


def _live_report(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    """Drain the shared live-close stream and read one of its report tables.

    The four live reports come from one streaming query over one summary
    state; whichever report is asked for first drains it, the others then
    read tables it already keeps current.
    """
    out = job_dir(spark, "live_close", tables_dir)
    _drain_once(out, lambda: [
        pipelines.start_live_close(_journal_lines(spark, tables_dir), f"{out}/reports", f"{out}/checkpoint")
    ])
    return spark.read.parquet(f"{out}/reports/{report}")


def period_pnl_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _live_report(spark, tables_dir, "period_pnl")


def cost_centre_expense_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _live_report(spark, tables_dir, "cost_centre_expenses")


def doc_type_distribution_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _live_report(spark, tables_dir, "doc_type_distribution")


def pnl_trend_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _live_report(spark, tables_dir, "pnl_trend")


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "late_postings", tables_dir)
    _drain_once(out, lambda: [pipelines.start_late_postings(
        _journal_lines(spark, tables_dir), f"{out}/late", f"{out}/checkpoint"
    )])
    return pipelines.read_late_postings(spark, f"{out}/late")


def journal_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "journal_change_stream", tables_dir)
    table = f"{out}/journal"
    journal = lambda session: readers.read_journal(session, readers.table_path(tables_dir, "gl_postings"))
    changes = sources.journal_change_stream(spark, _arriving(tables_dir, "gl_changes"))
    merge = lambda batch, _: tables.merge_journal(batch, table, journal(batch.sparkSession))
    _drain_once(out, lambda: [pipelines.merge_into_table(changes, merge, f"{out}/checkpoint")])
    tables.create_journal(journal(spark), table)  # if no change has arrived yet
    return tables.current_journal(spark, table)


def invoice_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "invoice_status_stream", tables_dir)
    table = f"{out}/invoices"
    tables.create_invoices(readers.read_invoices(spark, readers.table_path(tables_dir, "ar_invoices")), table)
    updates = sources.status_update_stream(spark, _arriving(tables_dir, "ar_status_updates"))
    merge = lambda batch, _: tables.merge_invoices(batch, table)
    _drain_once(out, lambda: [pipelines.merge_into_table(updates, merge, f"{out}/checkpoint")])
    return tables.current_invoices(spark, table)


def cash_application_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice with what arrived payments leave open; payments for unknown invoices are kept beside it."""
    out = job_dir(spark, "cash_application_stream", tables_dir)
    balances = f"{out}/balances"
    cash.create_balances(readers.read_invoices(spark, readers.table_path(tables_dir, "ar_invoices")), balances)
    payments = sources.payment_stream(spark, _arriving(tables_dir, "ar_payments"))
    apply = lambda batch, batch_id: cash.apply_payments(batch, batch_id, balances)
    _drain_once(out, lambda: [pipelines.merge_into_table(payments, apply, f"{out}/checkpoint")])
    return cash.open_balances(spark, balances)
