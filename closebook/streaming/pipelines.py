"""Streaming close pipelines: ingest, live reports, late postings and change logs.

Each ``start_*`` function starts a streaming query and returns it; the caller
decides the trigger (``available_now=True`` drains what has arrived and
stops, otherwise it runs every ``interval``). Live reports keep the ledger
summary (a few rows per report row) in streaming state and derive
the report from its complete result after each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closebook.operators import ledger, trend
from closebook.operators.summary import ledger_summary
from closebook.sources import ingest
from closebook.streaming import tables
from closebook.streaming.late import flag_late_postings


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def append_to_table(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(table_path)


def publish_report(
    aggregate: DataFrame,
    table_path: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep a report table equal to the complete result of a streaming aggregate.

    After each micro-batch the complete result (one row per group, optionally
    finished by ``finish``, a batch transformation such as the trend windows)
    overwrites the table. Replaying a batch writes the same table again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("overwrite").parquet(table_path)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return _trigger(writer, available_now, interval).start()


def merge_into_table(
    changes: DataFrame,
    merge: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Pass each micro-batch and its number to ``merge``, which has to bear a replay."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return _trigger(writer, available_now, interval).start()


def start_journal_ingest(
    lines: DataFrame,
    journal_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Validate arriving lines: quarantine rejects with their reason, append valid lines once per doc_no.

    Replayed lines share a doc_no and are identical. Each batch is checked
    against the journal months it touches, so a replay is dropped however late
    it arrives and no state grows with the journal. Two queries read the
    source, each with its own checkpoint.
    """
    append = lambda batch, batch_id: tables.append_new_lines(batch, batch_id, journal_path)
    return [
        merge_into_table(
            ingest.valid_journal_lines(lines), append, f"{checkpoint_dir}/journal", available_now, interval
        ),
        append_to_table(
            ingest.journal_quarantine(lines), quarantine_path, f"{checkpoint_dir}/quarantine", available_now, interval
        ),
    ]


def start_period_pnl(lines: DataFrame, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Monthly P&L kept current as lines stream in."""
    return publish_report(ledger_summary(lines), table_path, checkpoint, finish=ledger.period_measures_of, **trigger)


def start_cost_centre_expenses(lines: DataFrame, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Expense per cost centre kept current as lines stream in."""
    return publish_report(
        ledger_summary(lines), table_path, checkpoint, finish=ledger.cost_centre_expenses_of, **trigger
    )


def start_doc_type_distribution(lines: DataFrame, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Document-type counts and volumes kept current as lines stream in."""
    return publish_report(
        ledger_summary(lines), table_path, checkpoint, finish=ledger.doc_type_distribution_of, **trigger
    )


def start_pnl_trend(lines: DataFrame, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """The full period report, republished after each batch.

    Margin, lag, variance and rolling revenue are window functions, which a
    stream cannot evaluate, so they are applied to each batch's complete
    summary.
    """
    return publish_report(ledger_summary(lines), table_path, checkpoint, finish=trend.pnl_trend_of, **trigger)


# Reports derived from the ledger summary after each batch by ``start_live_close``.
LIVE_REPORTS = {
    "period_pnl": ledger.period_measures_of,
    "pnl_trend": trend.pnl_trend_of,
    "cost_centre_expenses": ledger.cost_centre_expenses_of,
    "doc_type_distribution": ledger.doc_type_distribution_of,
}


def start_live_close(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep several live reports current from one streaming summary.

    One query reads the arriving lines once and keeps one ledger summary in
    state; after each batch every report is derived from the complete summary
    and overwrites ``<out_dir>/<report name>``. The batch result is about as
    large as the reports, so it is cached while their writes run side by side.
    Replaying a batch rewrites the same tables.
    """
    reports = LIVE_REPORTS if reports is None else reports

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            with ThreadPoolExecutor(max_workers=len(reports)) as pool:
                writes = [
                    pool.submit(derive(batch).write.mode("overwrite").parquet, f"{out_dir}/{name}")
                    for name, derive in reports.items()
                ]
                for write in writes:
                    write.result()
        finally:
            batch.unpersist()

    writer = (
        ledger_summary(lines).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return _trigger(writer, available_now, interval).start()


def start_late_postings(
    lines: DataFrame, table_path: str, checkpoint: str, grace_days: int = 5, **trigger
) -> StreamingQuery:
    """Late lines, appended as they are found, however old their entry.

    No state is kept: a replayed line is appended again and counts once when
    the table is read by ``read_late_postings``.
    """
    return append_to_table(flag_late_postings(lines, grace_days), table_path, checkpoint, **trigger)


def read_late_postings(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per late doc_no."""
    return spark.read.parquet(table_path).dropDuplicates(["doc_no"])


def start_change_log(changes: DataFrame, log_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append arriving change records to a change log, each micro-batch exactly once.

    The current table is the base table with the log applied by source order
    (see ``closebook.operators.merge``), so records may arrive in any order or
    split and an older change never overwrites a newer one.
    """
    return append_to_table(changes, log_path, checkpoint, **trigger)


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``available_now`` to finish.

    A failed query raises Spark's ``StreamingQueryException``; its checkpoint
    holds no commit for the failed batch, so starting the query again replays it.
    """
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
