"""Streams end equal to the batch reports however input is split, ordered or restarted."""

# Every journal line, invoice, change and update below is made up for the tests.

from __future__ import annotations

import datetime as dt
import glob
import shutil
from decimal import Decimal as D

from pyspark.errors import StreamingQueryException

from closebook.operators import ledger, merge, trend
from closebook.sources import schemas
from closebook.streaming import jobs as stream_jobs
from closebook.streaming import late, pipelines, sources, tables
from tests.conftest import journal_row


def _write_files(spark, rows, schema, folder, prefix, chunks):
    """Write ``rows`` as ``chunks`` separate Parquet files named prefix-<i>.parquet."""
    size = max(1, -(-len(rows) // chunks))
    for i in range(0, len(rows), size):
        part = spark.createDataFrame(rows[i : i + size], schema).coalesce(1)
        tmp = f"{folder}/_tmp_{prefix}_{i}"
        part.write.mode("overwrite").parquet(tmp)
        produced = glob.glob(f"{tmp}/*.parquet")[0]
        shutil.copy(produced, f"{folder}/{prefix}-{i:05d}.parquet")


def _journal_rows():
    rows = [
        journal_row("1", "2024-01-05", "400000", "CC_SALES", "PC_A", "1001.00", "DR"),
        journal_row("2", "2024-01-31", "500000", "CC_OPS", "PC_A", "-400.00", "KR"),
        journal_row("3", "2024-02-29", "600000", "CC_HR", "PC_B", "-300.00", "SA"),
        journal_row("4", None, "600000", "CC_HR", "PC_B", "-30.00", "SA"),
        journal_row("5", "2024-03-15", None, "CC_OPS", "PC_B", "-799.00", "KR"),
        journal_row("6", "2024-03-15", "500000", "CC_OPS", "PC_B", None, "KR"),
        journal_row("7", "2024-05-20", "500000", "cc_ops", "PC_A", "100.00", "ZZ",
                    entered_at=dt.datetime(2024, 7, 1, 9, 30)),
        journal_row("8", "2024-03-31", "400000", "CC_SALES", "PC_A", "50.00", "DR",
                    entered_at=dt.datetime(2024, 4, 6, 0, 0)),
        journal_row("9", "2024-03-31", "400000", "CC_SALES", "PC_A", "50.00", "DR",
                    entered_at=dt.datetime(2024, 4, 5, 23, 59)),
    ]
    # Replays of lines 1 and 7 arrive in later files.
    return rows + [rows[0], rows[6]]


def test_ingest_and_live_reports_survive_restart(spark, tmp_path):
    rows = _journal_rows()
    landing = str(tmp_path / "landing")
    ck = str(tmp_path / "ck")
    # First delivery: two files, drained; then the stream stops.
    _write_files(spark, rows[:5], schemas.JOURNAL, landing, "a", 2)

    def run():
        lines = sources.journal_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
        queries = pipelines.start_journal_ingest(lines, f"{tmp_path}/journal", f"{tmp_path}/quarantine", f"{ck}/ingest")
        queries.append(pipelines.start_period_pnl(lines, f"{tmp_path}/pnl", f"{ck}/pnl"))
        queries.append(pipelines.start_pnl_trend(lines, f"{tmp_path}/trend", f"{ck}/trend"))
        queries.append(pipelines.start_cost_centre_expenses(lines, f"{tmp_path}/cc", f"{ck}/cc"))
        queries.append(pipelines.start_late_postings(lines, f"{tmp_path}/late", f"{ck}/late"))
        pipelines.drain(queries)

    run()
    # Second delivery after a restart from the same checkpoints, more batches.
    _write_files(spark, rows[5:], schemas.JOURNAL, landing, "b", 3)
    run()
    run()  # nothing new: nothing changes

    whole = spark.createDataFrame(rows, schemas.JOURNAL)
    journal = spark.read.parquet(f"{tmp_path}/journal")
    assert sorted(r.doc_no for r in journal.collect()) == ["1", "2", "3", "7", "8", "9"]
    reasons = sorted((r.doc_no, r.reason) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect())
    assert reasons == [("4", "missing_post_date"), ("5", "missing_gl_account"), ("6", "missing_amount")]

    def same(a, b):
        return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)

    assert same(spark.read.parquet(f"{tmp_path}/pnl"), ledger.period_measures(whole))
    assert same(spark.read.parquet(f"{tmp_path}/trend"), trend.pnl_trend(whole))
    assert same(spark.read.parquet(f"{tmp_path}/cc"), ledger.cost_centre_expenses(whole))
    late_lines = pipelines.read_late_postings(spark, f"{tmp_path}/late")
    late_rows = sorted((r.doc_no, r.period, r.days_late) for r in late_lines.collect())
    # Line 8 entered exactly at the March close instant (2024-04-06 00:00); line 9 a minute before.
    assert late_rows == [("7", "P05/2024", 25), ("8", "P03/2024", 0)]
    assert sorted(map(tuple, late.late_postings(whole).collect())) == sorted(
        map(tuple, late_lines.collect())
    )


def _change(seq, op, doc_no, amount=None, post_date="2024-01-10", account="500000"):
    image = journal_row(doc_no, post_date, account, "CC_A", "PC_A", amount, "SA")
    values = list(image[1:11]) if op != "D" else [None] * 10
    return (seq, op, dt.datetime(2024, 6, 1), doc_no, *values)


def test_change_log_applies_by_sequence_whatever_the_arrival_order(spark, tmp_path):
    base_rows = [
        journal_row("A", "2024-01-05", "500000", "CC_A", "PC_A", "-10.00", "SA", line_text="keep me"),
        journal_row("B", "2024-01-05", "500000", "CC_A", "PC_A", "-20.00", "SA"),
        journal_row("C", "2024-02-05", "500000", "CC_A", "PC_A", "-30.00", "SA"),
    ]
    changes = [
        _change(1, "U", "A", "-11.00"),
        _change(5, "U", "A", "-15.00"),
        _change(2, "D", "B"),
        _change(3, "I", "B", "-22.00"),  # re-insert after the delete
        _change(4, "D", "Z"),  # delete of a missing line
        _change(6, "I", "C", "-33.00", post_date="2024-03-05"),  # insert of an existing line
        _change(7, "U", "N", "-40.00"),  # update of a missing line
    ]
    changes = changes + [changes[1]]  # a re-delivered record
    landing = str(tmp_path / "feed")
    # Newest first, one record per file, applied over several micro-batches and a restart.
    ordered = sorted(changes, key=lambda c: -c[0])
    _write_files(spark, ordered[:4], schemas.JOURNAL_CHANGES, landing, "a", 4)
    for _ in range(2):
        feed = sources.journal_change_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
        pipelines.drain([pipelines.start_change_log(feed, f"{tmp_path}/log", f"{tmp_path}/ck")])
        _write_files(spark, ordered[4:], schemas.JOURNAL_CHANGES, landing, "b", 4)

    base = spark.createDataFrame(base_rows, schemas.JOURNAL)
    log = spark.read.schema(schemas.JOURNAL_CHANGES).parquet(f"{tmp_path}/log")
    current = {r.doc_no: (r.amount_lc, r.post_date, r.line_text) for r in merge.apply_journal_changes(base, log).collect()}
    assert current == {
        "A": (D("-15.00"), dt.date(2024, 1, 10), "keep me"),
        "B": (D("-22.00"), dt.date(2024, 1, 10), None),
        "C": (D("-33.00"), dt.date(2024, 3, 5), None),
        "N": (D("-40.00"), dt.date(2024, 1, 10), None),
    }
    batch = merge.apply_journal_changes(base, spark.createDataFrame(changes, schemas.JOURNAL_CHANGES))
    assert sorted(map(tuple, batch.collect()), key=str) == sorted(
        map(tuple, merge.apply_journal_changes(base, log).collect()), key=str
    )


def test_live_close_publishes_every_report_from_one_summary(spark, tmp_path):
    rows = _journal_rows()
    landing = str(tmp_path / "landing")
    _write_files(spark, rows, schemas.JOURNAL, landing, "a", 4)
    for _ in range(2):  # the second run resumes and finds nothing new
        lines = sources.journal_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
        pipelines.drain([pipelines.start_live_close(lines, f"{tmp_path}/live", f"{tmp_path}/ck")])
    whole = spark.createDataFrame(rows, schemas.JOURNAL)
    expected = {
        "period_pnl": ledger.period_measures(whole),
        "pnl_trend": trend.pnl_trend(whole),
        "cost_centre_expenses": ledger.cost_centre_expenses(whole),
        "doc_type_distribution": ledger.doc_type_distribution(whole),
    }
    for name, report in expected.items():
        got = spark.read.parquet(f"{tmp_path}/live/{name}")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, report.collect()), key=str), name


def test_replays_and_late_lines_count_once_however_late(spark, tmp_path):
    """A line entered five years before the newest one, and its copy in a later delivery."""
    old = journal_row("old", "2019-01-05", "400000", "CC_A", "PC_A", "1.00", "DR", entered_at=dt.datetime(2019, 6, 1))
    new = journal_row("new", "2024-01-05", "400000", "CC_A", "PC_A", "1.00", "DR", entered_at=dt.datetime(2099, 6, 1))
    landing = str(tmp_path / "landing")
    for number, delivery in enumerate([[new], [old], [old, new]]):
        _write_files(spark, delivery, schemas.JOURNAL, landing, f"d{number}", 1)
        lines = sources.journal_stream(spark, landing)
        queries = pipelines.start_journal_ingest(lines, f"{tmp_path}/journal", f"{tmp_path}/bad", f"{tmp_path}/ck")
        pipelines.drain([*queries, pipelines.start_late_postings(lines, f"{tmp_path}/late", f"{tmp_path}/ck/late")])
    assert sorted(r.doc_no for r in spark.read.parquet(f"{tmp_path}/journal").collect()) == ["new", "old"]
    assert sorted(r.doc_no for r in pipelines.read_late_postings(spark, f"{tmp_path}/late").collect()) == ["new", "old"]


def test_streams_read_single_files_and_folders_alike(spark, tmp_path, data_root):
    """Every streaming job gives the same rows for a table in one file and in a folder, also with a file added later."""
    names = ["gl_postings", "gl_changes", "ar_invoices", "ar_status_updates"]
    single, folder = f"{data_root}/sf0.001", str(tmp_path / "folder")
    for name in names:
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    held_back = {}
    for name in ("gl_postings", "gl_changes", "ar_status_updates"):
        last = sorted(glob.glob(f"{folder}/{name}.parquet/part-*"))[-1]
        held_back[last] = shutil.move(last, str(tmp_path / f"{name}-last"))
    streamed = [
        stream_jobs.journal_stream_ingest, stream_jobs.late_postings, stream_jobs.period_pnl_stream,
        stream_jobs.invoice_status_stream,
    ]
    for job in streamed:
        job(spark, folder).count()
    for target, kept in held_back.items():
        shutil.copy(kept, target)
    for job in [*streamed, stream_jobs.journal_change_stream]:
        rows = [sorted(map(str, job(spark, tables).collect())) for tables in (single, folder)]
        assert rows[0] == rows[1], job.__name__


def test_change_tables_are_current_after_every_batch(spark, tmp_path):
    """Changes in any order, repeated and replayed, leave the table that one merge of all of them gives."""
    base = spark.createDataFrame(
        [journal_row(n, "2024-01-05", "500000", "CC_A", "PC_A", "-1.00", "SA", line_text=n) for n in "ABC"],
        schemas.JOURNAL,
    )
    changes = [_change(5, "D", "A"), _change(2, "U", "A", "-2.00"), _change(3, "I", "N", "-3.00"), _change(4, "D", "B"),
               _change(6, "I", "B", "-6.00"), _change(6, "I", "B", "-6.00"), _change(1, "D", "C")]
    table = f"{tmp_path}/table"
    tables.create_journal(base, table)
    for end in range(1, len(changes) + 1):
        for _ in range(2):  # the second time is a replay
            tables.merge_journal(spark.createDataFrame(changes[end - 1 : end], schemas.JOURNAL_CHANGES), table)
        expected = merge.apply_journal_changes(base, spark.createDataFrame(changes[:end], schemas.JOURNAL_CHANGES))
        assert sorted(map(str, tables.current_journal(spark, table).collect())) == sorted(map(str, expected.collect()))


def test_live_close_replays_a_batch_that_failed_midway(spark, tmp_path):
    rows = _journal_rows()
    landing = str(tmp_path / "landing")
    _write_files(spark, rows, schemas.JOURNAL, landing, "a", 2)

    def failing(summary):
        raise RuntimeError("made-up failure while writing a report")

    broken = dict(pipelines.LIVE_REPORTS, doc_type_distribution=failing)
    lines = sources.journal_stream(spark, landing, "*.parquet")
    try:
        pipelines.drain([pipelines.start_live_close(lines, f"{tmp_path}/live", f"{tmp_path}/ck", reports=broken)])
        raise AssertionError("the failing batch should stop the stream")
    except StreamingQueryException:
        pass
    # Restart from the same checkpoint: the uncommitted batch runs again.
    lines = sources.journal_stream(spark, landing, "*.parquet")
    pipelines.drain([pipelines.start_live_close(lines, f"{tmp_path}/live", f"{tmp_path}/ck")])
    whole = spark.createDataFrame(rows, schemas.JOURNAL)
    got = spark.read.parquet(f"{tmp_path}/live/doc_type_distribution")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        map(tuple, ledger.doc_type_distribution(whole).collect()), key=str
    )


def test_csv_stream_binds_by_header_name(spark, tmp_path):
    landing = tmp_path / "csv"
    landing.mkdir()
    header = ",".join(f.name for f in schemas.JOURNAL.fields)
    # A made-up journal line; the quoted empty text stays '' and the code keeps its leading zero.
    (landing / "a.csv").write_text(header + "\n" + '7,2024-03-01,2024-03-02 10:00:00,1000,090000,CC_A,PC_A,-12.50,INR,SA,Y,""\n')
    lines = sources.journal_stream(spark, str(landing), "*.csv", fmt="csv")
    pipelines.drain([pipelines.append_to_table(lines, f"{tmp_path}/out", f"{tmp_path}/ck")])
    row = spark.read.parquet(f"{tmp_path}/out").first()
    assert (row.doc_no, row.gl_account, row.amount_lc, row.post_date, row.line_text) == (
        "7", "090000", D("-12.50"), dt.date(2024, 3, 1), ""
    )

    # Columns in another order are refused rather than misread.
    swapped = tmp_path / "swapped"
    swapped.mkdir()
    names = [f.name for f in schemas.JOURNAL.fields]
    names[0], names[4] = names[4], names[0]
    (swapped / "b.csv").write_text(",".join(names) + "\n" + "090000,2024-03-01,2024-03-02 10:00:00,1000,7,CC_A,PC_A,-12.50,INR,SA,Y,x\n")
    lines = sources.journal_stream(spark, str(swapped), "*.csv", fmt="csv")
    try:
        pipelines.drain([pipelines.append_to_table(lines, f"{tmp_path}/out2", f"{tmp_path}/ck2")])
        raise AssertionError("a reordered header should fail")
    except StreamingQueryException:
        pass
