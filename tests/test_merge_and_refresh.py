"""Status updates, and the incremental P&L refresh."""

# Every journal line, invoice, change and update below is made up for the tests.

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from closebook.operators import merge, trend
from closebook.plans import refresh
from closebook.sources import schemas
from tests.conftest import invoice_row, journal_row


def test_latest_status_by_time_then_update_id(spark):
    invoices = spark.createDataFrame(
        [
            invoice_row("I1", "2024-12-01", "PC_A", "10.00", "OPEN"),
            invoice_row("I1", "2024-12-01", "PC_A", "10.00", "OPEN"),
            invoice_row("I2", "2024-12-01", "PC_A", "20.00", "OPEN"),
            invoice_row("I3", "2024-12-01", "PC_A", "30.00", "OPEN"),
        ],
        schemas.INVOICES,
    )
    at = dt.datetime(2024, 12, 5, 10, 0)
    updates = spark.createDataFrame(
        [
            (1, "I1", "PAID", at),
            (2, "I1", "OVERDUE", at),  # same minute, higher id wins
            (3, "I1", "OPEN", at - dt.timedelta(minutes=1)),  # later id but older stamp
            (4, "I2", None, at),  # a null status is taken as stored
            (5, "XX", "PAID", at),  # unknown invoice is ignored
        ],
        schemas.STATUS_UPDATES,
    )
    got = {r.invoice_no: r.status for r in merge.apply_status_updates(invoices, updates).collect()}
    assert got == {"I1": "OVERDUE", "I2": None, "I3": "OPEN"}


def _change(seq, op, doc_no, amount=None, post_date="2024-01-10"):
    image = journal_row(doc_no, post_date, "400000", "CC_A", "PC_A", amount, "SA")
    values = list(image[1:11]) if op != "D" else [None] * 10
    return (seq, op, dt.datetime(2024, 6, 1), doc_no, *values)


def test_refresh_rewrites_only_touched_periods(spark, tmp_path):
    journal = spark.createDataFrame(
        [
            journal_row("A", "2024-01-05", "400000", "CC_A", "PC_A", "100.00", "SA"),
            journal_row("B", "2024-02-05", "400000", "CC_A", "PC_A", "200.00", "SA"),
            journal_row("C", "2024-03-05", "400000", "CC_A", "PC_A", "300.00", "SA"),
            journal_row("D", "2024-04-05", "400000", "CC_A", "PC_A", "400.00", "SA"),
        ],
        schemas.JOURNAL,
    )
    # B moves from February to May; D is deleted, so April vanishes.
    changes = spark.createDataFrame(
        [_change(1, "U", "B", "250.00", post_date="2024-05-01"), _change(2, "D", "D")], schemas.JOURNAL_CHANGES
    )
    product = f"{tmp_path}/product"
    # A stored product whose January row carries a marker: January is untouched and must keep it.
    marked = F.when(F.col("month_num") == 1, F.lit(D("999.00"))).otherwise(F.col("net_profit"))
    stored = trend.dated_periods(journal).withColumn("net_profit", marked.cast("decimal(28,2)"))
    stored.write.parquet(product)

    result = refresh.refresh_pnl_product(spark, journal, changes, f"{tmp_path}/journal", product)
    got = [(r.period, r.total_revenue, r.net_profit, r.prev_revenue) for r in result.collect()]
    assert got == [
        ("P01/2024", D("100.00"), D("999.00"), None),
        ("P03/2024", D("300.00"), D("300.00"), D("100.00")),
        ("P05/2024", D("250.00"), D("250.00"), D("300.00")),
    ]
    rerun = refresh.refresh_pnl_product(spark, journal, changes, f"{tmp_path}/journal", product)
    assert [tuple(r) for r in rerun.collect()] == [tuple(r) for r in result.collect()]
    assert sorted(r.doc_no for r in spark.read.parquet(f"{tmp_path}/journal").collect()) == ["A", "B", "C"]


def test_refresh_without_stored_product_equals_full_report(spark, tmp_path):
    journal = spark.createDataFrame(
        [journal_row(str(i), f"2024-{m:02d}-05", "400000", "CC_A", "PC_A", f"{m}00.00", "SA") for i, m in enumerate(range(1, 7))],
        schemas.JOURNAL,
    )
    changes = spark.createDataFrame([_change(1, "U", "0", "5.00", post_date="2024-06-30")], schemas.JOURNAL_CHANGES)
    result = refresh.refresh_pnl_product(spark, journal, changes, f"{tmp_path}/j", f"{tmp_path}/p")
    full = trend.pnl_trend(merge.apply_journal_changes(journal, changes))
    assert [tuple(r) for r in result.collect()] == [tuple(r) for r in full.collect()]


def test_refresh_sees_lines_that_arrive_outside_the_feed(spark, tmp_path):
    first = [journal_row("A", "2024-01-05", "400000", "CC_A", "PC_A", "100.00", "SA")]
    more = [*first, journal_row("B", "2019-03-05", "400000", "CC_A", "PC_A", "7.00", "SA")]
    changes = spark.createDataFrame([_change(1, "U", "A", "5.00")], schemas.JOURNAL_CHANGES)
    for rows in (first, more, first):
        journal = spark.createDataFrame(rows, schemas.JOURNAL)
        result = refresh.refresh_pnl_product(spark, journal, changes, f"{tmp_path}/j", f"{tmp_path}/p")
        full = trend.pnl_trend(merge.apply_journal_changes(journal, changes))
        assert [tuple(r) for r in result.collect()] == [tuple(r) for r in full.collect()]


def test_refresh_sees_a_correction_of_a_line_stored_twice(spark, tmp_path):
    changes = spark.createDataFrame([_change(1, "U", "A", "5.00")], schemas.JOURNAL_CHANGES)
    for amount in ("7.00", "9.00"):
        twice = [journal_row("B", "2019-03-05", "400000", "CC_A", "PC_A", amount, "SA")] * 2
        first = journal_row("A", "2024-01-05", "400000", "CC_A", "PC_A", "100.00", "SA")
        journal = spark.createDataFrame([first, *twice], schemas.JOURNAL)
        result = refresh.refresh_pnl_product(spark, journal, changes, f"{tmp_path}/j", f"{tmp_path}/p")
        assert [r.total_revenue for r in result.collect()] == [D(amount), D("5.00")]
