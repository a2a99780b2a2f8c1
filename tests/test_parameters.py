"""Operators honour their parameters, not only the close defaults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from closebook.operators import enrich, ledger, receivables, trend
from closebook.sources import schemas
from tests.conftest import invoice_row, journal_row

# Every row below is made up for the tests.

AS_OF = dt.date(2024, 12, 31)


def test_ageing_edges_rename_and_move_the_buckets(edge_invoices):
    report = receivables.ar_ageing(edge_invoices, AS_OF, edges=(10, 40))
    assert report.columns == ["profit_centre", "current_amt", "days_1_10", "days_11_40", "over_40", "invoice_count"]
    # PC_INDIA: 300 current, 1 day (300), 30 days (400); PC_USA: 1 day (200), 31/60/61 days (500, 600, 700).
    assert [tuple(r) for r in report.collect()] == [
        ("PC_INDIA", D("300.00"), D("300.00"), D("400.00"), D("0.00"), 4),
        ("PC_USA", D("0.00"), D("200.00"), D("500.00"), D("1300.00"), 4),
    ]


def test_rolling_length(edge_journal):
    got = [r.rolling_2m_rev for r in trend.rolling_revenue(edge_journal, periods=2).collect()]
    # Revenue by present month: 1001, 0, 800, 500.
    assert got == [1001.0, 500.0, 400.0, 650.0]


def test_top_n_ranks_in_order(edge_journal):
    got = [(r.rank, r.cost_centre) for r in ledger.top_cost_centre(edge_journal, n=3).collect()]
    assert got == [(1, "CC_OPS"), (2, "CC_HR"), (3, "CC_SALES")]


def test_target_equal_to_rate_is_met(spark):
    invoices = spark.createDataFrame(
        [invoice_row("1", "2024-12-01", "PC_A", "80.00", "PAID"), invoice_row("2", "2024-12-01", "PC_A", "20.00", "OPEN")],
        schemas.INVOICES,
    )
    row = receivables.collection_target_check(invoices, AS_OF, target=80.0).first()
    assert (row.collection_rate, row.target_pct, row.meets_target) == (80.0, 80.0, True)
    assert receivables.collection_target_check(invoices, AS_OF, target=90.0).first().meets_target is False


def test_revenue_prefix(spark):
    journal = spark.createDataFrame(
        [
            journal_row("1", "2024-01-05", "700000", "CC_A", "PC_A", "50.00", "SA"),
            journal_row("2", "2024-01-05", "400000", "CC_A", "PC_A", "-20.00", "SA"),
        ],
        schemas.JOURNAL,
    )
    flags = {r.doc_no: (r.is_revenue, r.is_expense) for r in enrich.classify_accounts(journal, revenue_prefix="7").collect()}
    assert flags == {"1": (1, 0), "2": (0, 1)}
    month = ledger.pnl_by_period(journal, revenue_prefix="7").first()
    assert (month.total_revenue, month.total_expense) == (D("50.00"), D("20.00"))


def test_ledger_defaults_override_whatever_was_there(spark):
    journal = spark.createDataFrame(
        [journal_row("1", "2024-01-05", "400000", "CC_A", "PC_A", "1.00", "SA", company_code="2100", currency="USD")],
        schemas.JOURNAL,
    )
    row = enrich.with_ledger_defaults(journal.drop("currency"), company_code="1000", currency="INR").first()
    assert (row.company_code, row.currency) == ("1000", "INR")


def test_sign_amounts_by_account(spark):
    source = spark.createDataFrame(
        [("1", "401000 ", D("5.00")), ("2", "0400", D("5.00")), ("3", None, D("5.00")), ("4", "400000", None)],
        "doc_no string, gl_account string, magnitude decimal(18,2)",
    )
    got = {r.doc_no: r.amount_lc for r in enrich.sign_amounts(source).collect()}
    assert got == {"1": D("5.00"), "2": D("-5.00"), "3": D("-5.00"), "4": None}
