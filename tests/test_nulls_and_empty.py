"""Null, empty and tie cases of the reports."""

# Every journal line, invoice, change and update below is made up for the tests.

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from closebook.operators import enrich, kpis, ledger, receivables, trend
from closebook.sources import schemas
from tests.conftest import invoice_row, journal_row

AS_OF = dt.date(2024, 12, 31)


def test_empty_inputs_give_one_kpi_row(spark):
    journal = spark.createDataFrame([], schemas.JOURNAL)
    invoices = spark.createDataFrame([], schemas.INVOICES)
    assert ledger.pnl_by_period(journal).count() == 0
    assert receivables.collection_scorecard(invoices, AS_OF).count() == 0
    assert ledger.top_cost_centre(journal).count() == 0
    got = [tuple(r) for r in kpis.executive_kpis(journal, invoices).collect()]
    assert got == [(D("0.00"), D("0.00"), D("0.00"), D("0.00"), None, None, 0, 0)]


def test_null_due_date_is_counted_but_not_bucketed(spark):
    invoices = spark.createDataFrame(
        [invoice_row("1", None, "PC_A", "100.00", "OPEN"), invoice_row("2", "2024-12-01", "PC_A", "50.00", "PAID")],
        schemas.INVOICES,
    )
    days = {r.invoice_no: r.overdue_days for r in enrich.enrich_invoices(invoices, AS_OF).collect()}
    assert days == {"1": None, "2": 30}
    ageing = receivables.ar_ageing(invoices, AS_OF).first()
    assert (ageing.current_amt, ageing.days_1_30, ageing.invoice_count) == (D("0.00"), D("50.00"), 2)
    card = receivables.collection_scorecard(invoices, AS_OF).first()
    assert (card.total_ar, card.avg_overdue_days) == (D("150.00"), 30.0)


def test_unknown_account_keeps_line_with_null_description(spark, edge_accounts):
    journal = spark.createDataFrame(
        [
            journal_row("1", "2024-01-05", "401000 ", "CC_A", "PC_A", "10.00", "SA"),
            journal_row("2", "2024-01-05", "0400", "CC_A", "PC_A", "-5.00", "SA"),
            journal_row("3", "2024-01-05", None, "CC_A", "PC_A", "-7.00", "SA"),
            journal_row("4", "2024-01-05", "400000", "CC_A", "PC_A", "3.00", "SA"),
        ],
        schemas.JOURNAL,
    )
    enriched = {r.doc_no: (r.gl_desc, r.is_revenue, r.is_expense) for r in enrich.enrich_journal(journal, edge_accounts).collect()}
    assert enriched == {
        "1": (None, 1, 0),
        "2": (None, 0, 1),
        "3": (None, None, None),
        "4": ("Revenue – Product Sales", 1, 0),
    }
    # The null-account line counts in the net but in neither revenue nor expense.
    month = ledger.pnl_by_period(journal).first()
    assert (month.total_revenue, month.total_expense, month.net_profit) == (D("13.00"), D("5.00"), D("1.00"))


def test_null_centres_form_their_own_groups_and_ties_go_to_the_smaller_key(spark):
    journal = spark.createDataFrame(
        [
            journal_row("1", "2024-01-05", "500000", "CC_B", None, "-10.00", "SA"),
            journal_row("2", "2024-01-05", "500000", "CC_A", "PC_A", "-10.00", "SA"),
            journal_row("3", "2024-01-05", "500000", None, "PC_A", "-10.00", "SA"),
        ],
        schemas.JOURNAL,
    )
    order = [r.cost_centre for r in ledger.cost_centre_expenses(journal).collect()]
    assert order == ["CC_A", "CC_B", None]
    assert ledger.top_cost_centre(journal).first().cost_centre == "CC_A"
    assert kpis.executive_kpis(journal, spark.createDataFrame([], schemas.INVOICES)).first().top_cost_centre == "CC_A"
    centres = {r.profit_centre for r in ledger.profit_centre_pnl(journal).collect()}
    assert centres == {None, "PC_A"}


def test_zero_total_receivables_give_null_rate(spark):
    invoices = spark.createDataFrame(
        [invoice_row("1", "2024-12-01", "PC_A", "100.00", "PAID"), invoice_row("2", "2024-12-01", "PC_A", "-100.00", "OPEN")],
        schemas.INVOICES,
    )
    assert receivables.collection_scorecard(invoices, AS_OF).first().collection_rate is None
    assert kpis.executive_kpis(spark.createDataFrame([], schemas.JOURNAL), invoices).first().collection_rate is None


def test_december_is_followed_by_next_january(spark):
    journal = spark.createDataFrame(
        [
            journal_row("1", "2023-12-10", "400000", "CC_A", "PC_A", "100.00", "SA"),
            journal_row("2", "2024-01-10", "400000", "CC_A", "PC_A", "300.00", "SA"),
        ],
        schemas.JOURNAL,
    )
    got = [(r.period, r.prev_revenue, r.mom_pct) for r in trend.pnl_trend(journal).collect()]
    assert got == [("P12/2023", None, None), ("P01/2024", D("100.00"), 200.0)]


def test_null_post_date_row_in_pnl_by_period_but_not_in_trend(spark):
    journal = spark.createDataFrame(
        [
            journal_row("1", None, "400000", "CC_A", "PC_A", "100.00", "SA"),
            journal_row("2", "2024-01-10", "400000", "CC_A", "PC_A", "300.00", "SA"),
        ],
        schemas.JOURNAL,
    )
    periods = [(r.fiscal_year, r.period, r.total_revenue) for r in ledger.pnl_by_period(journal).collect()]
    assert periods == [(2024, "P01/2024", D("300.00")), (None, None, D("100.00"))]
    assert trend.pnl_trend(journal).count() == 1


def test_repeated_lines_count_each_time(spark):
    line = journal_row("1", "2024-01-10", "500000", "CC_A", "PC_A", "-10.00", "SA")
    journal = spark.createDataFrame([line, line], schemas.JOURNAL)
    assert ledger.cost_centre_expenses(journal).first().posting_count == 2
    assert [tuple(r) for r in ledger.journal_duplicates(journal).collect()] == [("1", 2)]
