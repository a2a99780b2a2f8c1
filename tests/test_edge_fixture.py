"""Reports over a hand-worked journal and invoice list, checked against answers worked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from closebook.operators import charts, enrich, kpis, ledger, receivables, trend

AS_OF = dt.date(2024, 12, 31)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_pnl_trend(edge_journal):
    got = rows(trend.pnl_trend(edge_journal))
    assert got == [
        (2024, "P01/2024", 1, D("1001.00"), D("400.00"), D("601.00"), 60.04, None, None, None, 1001.0),
        (2024, "P02/2024", 2, D("0.00"), D("300.00"), D("-300.00"), None, D("1001.00"), D("-1001.00"), -100.0, 500.0),
        (2024, "P03/2024", 3, D("800.00"), D("799.00"), D("1.00"), 0.12, D("0.00"), D("800.00"), None, 600.0),
        (2024, "P05/2024", 5, D("500.00"), D("100.00"), D("600.00"), 120.0, D("800.00"), D("-300.00"), -37.5, 433.0),
    ]


def test_trial_balance(edge_journal, edge_accounts):
    got = [(r[0], r[2], r[3], r[4]) for r in rows(ledger.trial_balance(edge_journal, edge_accounts))]
    assert got == [
        ("400000", D("1501.00"), 2, 750.5),
        ("400100", D("800.00"), 1, 800.0),
        ("500000", D("-1099.00"), 3, 433.0),
        ("600000", D("-300.00"), 1, 300.0),
    ]


def test_cost_centre_expenses_keeps_revenue_only_centre(edge_journal):
    assert rows(ledger.cost_centre_expenses(edge_journal)) == [
        ("CC_OPS", D("1299.00"), 3, 433.0),
        ("CC_HR", D("300.00"), 1, 300.0),
        ("CC_SALES", None, 0, None),
    ]


def test_profit_centre_pnl(edge_journal):
    assert rows(ledger.profit_centre_pnl(edge_journal)) == [
        ("PC_INDIA", D("1501.00"), D("500.00"), D("1201.00")),
        ("PC_USA", D("800.00"), D("1099.00"), D("-299.00")),
    ]


def test_ageing_bucket_edges(edge_invoices):
    assert rows(receivables.ar_ageing(edge_invoices, AS_OF)) == [
        ("PC_INDIA", D("300.00"), D("700.00"), D("0.00"), D("0.00"), 4),
        ("PC_USA", D("0.00"), D("200.00"), D("1100.00"), D("700.00"), 4),
    ]


def test_enriched_invoices_days_and_paid(edge_invoices):
    got = {r.invoice_no: (r.overdue_days, r.paid_amt) for r in enrich.enrich_invoices(edge_invoices, AS_OF).collect()}
    assert got == {
        "1": (0, D("0.00")), "2": (0, D("0.00")), "3": (1, D("300.00")), "4": (30, D("0.00")),
        "5": (31, D("0.00")), "6": (60, D("0.00")), "7": (61, D("0.00")), "8": (1, D("0.00")),
    }


def test_doc_type_share(edge_journal):
    assert rows(charts.doc_type_share(edge_journal)) == [
        ("DR", "Customer Invoice", 3, D("2301.00"), 42.9),
        ("KR", "Vendor Invoice", 2, D("1199.00"), 28.6),
        ("SA", "GL Transfer", 1, D("300.00"), 14.3),
        ("ZZ", None, 1, D("100.00"), 14.3),
    ]


def test_collection_scorecard_rounding(edge_invoices):
    assert rows(receivables.collection_scorecard(edge_invoices, AS_OF)) == [
        ("PC_INDIA", D("1000.00"), D("200.00"), 7.8, 30.0),
        ("PC_USA", D("2000.00"), D("1200.00"), 38.2, 0.0),
    ]


def test_expense_matrix_present_months_only(edge_journal):
    matrix = ledger.expense_matrix(edge_journal)
    assert matrix.columns == ["cost_centre", "Jan", "Feb", "Mar", "May"]
    assert rows(matrix) == [
        ("CC_HR", D("0.00"), D("300.00"), D("0.00"), D("0.00")),
        ("CC_OPS", D("400.00"), D("0.00"), D("799.00"), D("100.00")),
    ]


def test_executive_kpis_use_absolute_expense(edge_journal, edge_invoices):
    # The KPI net is revenue minus absolute expense (702); the period report nets signed amounts (902).
    assert rows(kpis.executive_kpis(edge_journal, edge_invoices)) == [
        (D("2301.00"), D("1599.00"), D("702.00"), D("1400.00"), 10.0, "CC_OPS", 7, 8)
    ]
    period_net = sum(r.net_profit for r in trend.pnl_trend(edge_journal).collect())
    assert period_net == D("902.00")


def test_registered_facts_answer_sql(spark, edge_journal, edge_invoices, edge_accounts):
    from closebook.sources.readers import register_facts

    register_facts(enrich.enrich_journal(edge_journal, edge_accounts), enrich.enrich_invoices(edge_invoices, AS_OF))
    by_sql = spark.sql(
        "SELECT profit_centre, SUM(CASE WHEN is_revenue = 1 THEN amount_lc ELSE 0 END) AS revenue "
        "FROM gl_fact GROUP BY profit_centre ORDER BY revenue DESC"
    )
    assert [(r.profit_centre, r.revenue) for r in by_sql.collect()] == [
        (r.profit_centre, r.revenue) for r in ledger.profit_centre_pnl(edge_journal).collect()
    ]
    assert spark.sql("SELECT COUNT(*) AS n FROM ar_fact WHERE overdue_days > 60").first().n == 1
