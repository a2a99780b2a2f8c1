"""Days sales outstanding and the cost-centre expense trend on hand-worked rows."""

# Every journal line, invoice, change and update below is made up for the tests.

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from closebook.operators import receivables, trend
from closebook.sources import schemas
from tests.conftest import invoice_row, journal_row


def test_days_sales_outstanding(spark):
    invoices = spark.createDataFrame(
        [
            invoice_row("1", "2025-01-30", "PC_A", "300.00", "OPEN", post_date="2024-12-20"),
            invoice_row("2", "2024-12-01", "PC_A", "600.00", "PAID", post_date="2024-11-01"),
            invoice_row("3", "2024-10-01", "PC_A", "100.00", "OVERDUE", post_date="2024-09-01"),
            invoice_row("4", "2025-02-01", "PC_A", "999.00", "OPEN", post_date="2025-01-05"),  # after as-of
            invoice_row("5", "2024-12-01", "PC_B", "50.00", "OPEN", post_date="2024-06-01"),
        ],
        schemas.INVOICES,
    )
    got = [tuple(r) for r in receivables.days_sales_outstanding(invoices, dt.date(2024, 12, 31), 90).collect()]
    # PC_A: open 300 + 100 = 400; billed in the 90 days to 2024-12-31: 300 + 600 = 900; 400 / 900 * 90 = 40.0.
    # PC_B: nothing billed in the window, so no ratio.
    assert got == [("PC_A", D("400.00"), D("900.00"), 40.0), ("PC_B", D("50.00"), D("0.00"), None)]


def test_cost_centre_expense_trend_steps_per_centre(spark):
    journal = spark.createDataFrame(
        [
            journal_row("1", "2024-01-05", "500000", "CC_A", "PC_A", "-100.00", "SA"),
            journal_row("2", "2024-03-05", "500000", "CC_A", "PC_A", "-150.00", "SA"),
            journal_row("3", "2024-03-06", "400000", "CC_A", "PC_A", "999.00", "SA"),  # revenue: not expense
            journal_row("4", "2024-02-05", "500000", "CC_B", "PC_A", "0.00", "SA"),
            journal_row("5", "2024-04-05", "500000", "CC_B", "PC_A", "-10.00", "SA"),
        ],
        schemas.JOURNAL,
    )
    got = [
        (r.cost_centre, r.period, r.expense, r.prev_expense, r.expense_variance, r.variance_pct)
        for r in trend.cost_centre_expense_trend(journal).collect()
    ]
    assert got == [
        ("CC_A", "P01/2024", D("100.00"), None, None, None),
        ("CC_A", "P03/2024", D("150.00"), D("100.00"), D("50.00"), 50.0),
        ("CC_B", "P02/2024", D("0.00"), None, None, None),
        ("CC_B", "P04/2024", D("10.00"), D("0.00"), D("10.00"), None),
    ]


def test_unmapped_accounts_compare_codes_exactly(spark, edge_accounts):
    from closebook.operators import ledger

    journal = spark.createDataFrame(
        [
            journal_row("1", "2024-01-05", "400000", "CC_A", "PC_A", "10.00", "SA"),
            journal_row("2", "2024-01-05", "400000 ", "CC_A", "PC_A", "5.00", "SA"),
            journal_row("3", "2024-01-05", "4OOOOO", "CC_A", "PC_A", "-2.00", "SA"),
            journal_row("4", "2024-01-05", "4OOOOO", "CC_A", "PC_A", None, "SA"),
            journal_row("5", "2024-01-05", None, "CC_A", "PC_A", "-1.00", "SA"),
        ],
        schemas.JOURNAL,
    )
    got = [tuple(r) for r in ledger.unmapped_accounts(journal, edge_accounts).collect()]
    assert got == [
        ("400000 ", 1, D("5.00"), D("5.00")),
        ("4OOOOO", 2, D("-2.00"), D("2.00")),
        (None, 1, D("-1.00"), D("1.00")),
    ]


def test_invoice_duplicates(spark):
    rows = [invoice_row("A", "2024-12-01", "PC_A", "1.00", "OPEN")] * 3 + [invoice_row("B", "2024-12-01", "PC_A", "1.00", "OPEN")]
    got = [tuple(r) for r in receivables.invoice_duplicates(spark.createDataFrame(rows, schemas.INVOICES)).collect()]
    assert got == [("A", 3)]
