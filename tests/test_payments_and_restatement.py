"""Payment timing, roll-forward, group currency and folded changes on hand-worked rows."""

# Every invoice, payment, rate, journal line and change below is made up for the tests.

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from closebook.operators import merge, payments, restate
from closebook.sources import schemas
from tests.conftest import invoice_row, journal_row


def _paid(number, invoice_no, day, amount):
    return (number, invoice_no, day and dt.date.fromisoformat(day), amount and D(amount))


def test_a_bounced_receipt_settles_when_it_is_made_good(spark):
    invoices = spark.createDataFrame(
        [
            invoice_row("1", "2024-10-20", "PC_A", "100.00", "PAID"),
            invoice_row("2", None, "PC_A", "50.00", "OPEN"),
            invoice_row("3", "2024-10-20", "PC_A", "10.00", "PAID"),
            invoice_row("4", "2024-10-20", "PC_A", "-5.00", "OPEN"),  # a credit note is nothing to collect
        ],
        schemas.INVOICES,
    )
    bounced = _paid(2, "1", "2024-10-12", "-100.00")
    cash = spark.createDataFrame(
        [
            _paid(1, "1", "2024-10-11", "100.00"), bounced, bounced, _paid(3, "1", "2024-10-31", "100.00"),
            _paid(4, "2", "2024-10-02", "20.00"), _paid(5, "2", "2024-10-06", "30.00"),
            _paid(6, "3", "2024-10-02", "9.99"), _paid(7, "3", None, "0.01"),
        ],
        schemas.PAYMENTS,
    )
    # Invoice 1 takes 30 days and is late, invoice 2 takes 5, invoice 3 lacks a cent: (30 + 5) / 2 = 17.5.
    assert [tuple(r) for r in payments.collection_timing(invoices, cash).collect()] == [("PC_A", 3, 2, 1, 17.5)]


def test_rollforward_carries_balances_over_months_without_movement(spark):
    invoices = spark.createDataFrame([invoice_row("1", None, "PC_A", "100.00", "OPEN")] * 2, schemas.INVOICES)
    cash = spark.createDataFrame(
        [_paid(1, "1", "2024-12-05", "130.00"), _paid(2, "unknown", "2024-12-05", "1.00"), _paid(3, "1", None, "2.00")],
        schemas.PAYMENTS,
    )
    got = payments.receivables_rollforward(invoices, cash).orderBy("fiscal_year", "month_num").collect()
    assert [tuple(r)[2:] for r in got] == [
        ("P10/2024", 10, D("0.00"), D("100.00"), D("0.00"), D("100.00")),
        ("P12/2024", 12, D("100.00"), D("0.00"), D("130.00"), D("-30.00")),
    ]
    assert sorted(r.payment_id for r in payments.unapplied_payments(invoices, cash).collect()) == [2, 3]


def test_group_currency_rounds_each_line_half_to_even(spark):
    def line(number, amount, currency, day="2024-03-05", account="400000"):
        return journal_row(number, day, account, "CC", "PC", amount, "DR", currency=currency)

    journal = spark.createDataFrame(
        [line("1", "0.01", "USD"), line("2", "0.03", "USD"), line("3", "1.00", "INR"), line("4", "9.00", "EUR"),
         line("5", None, "EUR"), line("6", "7.00", None), line("7", "2.00", "INR", day=None, account=None)],
        schemas.JOURNAL,
    )
    month = dt.date(2024, 3, 1)
    rates = spark.createDataFrame([(2, "USD", month, D("0.5")), (1, "USD", month, D("80"))], schemas.FX_RATES)
    got = {r.period: tuple(r)[3:] for r in restate.group_currency_close(journal, rates, "INR").collect()}
    # 0.005 becomes 0.00 and 0.015 becomes 0.02.
    assert got == {
        "P03/2024": (D("1.02"), D("0.00"), D("1.02"), 100.0, 2),
        None: (D("0.00"), D("0.00"), D("2.00"), None, 0),
    }
    assert {r.doc_no for r in restate.unconverted_lines(journal, rates, "INR").collect()} == {"4", "6"}


def test_changes_fold_in_any_order_and_repeatedly(spark):
    journal = spark.createDataFrame(
        [journal_row(n, "2024-01-05", "400000", "CC", "PC", "1.00", "DR", line_text=f"line {n}") for n in "1223"],
        schemas.JOURNAL,
    )

    def change(number, op, doc_no, amount=None):
        image = [None] * len(schemas.CHANGE_IMAGE)
        image[schemas.CHANGE_IMAGE.index("amount_lc")] = amount and D(amount)
        return (number, op, dt.datetime(2024, 2, 1), doc_no, *image)

    log = [change(1, "U", "1", "5.00"), change(2, "D", "2"), change(3, "I", "9", "7.00"), change(4, "U", "1", "6.00")]
    feed = lambda rows: spark.createDataFrame(rows, schemas.JOURNAL_CHANGES)
    rows = lambda snapshot: sorted(map(str, snapshot.collect()))
    start = merge.uncompacted(journal)
    whole = merge.fold_changes(start, feed(log))
    in_parts = merge.fold_changes(merge.fold_changes(merge.fold_changes(start, feed(log[2:])), feed(log[:2])), feed(log[1:3]))
    assert rows(in_parts) == rows(whole)
    assert {(r.doc_no, r.amount_lc, r.line_text, r.last_change_seq, r.deleted) for r in whole.collect()} == {
        ("1", D("6.00"), "line 1", 4, False),
        ("2", None, "line 2", 2, True),
        ("3", D("1.00"), "line 3", None, False),
        ("9", D("7.00"), None, 3, False),
    }
