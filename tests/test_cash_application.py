"""Open balances follow arriving payments, however they are split, repeated or replayed."""

# Every invoice and payment below is made up for the tests.

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from closebook.sources import schemas
from closebook.streaming import cash
from tests.conftest import invoice_row


def _payment(number, invoice_no, amount):
    return (number, invoice_no, dt.date(2024, 11, 1), None if amount is None else D(amount))


def test_balances_after_split_repeated_and_replayed_batches(spark, tmp_path):
    invoices = [
        invoice_row("settled", "2024-11-01", "PC_A", "100.00", "OPEN"),
        invoice_row("part", "2024-11-01", "PC_A", "100.00", "PAID"),
        invoice_row("bounced", "2024-11-01", "PC_B", "50.00", "OPEN"),
        invoice_row("no amount", "2024-11-01", "PC_B", None, "PAID"),
        invoice_row("no status", "2024-11-01", None, "10.00", None),
        invoice_row("nothing due", "2024-11-01", "PC_B", "0.00", "PAID"),
    ]
    folder = str(tmp_path / "cash")
    cash.create_balances(spark.createDataFrame(invoices + invoices[:1], schemas.INVOICES), folder)
    batches = [
        [_payment(1, "settled", "60.00"), _payment(1, "settled", "60.00"), _payment(2, "stray", "5.00")],
        [_payment(3, "settled", "40.00"), _payment(4, "part", "30.00"), _payment(5, "bounced", "50.00")],
        [_payment(1, "settled", "60.00"), _payment(6, "bounced", "-50.00"), _payment(7, "part", None),
         _payment(2, "stray", "5.00")],
        [],
    ]
    for number, batch in enumerate(batches):
        for _ in range(2):  # the second time is a replay
            cash.apply_payments(spark.createDataFrame(batch, schemas.PAYMENTS), number, folder)
    found = {r.invoice_no: (r.paid_total, r.open_amt, r.status_conflict) for r in cash.open_balances(spark, folder).collect()}
    assert found == {
        "settled": (D(100), D(0), True),
        "part": (D(30), D(70), True),
        "bounced": (D(0), D(50), False),
        "no amount": (D(0), None, None),
        "no status": (D(0), D(10), None),
        "nothing due": (D(0), D(0), False),
    }
    assert [(r.payment_id, r.paid_amt) for r in cash.unknown_payments(spark, folder).collect()] == [(2, D(5))]
