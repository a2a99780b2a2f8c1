"""Forecasts, unusual lines, change drivers, status paths and drift on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closebook.operators import drift, drivers, forecast, status_path, unusual
from closebook.sources import schemas
from tests.conftest import invoice_row, journal_row

PAYMENTS = "payment_id long, invoice_no string, paid_on date, paid_amt decimal(18,2)"


def test_cash_forecast_follows_the_hand_worked_curve(spark):
    invoices = [
        invoice_row("paid after 10 days", None, "PC_A", 5, "PAID"),
        invoice_row("paid after 50 days", None, "PC_A", 5, "PAID"),
        invoice_row("30 days old", None, "PC_B", 100, "OPEN", post_date="2024-12-01"),
        invoice_row("91 days old", None, "PC_B", 10, "OPEN"),
        invoice_row("later", None, "PC_C", 10, "OPEN", post_date="2025-01-01"),
        invoice_row("credit note", None, "PC_C", -10, "OPEN"),
    ]
    payments = [
        (1, "paid after 10 days", dt.date(2024, 10, 11), Decimal(5)),
        (2, "paid after 50 days", dt.date(2024, 11, 20), Decimal(5)),
        (3, "30 days old", dt.date(2024, 12, 5), Decimal(40)),
        (4, "30 days old", dt.date(2025, 1, 5), Decimal(60)),
    ]
    found = forecast.cash_forecast(
        spark.createDataFrame(invoices * 2, schemas.INVOICES), spark.createDataFrame(payments * 2, PAYMENTS), dt.date(2024, 12, 31)
    )
    # Unpaid after 10 days: 3/4. After 50 days: 3/4 * 1/2. So half of what is 30 days old is paid in January.
    assert sorted((r.profit_centre, r.period, r.open_amt, round(r.expected_amt, 9)) for r in found.collect()) == [
        ("PC_B", "P01/2025", 70, 30.0), ("PC_B", "P02/2025", 70, 0.0), ("PC_B", "P03/2025", 70, 0.0)
    ]


def test_late_expense_grows_as_older_months_did(spark):
    posted = [("01", "01", 100), ("01", "02", -50), ("01", "03", 30), ("02", "02", 200), ("02", "03", 40), ("03", "03", 60), ("03", "04", 999)]
    rows = [
        journal_row(str(i), f"2024-{month}-05", "500000", "CC", "PC", amount, "SA", entered_at=dt.datetime(2024, int(entered), 9))
        for i, (month, entered, amount) in enumerate(posted)
    ]
    rows += [journal_row("r", "2024-03-05", "400000", "CC", "PC", 7, "SA"), journal_row("n", "2024-03-05", "500000", "CC", "PC", None, "SA")]
    found = forecast.late_expense_accrual(spark.createDataFrame(rows, schemas.JOURNAL), dt.date(2024, 3, 31)).collect()
    assert {r.month_num: (r.booked, round(r.expected_total, 9), round(r.accrual, 9)) for r in found} == {
        1: (180, 180.0, 0.0), 2: (240, 288.0, 48.0), 3: (60, 93.6, 33.6)
    }


def test_usual_limit_keeps_its_error_bound_in_a_large_account(spark):
    lines = spark.range(60_000, numPartitions=16).select(
        F.col("id").cast("string").alias("doc_no"), F.lit(None).cast("date").alias("post_date"), F.lit("1000").alias("company_code"),
        F.lit(None).cast("string").alias("gl_account"), (F.pmod(F.col("id") * 7919, 60_000) - 60_000).cast("decimal(18,2)").alias("amount_lc"),
    )
    limit = unusual.usual_limits(lines.union(lines)).collect()[0].usual_max
    assert 0.989 * 60_000 <= limit <= 0.991 * 60_000
    assert unusual.unusual_postings(lines.union(lines), factor=1).count() == 60_000 - limit


def test_accounts_with_few_lines_have_no_unusual_ones(spark):
    rows = [journal_row(str(i), None, "500000", "CC", "PC", 10**i, "SA") for i in range(9)]
    assert unusual.unusual_postings(spark.createDataFrame(rows, schemas.JOURNAL)).count() == 0


def _explained(lines, month, before, limit_percent):
    """Parts by repeated search over all lines."""
    def change(part):
        return sum(line[4] if line[0] == month else -line[4] for line in part)

    lines = [line for line in lines if line[0] in (month, before)]
    cells = {line[1:4] for line in lines}
    limit = limit_percent * sum(abs(change([x for x in lines if x[1:4] == cell])) for cell in cells) / 100
    found = []
    for width in (3, 2, 1):
        while True:
            parts = {(given, tuple(line[1 + i] for i in given)) for line in lines for given in itertools.combinations(range(3), width)}
            sized = [(abs(c), c, p) for p in parts for c in [change([x for x in lines if tuple(x[1 + i] for i in p[0]) == p[1]])]]
            best = max(sized, key=lambda s: s[0], default=(0,))
            if best[0] <= limit:
                break
            given, values = best[2]
            found.append((given, values, best[1]))
            lines = [x for x in lines if tuple(x[1 + i] for i in given) != values]
    return [*found, ((), (), change(lines))]


def test_drivers_equal_a_search_over_all_lines(spark):
    source = random.Random(5)
    codes = ["400000", "500000", "500001", None], ["CC_A", "CC_B", None], ["SA", "KR"]
    lines = [(source.choice([1, 2, 4]), *(source.choice(c) for c in codes), source.randrange(-10**9, 10**9)) for _ in range(150)]
    journal = spark.createDataFrame(
        [journal_row(str(i), f"2024-{m:02}-03", a, c, "PC", amount, t) for i, (m, a, c, t, amount) in enumerate(lines)]
        + [journal_row("no date", None, "500000", "CC_A", "PC", 5, "SA"), journal_row("no amount", "2024-04-01", None, None, "PC", None, "SA")],
        schemas.JOURNAL,
    )
    for limit_percent in (2, 12):
        rows = drivers.variance_drivers(journal, limit_percent).orderBy("month_num", "position").collect()
        found = {m: [r for r in rows if r.month_num == m] for m in (1, 2, 4)}
        assert not found[1]
        for month, before in ((2, 1), (4, 2)):
            expected = _explained(lines, month, before, limit_percent)
            assert [(tuple(r.given_columns), r.change) for r in found[month]] == [
                (tuple(drivers.CODES[i] for i in given), change) for given, _, change in expected
            ]
            assert [tuple(r[c] for c in r.given_columns) for r in found[month]] == [values for _, values, _ in expected]
    assert drivers.variance_drivers(journal.limit(0)).count() == 0


def test_status_path(spark):
    invoices = [invoice_row(n, None, "PC", 1, s, post_date=d) for n, s, d in [
        ("a", "OPEN", "2024-01-10"), ("b", None, "2024-01-10"), ("c", "OPEN", "2024-02-01")]]
    updates = [
        (1, "a", "PAID", dt.datetime(2024, 1, 2)), (2, "a", "PAID", dt.datetime(2024, 1, 12)), (4, "a", None, dt.datetime(2024, 1, 15, 12)),
        (3, "a", "OPEN", dt.datetime(2024, 1, 15, 12)), (5, "b", "PAID", dt.datetime(2024, 2, 1)), (6, "x", "PAID", dt.datetime(2024, 1, 15)),
    ]
    found = status_path.invoice_status_path(
        spark.createDataFrame(invoices * 2, schemas.INVOICES), spark.createDataFrame(updates * 2, "update_id long, invoice_no string, status string, changed_at timestamp_ntz"),
        dt.date(2024, 1, 31),
    )
    assert sorted((r.invoice_no, r.step, r.status, r.days, r.fell_back) for r in found.collect()) == [
        ("a", 1, "PAID", 5.5, False), ("a", 2, None, 16.5, True), ("b", 1, None, 22.0, False)
    ]


@pytest.fixture(scope="module")
def copies(spark):
    lines = [journal_row(str(i), "2024-01-01", "500000", None, "CC", i, "SA") for i in range(300)]
    other = [line for line in lines if line[0] != "7"]
    other[20] = (*other[20][:5], "CC", None, *other[20][7:])  # the same values, one column to the left
    other.append(journal_row("new", "2024-01-01", None, None, None, None, None))
    random.Random(2).shuffle(other)
    return spark.createDataFrame(lines, schemas.JOURNAL), spark.createDataFrame(other, schemas.JOURNAL), other


def test_drift_finds_every_difference_from_either_side(copies):
    source, replica, _ = copies
    def found(a, b):
        return {(r.doc_no, r.drift, *r.differing_columns) for r in drift.replica_drift(a, b, levels=(8, 64)).collect()}
    changed = ("21", "changed", "cost_centre", "profit_centre")
    assert found(source, replica) == {("7", "missing"), changed, ("new", "extra")}
    assert found(replica, source) == {("7", "extra"), changed, ("new", "missing")}
    assert found(source, source.orderBy(F.desc("doc_no"))) == set()


def test_drift_moves_only_parts_that_differ(copies):
    source, replica, _ = copies
    assert 1 <= drift.differing_parts(source, replica, 1 << 12).count() <= 3
