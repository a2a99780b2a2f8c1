"""Payment matches, account repair, journal history and double postings on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from closebook.operators import account_repair, double_postings, history, merge, payment_matching
from closebook.sources import schemas
from tests.conftest import invoice_row, journal_row


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_payments_are_matched_one_to_one(spark):
    source = random.Random(8)
    # Made-up numbers over two digits and few amounts, so that many pairs compete.
    numbers = ["".join(p) for p in itertools.product("12", repeat=5)]
    invoices = [(n, source.choice([10, 20, 0, -5])) for n in numbers[:20]]
    paid = [(i, source.choice(numbers[20:]) + "9", source.choice([10, 20, 0, -5, None])) for i in range(15)]
    expected, free = {}, set(range(15))
    pairs = sorted((edits(given, n), i, n) for i, given, amount in paid for n, open_amt in invoices if amount and amount == open_amt)
    for distance, i, number in pairs:
        if i in free and number not in {n for n, _ in expected.values()}:
            expected[i] = number, distance
            free.discard(i)
    rows = [(i, given, dt.date(2024, 5, 1), None if a is None else Decimal(a)) for i, given, a in paid]
    found = payment_matching.payment_match_suggestions(
        spark.createDataFrame([invoice_row(n, None, "PC", a, "OPEN") for n, a in invoices] * 2, schemas.INVOICES),
        spark.createDataFrame([(i, n, d, a) for i, n, d, a in rows] * 2, "payment_id long, invoice_no string, paid_on date, paid_amt decimal(18,2)"),
    ).collect()
    assert {r.payment_id: (r.suggested_invoice_no, r.number_distance) for r in found} == {i: expected.get(i, (None, None)) for i in range(15)}
    assert len(found) == 15 and len(expected) > 5


def test_partly_paid_invoice_matches_its_rest(spark):
    payments = [(1, "INV-1", None, Decimal(30)), (2, "INV-l", None, Decimal(70)), (3, "INV-1l", None, Decimal(100))]
    found = payment_matching.payment_match_suggestions(
        spark.createDataFrame([invoice_row("INV-1", None, "PC", 100, "OPEN")], schemas.INVOICES),
        spark.createDataFrame(payments, "payment_id long, invoice_no string, paid_on date, paid_amt decimal(18,2)"),
    )
    assert {(r.payment_id, r.suggested_invoice_no) for r in found.collect()} == {(2, "INV-1"), (3, None)}


def test_stray_accounts(spark):
    chart = ["401000", "401001", "500000", "", "7"]
    strays = {
        "4O1000": ["401000"], "40100": ["401000", "401001"], "401000 ": ["401000"], "0500000": ["500000"], "410000": [],
        "401002": ["401000", "401001"], "8": ["", "7"], "50000O0": ["500000"], "60000O": [],
    }
    journal = spark.createDataFrame(
        [journal_row(str(i), "2024-01-01", account, "CC", "PC", 1, "SA") for i, account in enumerate([*strays, *chart, None, "4O1000"])],
        schemas.JOURNAL,
    )
    repairs = account_repair.account_code_repair(journal, spark.createDataFrame([(c, c) for c in chart], schemas.ACCOUNTS))
    found = {r.gl_account: r for r in repairs.collect()}
    assert {code: r.candidates for code, r in found.items()} == strays
    assert {code for code, r in found.items() if r.ambiguous} == {"40100", "401002", "8"}
    corrected = account_repair.corrected_journal(journal, repairs)
    assert corrected.columns == journal.columns
    accounts = {r.doc_no: r.gl_account for r in corrected.collect()}
    assert len(accounts) == journal.count()
    assert [accounts[n] for n in ("0", "1", "4", "14", "15")] == ["401000", "40100", "410000", None, "401000"]


def moment(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def change(seq, day, doc, op, amount=None):
    return (seq, op, moment(day), doc, None, moment(day), "1000", "400000", None, None, amount and Decimal(amount), "INR", "SA", "N")


def test_journal_history(spark):
    journal = spark.createDataFrame([
        journal_row("a", "2024-01-02", "400000", "CC", "PC", 1, "SA", line_text="kept"),
        journal_row("a", "2024-01-02", "400000", "CC", "PC", 1, "SA", line_text="kept"),
        journal_row("b", "2024-01-05", "400000", "CC", "PC", 2, "SA"),
        journal_row("c", "2024-01-01", "400000", "CC", "PC", 3, "SA"),
    ], schemas.JOURNAL)
    records = [
        change(5, 6, "a", "U", 10), change(5, 6, "a", "U", 10), change(3, 8, "a", "U", 99),  # an older change that comes late
        change(8, 9, "a", "D"), change(9, 12, "a", "I", 11),
        change(1, 4, "b", "U", 20),  # before the line was entered
        change(6, 3, "c", "U", 31), change(7, 3, "c", "U", 32),  # both at the same moment
        change(4, 7, "d", "D"),
    ]
    changes = spark.createDataFrame(records, schemas.JOURNAL_CHANGES)
    versions = history.journal_versions(journal, changes).checkpoint()
    found = {(r.doc_no, r.valid_from.day, r.valid_to and r.valid_to.day, int(r.amount_lc), r.line_text) for r in versions.collect()}
    assert found == {
        ("a", 2, 6, 1, "kept"), ("a", 6, 9, 10, "kept"), ("a", 12, None, 11, "kept"),
        ("b", 4, None, 20, None), ("c", 1, 3, 3, None), ("c", 3, None, 32, None),
    }
    standing = {day: {(r.doc_no, int(r.amount_lc)) for r in history.journal_at(versions, moment(day)).collect()} for day in (1, 3, 9, 28)}
    assert standing[1] == {("c", 3)} and standing[3] == {("a", 1), ("c", 32)} and standing[9] == {("b", 20), ("c", 32)}
    latest = merge.apply_journal_changes(journal, changes)
    assert sorted(history.journal_at(versions, moment(28)).collect()) == sorted(latest.collect())


def test_double_postings(spark):
    def line(doc, date, amount=5, account="500000", centre="CC"):
        return journal_row(doc, date, account, centre, "PC", amount, "SA")

    journal = spark.createDataFrame([
        line("1", "2024-02-28"), line("3", "2024-03-01"), line("5", "2024-03-03"), line("5", "2024-03-03"),  # 2 and 4 days apart
        line("6", "2024-06-01", 7), line("7", "2024-06-01", 7), line("8", "2024-06-01", 7), line("9", "2024-06-04", 7),
        line("10", "2023-12-31", 9, None, None), line("11", "2024-01-03", 9, None, None), line("12", "2024-01-07", 9, None, None),
        line("13", "2024-06-01", 0), line("14", "2024-06-01", 0), line("15", None), line("16", None),
        line("17", "2024-08-01", 4), line("18", "2024-08-01", -4), line("19", "2024-08-01", 4, "500000 "),
        line("20", "2024-09-01", 3), line("21", "2024-09-03", 3), line("22", "2024-09-05", 3),
    ], schemas.JOURNAL)
    found = {r.doc_no: (r.match_count, r.nearest_doc_no) for r in double_postings.possible_double_postings(journal).collect()}
    assert found == {
        "1": (1, "3"), "3": (2, "1"), "5": (1, "3"),
        "6": (3, "7"), "7": (3, "6"), "8": (3, "6"), "9": (3, "6"),
        "10": (1, "11"), "11": (1, "10"),
        "20": (1, "21"), "21": (2, "20"), "22": (1, "21"),
    }
