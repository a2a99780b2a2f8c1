"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from closebook.session import RECOMMENDED_CONF
from closebook.sources import schemas


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("closebook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


def journal_row(doc_no, post_date, account, cost_centre, profit_centre, amount, doc_type, **extra):
    """A journal line with the defaults of the hand-worked fixture."""
    post = dt.date.fromisoformat(post_date) if post_date else None
    entered = extra.get("entered_at", dt.datetime.combine(post, dt.time()) if post else dt.datetime(2024, 1, 1))
    return (
        doc_no,
        post,
        entered,
        extra.get("company_code", "1000"),
        account,
        cost_centre,
        profit_centre,
        None if amount is None else Decimal(str(amount)),
        extra.get("currency", "INR"),
        doc_type,
        extra.get("cleared", "Y"),
        extra.get("line_text"),
    )


def invoice_row(invoice_no, due_date, profit_centre, amount, status, post_date="2024-10-01"):
    return (
        invoice_no,
        dt.date.fromisoformat(post_date),
        dt.date.fromisoformat(due_date) if due_date else None,
        profit_centre,
        None if amount is None else Decimal(str(amount)),
        status,
    )


@pytest.fixture(scope="session")
def edge_journal(spark):
    """Made-up journal lines for the tests: April has no postings; a leap day; an expense reversal; an unknown type."""
    rows = [
        journal_row("1", "2024-01-05", "400000", "CC_SALES", "PC_INDIA", "1001.00", "DR"),
        journal_row("2", "2024-01-31", "500000", "CC_OPS", "PC_INDIA", "-400.00", "KR"),
        journal_row("3", "2024-02-29", "600000", "CC_HR", "PC_USA", "-300.00", "SA"),
        journal_row("4", "2024-03-10", "400100", "CC_SALES", "PC_USA", "800.00", "DR"),
        journal_row("5", "2024-03-15", "500000", "CC_OPS", "PC_USA", "-799.00", "KR"),
        journal_row("6", "2024-05-02", "400000", "CC_SALES", "PC_INDIA", "500.00", "DR"),
        journal_row("7", "2024-05-20", "500000", "CC_OPS", "PC_INDIA", "100.00", "ZZ"),
    ]
    return spark.createDataFrame(rows, schemas.JOURNAL)


@pytest.fixture(scope="session")
def edge_invoices(spark):
    """Made-up invoices for the tests, around the 0/1/30/31/60/61-day bucket edges at 2024-12-31."""
    rows = [
        invoice_row("1", "2025-01-15", "PC_INDIA", "100.00", "OPEN"),
        invoice_row("2", "2024-12-31", "PC_INDIA", "200.00", "OVERDUE"),
        invoice_row("3", "2024-12-30", "PC_INDIA", "300.00", "PAID"),
        invoice_row("4", "2024-12-01", "PC_INDIA", "400.00", "OPEN"),
        invoice_row("5", "2024-11-30", "PC_USA", "500.00", "OVERDUE"),
        invoice_row("6", "2024-11-01", "PC_USA", "600.00", "OPEN"),
        invoice_row("7", "2024-10-31", "PC_USA", "700.00", "OVERDUE"),
        invoice_row("8", "2024-12-30", "PC_USA", "200.00", "OPEN"),
    ]
    return spark.createDataFrame(rows, schemas.INVOICES)


@pytest.fixture(scope="session")
def edge_accounts(spark):
    # A made-up chart of accounts for the tests.
    rows = [
        ("400000", "Revenue – Product Sales"),
        ("400100", "Revenue – Service"),
        ("500000", "Cost of Goods Sold"),
        ("600000", "Salaries & Wages"),
    ]
    return spark.createDataFrame(rows, schemas.ACCOUNTS)
