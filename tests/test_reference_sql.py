"""Every table-level job against its reference SQL, run by DuckDB over the same tables.

The tables are copied to a fresh folder first, so jobs that keep outputs and
stream checkpoints per input start clean.
"""

from __future__ import annotations

import inspect
import math
import shutil
from decimal import Decimal

import duckdb
import pytest

from closebook.operators import account_repair, charts, double_postings, enrich, filters, forecast, history, kpis, ledger, merge
from closebook.operators import ordering, payment_matching, payments, receivables, reconcile, restate, status_path, trend, unusual
from closebook.plans import close, jobs, refresh
from closebook.sources import ingest
from closebook.streaming import cash, late
from closebook.streaming import jobs as stream_jobs

TABLES = ["gl_postings", "ar_invoices", "gl_accounts", "gl_changes", "ar_status_updates", "ar_payments", "fx_rates"]
SQL_MODULES = [account_repair, charts, double_postings, enrich, filters, history, payment_matching, kpis, ledger, merge, ordering, payments, receivables, reconcile, restate, trend,
               forecast, status_path, unusual, close, jobs, refresh, ingest, late]

# Streaming jobs end equal to a batch report.
STREAM_SQL = {
    "journal_stream_ingest": ingest.JOURNAL_STREAM_INGEST_SQL,
    "period_pnl_stream": ledger.PNL_BY_PERIOD_SQL,
    "cost_centre_expense_stream": ledger.COST_CENTRE_EXPENSES_SQL,
    "doc_type_distribution_stream": ledger.DOC_TYPE_DISTRIBUTION_SQL,
    "late_postings": late.LATE_POSTINGS_SQL,
    "cash_application_stream": cash.CASH_APPLICATION_SQL,
    "journal_change_stream": merge.JOURNAL_CHANGE_MERGE_SQL,
    "invoice_status_stream": merge.INVOICE_STATUS_MERGE_SQL,
    "pnl_trend_stream": trend.PNL_TREND_SQL,
}
BATCH_SQL_ALIASES = {
    "period_close_run": kpis.EXECUTIVE_KPIS_SQL,
    "ar_ageing_buckets": receivables.AR_AGEING_BUCKETS_SQL,
    "cost_centre_month_expense": ledger.COST_CENTRE_MONTH_EXPENSE_SQL,
}


def _batch_cases():
    cases = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sql = BATCH_SQL_ALIASES.get(name)
        for module in SQL_MODULES:
            sql = sql or getattr(module, f"{name.upper()}_SQL", None)
        if sql:
            cases.append((name, fn, sql))
    return cases


CASES = _batch_cases() + [(name, getattr(stream_jobs, name), sql) for name, sql in STREAM_SQL.items()]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    return value


def _same(a, b):
    """Equal, but for the last digits of doubles, which depend on the order of adding."""
    return math.isclose(a, b, rel_tol=1e-11, abs_tol=2e-9) if isinstance(a, float) and isinstance(b, float) else a == b


def _sorted(rows):
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp(f"tables-{request.param}")
    for table in TABLES:
        shutil.copy(f"{data_root}/{request.param}/{table}.parquet", folder / f"{table}.parquet")
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return str(folder), con


def test_every_query_has_a_case():
    assert len(CASES) >= 58


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, tables, name, job, sql):
    folder, con = tables
    got = job(spark, folder).collect()
    expected = con.execute(sql).fetchall()
    got, expected = _sorted(got), _sorted(expected)
    assert len(got) == len(expected)
    assert [(a, b) for a, b in zip(got, expected) if not all(map(_same, a, b))] == []
