"""Table-level jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs by name (``<tables_dir>/<table>.parquet``),
binds the close parameters (as-of date 2024-12-31, revenue prefix '4', ageing
edges 30/60, collection target 80) and returns the result DataFrame. Jobs that
write tables keep them under the shared folder named by
``spark.checkpoint.dir``, in a folder fixed per job and input, so a rerun
replaces its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import (
    account_repair,
    charts,
    double_postings,
    drivers,
    enrich,
    filters,
    forecast,
    history,
    kpis,
    ledger,
    merge,
    ordering,
    payment_matching,
    payments,
    receivables,
    reconcile,
    restate,
    status_path,
    trend,
    unusual,
)
from closebook.plans import close, refresh
from closebook.session import job_dir
from closebook.sources import export, ingest, readers
from closebook.streaming.tables import compact_journal

AS_OF = dt.date(2024, 12, 31)
GROUP_CURRENCY = "INR"


def _path(tables_dir: str, table: str) -> str:
    return readers.table_path(tables_dir, table)


def _journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_journal(spark, _path(tables_dir, "gl_postings"))


def _invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_invoices(spark, _path(tables_dir, "ar_invoices"))


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_accounts(spark, _path(tables_dir, "gl_accounts"))


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_journal_changes(spark, _path(tables_dir, "gl_changes"))


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_status_updates(spark, _path(tables_dir, "ar_status_updates"))


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_payments(spark, _path(tables_dir, "ar_payments"))


# Enrichment and selections


def journal_calendar_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.with_calendar(_journal(spark, tables_dir)).select(
        "doc_no", "post_date", "period", "fiscal_year", "month", "month_num"
    )


def account_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.classify_accounts(_journal(spark, tables_dir)).select(
        "doc_no", "gl_account", "is_revenue", "is_expense"
    )


def invoice_overdue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.with_overdue_days(_invoices(spark, tables_dir), AS_OF).select(
        "invoice_no", "due_date", "overdue_days"
    )


def invoice_paid_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.with_paid_amount(_invoices(spark, tables_dir)).select("invoice_no", "status", "paid_amt")


def revenue_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.revenue_postings(_journal(spark, tables_dir))


def expense_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.expense_postings(_journal(spark, tables_dir))


def invoices_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.invoices_by_status(_invoices(spark, tables_dir), "OVERDUE")


def enriched_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_journal(_journal(spark, tables_dir), _accounts(spark, tables_dir))


def enriched_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_invoices(_invoices(spark, tables_dir), AS_OF)


def account_description_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    described = enrich.with_account_description(_journal(spark, tables_dir), _accounts(spark, tables_dir))
    return described.select("doc_no", "gl_account", "gl_desc")


# Ledger reports


def pnl_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.pnl_by_period(_journal(spark, tables_dir))


def trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.trial_balance(_journal(spark, tables_dir), _accounts(spark, tables_dir))


def cost_centre_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.cost_centre_expenses(_journal(spark, tables_dir))


def profit_centre_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.profit_centre_pnl(_journal(spark, tables_dir))


def doc_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.doc_type_distribution(_journal(spark, tables_dir))


def doc_type_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.doc_type_labels(_journal(spark, tables_dir))


def doc_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.doc_type_share(_journal(spark, tables_dir))


def cost_centre_month_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.expense_matrix(_journal(spark, tables_dir))


def top_cost_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.top_cost_centre(_journal(spark, tables_dir), n=1)


def journal_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.journal_duplicates(_journal(spark, tables_dir))


def unmapped_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.unmapped_accounts(_journal(spark, tables_dir), _accounts(spark, tables_dir))


def invoice_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.invoice_duplicates(_invoices(spark, tables_dir))


def accounts_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.accounts_by_balance(_journal(spark, tables_dir), _accounts(spark, tables_dir))


# Period trend


def pnl_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.pnl_trend(_journal(spark, tables_dir))


def previous_period_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.previous_period_revenue(_journal(spark, tables_dir))


def mom_revenue_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.mom_revenue_variance(_journal(spark, tables_dir))


def rolling_3m_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.rolling_revenue(_journal(spark, tables_dir), periods=3)


def period_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.period_margin(_journal(spark, tables_dir))


# Receivables


def ar_ageing_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.ar_ageing(_invoices(spark, tables_dir), AS_OF)


def open_item_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.open_item_ageing(_invoices(spark, tables_dir), AS_OF)


def collection_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.collection_scorecard(_invoices(spark, tables_dir), AS_OF)


def collection_target_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.collection_target_check(_invoices(spark, tables_dir), AS_OF, target=80.0)


def days_sales_outstanding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.days_sales_outstanding(_invoices(spark, tables_dir), AS_OF, window_days=90)


def cost_centre_expense_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.cost_centre_expense_trend(_journal(spark, tables_dir))


# KPIs, charts, order and reconciliation


def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.executive_kpis(_journal(spark, tables_dir), _invoices(spark, tables_dir))


def kpi_display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_display_labels(executive_kpis(spark, tables_dir))


def monthly_pnl_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.monthly_pnl_chart_data(_journal(spark, tables_dir))


def account_balance_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.account_balance_chart_data(_journal(spark, tables_dir), _accounts(spark, tables_dir))


def cost_centre_heatmap_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.cost_centre_heatmap_data(_journal(spark, tables_dir))


def profit_centre_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.profit_centre_chart_data(_journal(spark, tables_dir))


def ageing_collection_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.ageing_collection_chart_data(_invoices(spark, tables_dir), AS_OF, target=80.0)


def revenue_trend_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.revenue_trend_chart_data(_journal(spark, tables_dir))


def report_row_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.report_row_order(_journal(spark, tables_dir), _invoices(spark, tables_dir), AS_OF)


def close_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.close_reconciliation(_journal(spark, tables_dir), _invoices(spark, tables_dir), AS_OF)


# Jobs that write tables


def journal_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "journal_ingest", tables_dir)
    return ingest.ingest_journal(spark, _path(tables_dir, "gl_postings"), f"{out}/journal", f"{out}/quarantine")


def journal_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "journal_quarantine", tables_dir)
    ingest.journal_quarantine(_journal(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def invoice_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "invoice_ingest", tables_dir)
    return ingest.ingest_invoices(spark, _path(tables_dir, "ar_invoices"), f"{out}/invoices", f"{out}/quarantine")


def invoice_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "invoice_quarantine", tables_dir)
    ingest.invoice_quarantine(_invoices(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def export_data_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "data_products", tables_dir)
    return close.export_data_products(
        spark, _journal(spark, tables_dir), _invoices(spark, tables_dir), _accounts(spark, tables_dir), out, AS_OF
    )


def period_close_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "period_close", tables_dir)
    return close.period_close_run(
        spark,
        _path(tables_dir, "gl_postings"),
        _path(tables_dir, "ar_invoices"),
        _path(tables_dir, "gl_accounts"),
        out,
        AS_OF,
    )


def report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "report_csv_roundtrip", tables_dir)
    report = ledger.trial_balance(_journal(spark, tables_dir), _accounts(spark, tables_dir))
    export.export_csv(report, f"{out}/trial_balance", single_file=True)
    return export.read_csv_export(spark, f"{out}/trial_balance", report.schema)


def _current_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.apply_journal_changes(_journal(spark, tables_dir), _changes(spark, tables_dir))


def _current_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.apply_status_updates(_invoices(spark, tables_dir), _updates(spark, tables_dir))


def _journal_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored journal snapshot, brought up to date; journal files that changed start a new one."""
    file = F.col("_metadata")
    files = spark.read.parquet(_path(tables_dir, "gl_postings")).select(
        F.xxhash64(file["file_path"], file["file_size"], file["file_modification_time"]).alias("file")
    )
    version = files.distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    out = job_dir(spark, "journal_snapshot", tables_dir, str(version))
    return compact_journal(_journal(spark, tables_dir), _changes(spark, tables_dir), out)


def journal_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current journal, read from the snapshot that ``journal_compaction`` keeps too."""
    return _journal_snapshot(spark, tables_dir).where("not deleted").select(*merge.JOURNAL_COLUMNS)


def invoice_status_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "invoice_status_merge", tables_dir)
    _current_invoices(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/invoices")
    return readers.read_invoices(spark, f"{out}/invoices")


def merged_trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.trial_balance(_current_journal(spark, tables_dir), _accounts(spark, tables_dir))


def current_collection_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.collection_scorecard(_current_invoices(spark, tables_dir), AS_OF)


def incremental_pnl_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "incremental_pnl_refresh", tables_dir)
    return refresh.refresh_pnl_product(
        spark,
        _journal(spark, tables_dir),
        _changes(spark, tables_dir),
        f"{out}/journal",
        f"{out}/pnl_product",
    )


def journal_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The journal with its whole change log folded in; a later run folds in newer changes only."""
    return _journal_snapshot(spark, tables_dir)


def period_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restate.period_restatement(_journal(spark, tables_dir), _changes(spark, tables_dir))


def group_currency_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly P&L in the group currency; the lines without a rate are written beside it."""
    rates = readers.read_fx_rates(spark, _path(tables_dir, "fx_rates"))
    journal = _journal(spark, tables_dir)
    out = job_dir(spark, "group_currency_close", tables_dir)
    restate.unconverted_lines(journal, rates, GROUP_CURRENCY).write.mode("overwrite").parquet(f"{out}/unconverted")
    return restate.group_currency_close(journal, rates, GROUP_CURRENCY)


def collection_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.collection_timing(_invoices(spark, tables_dir), _payments(spark, tables_dir))


def receivables_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly receivables roll-forward; the payments that fit no invoice are written beside it."""
    invoices, cash = _invoices(spark, tables_dir), _payments(spark, tables_dir)
    out = job_dir(spark, "receivables_rollforward", tables_dir)
    payments.unapplied_payments(invoices, cash).write.mode("overwrite").parquet(f"{out}/unapplied")
    return payments.receivables_rollforward(invoices, cash)


def payment_match_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_matching.payment_match_suggestions(_invoices(spark, tables_dir), _payments(spark, tables_dir))


def account_code_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stray account codes with the account each was meant to be; the corrected journal is written beside it."""
    journal = _journal(spark, tables_dir)
    repairs = account_repair.account_code_repair(journal, _accounts(spark, tables_dir)).checkpoint()
    out = job_dir(spark, "account_code_repair", tables_dir)
    account_repair.corrected_journal(journal, repairs).write.mode("overwrite").parquet(f"{out}/journal")
    return repairs


def journal_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every journal line, written as a table that ``history.journal_at`` reads any moment from."""
    out = f"{job_dir(spark, 'journal_as_of', tables_dir)}/versions"
    history.journal_versions(_journal(spark, tables_dir), _changes(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def possible_double_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double_postings.possible_double_postings(_journal(spark, tables_dir), max_days=3)


def cash_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.cash_forecast(_invoices(spark, tables_dir), _payments(spark, tables_dir), AS_OF, months=3)


def late_expense_accrual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.late_expense_accrual(_journal(spark, tables_dir), AS_OF)


def unusual_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual.unusual_postings(_journal(spark, tables_dir), factor=3)


def variance_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.variance_drivers(_journal(spark, tables_dir), limit_percent=2)


def invoice_status_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_path.invoice_status_path(_invoices(spark, tables_dir), _updates(spark, tables_dir), AS_OF)


def sql_billed_vs_booked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue booked in the ledger against amounts invoiced, asked in SQL over both facts."""
    readers.register_facts(enriched_journal(spark, tables_dir), enriched_invoices(spark, tables_dir))
    return spark.sql(BILLED_VS_BOOKED_SQL)


# Revenue lines and invoices per month and profit centre, side by side.
BILLED_VS_BOOKED_SQL = """
WITH moves AS (
  SELECT post_date, profit_centre, amount_lc AS booked, NULL AS billed FROM gl_fact WHERE is_revenue = 1
  UNION ALL
  SELECT post_date, profit_centre, NULL, invoice_amt FROM ar_fact),
months AS (
  SELECT year(post_date) AS fiscal_year, month(post_date) AS month_num, profit_centre,
         CAST(coalesce(sum(booked), 0) AS decimal(28,2)) AS booked,
         CAST(coalesce(sum(billed), 0) AS decimal(28,2)) AS billed
  FROM moves GROUP BY 1, 2, 3)
SELECT fiscal_year, concat('P', lpad(CAST(month_num AS string), 2, '0'), '/', CAST(fiscal_year AS string)) AS period,
       month_num, profit_centre, booked, billed, CAST(booked - billed AS decimal(29,2)) AS difference
FROM months
"""

# Reference SQL (DuckDB) for the CSV round trip: the trial balance under upper-case names.
REPORT_CSV_ROUNDTRIP_SQL = f"""
SELECT gl_account AS GL_ACCOUNT, gl_desc AS GL_DESC, balance AS BALANCE,
       posting_count AS POSTING_COUNT, avg_posting_amt AS AVG_POSTING_AMT
FROM ({ledger.TRIAL_BALANCE_SQL})
"""
