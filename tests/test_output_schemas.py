"""Every table-level job returns exactly its documented columns and types."""

from __future__ import annotations

import shutil

import pytest

from closebook.plans import jobs
from closebook.streaming import jobs as stream_jobs

TABLES = ["gl_postings", "ar_invoices", "gl_accounts", "gl_changes", "ar_status_updates", "ar_payments", "fx_rates"]

EXPECTED = {
    'cash_forecast': 'profit_centre string, fiscal_year int, period string, month_num int, open_amt decimal(28,2), expected_amt double',
    'late_expense_accrual': 'fiscal_year int, period string, month_num int, booked decimal(28,2), expected_total double, accrual double',
    'unusual_postings': 'doc_no string, post_date date, company_code string, gl_account string, amount_lc decimal(18,2), usual_max decimal(18,2)',
    'variance_drivers': 'fiscal_year int, period string, month_num int, position int, given_columns array<string>, gl_account string, cost_centre string, doc_type string, change decimal(28,2)',
    'invoice_status_path': 'invoice_no string, step int, status string, started_at timestamp_ntz, ended_at timestamp_ntz, days double, fell_back boolean',
    'payment_match_suggestions': 'payment_id bigint, given_invoice_no string, paid_amt decimal(18,2), suggested_invoice_no string, number_distance int',
    'account_code_repair': 'gl_account string, candidates array<string>, suggested_account string, ambiguous boolean',
    'journal_as_of': 'doc_no string, post_date date, entered_at timestamp_ntz, company_code string, gl_account string, cost_centre string, profit_centre string, amount_lc decimal(18,2), currency string, doc_type string, cleared string, line_text string, valid_from timestamp_ntz, valid_to timestamp_ntz',
    'possible_double_postings': 'doc_no string, post_date date, company_code string, gl_account string, cost_centre string, amount_lc decimal(18,2), match_count bigint, nearest_doc_no string',
    'cash_application_stream': 'invoice_no string, profit_centre string, invoice_amt decimal(18,2), status string, paid_total decimal(28,2), open_amt decimal(29,2), status_conflict boolean',
    'collection_timing': 'profit_centre string, invoice_count bigint, settled_count bigint, late_count bigint, avg_days_to_pay double',
    'group_currency_close': 'fiscal_year int, period string, month_num int, total_revenue decimal(28,2), total_expense decimal(28,2), net_profit decimal(28,2), margin_pct double, unconverted_lines bigint',
    'period_restatement': 'fiscal_year int, period string, month_num int, revenue_before decimal(28,2), revenue_after decimal(28,2), expense_before decimal(28,2), expense_after decimal(28,2), net_before decimal(28,2), net_after decimal(28,2), lines_in bigint, lines_out bigint, restated boolean',
    'receivables_rollforward': 'profit_centre string, fiscal_year int, period string, month_num int, opening decimal(28,2), invoiced decimal(28,2), collected decimal(28,2), closing decimal(28,2)',
    'journal_compaction': 'doc_no string, post_date date, entered_at timestamp_ntz, company_code string, gl_account string, cost_centre string, profit_centre string, amount_lc decimal(18,2), currency string, doc_type string, cleared string, line_text string, last_change_seq bigint, deleted boolean',
    'account_balance_chart_data': 'position int, gl_account string, gl_desc string, balance_m double, is_profit boolean, balance_label string',
    'account_classification': 'doc_no string, gl_account string, is_revenue int, is_expense int',
    'account_description_lookup': 'doc_no string, gl_account string, gl_desc string',
    'accounts_by_balance': 'position int, gl_account string, gl_desc string, balance decimal(28,2), posting_count bigint, avg_posting_amt double',
    'ageing_collection_chart_data': 'profit_centre string, current_m double, days_1_30_m double, days_31_60_m double, over_60_m double, collection_rate double, rate_label string, meets_target boolean',
    'ar_ageing_buckets': 'profit_centre string, current_amt decimal(28,2), days_1_30 decimal(28,2), days_31_60 decimal(28,2), over_60 decimal(28,2), invoice_count bigint',
    'close_reconciliation': 'check_name string, left_value decimal(38,2), right_value decimal(38,2), passed boolean',
    'collection_scorecard': 'profit_centre string, total_ar decimal(28,2), total_overdue decimal(28,2), avg_overdue_days double, collection_rate double',
    'collection_target_check': 'profit_centre string, collection_rate double, target_pct double, meets_target boolean',
    'cost_centre_expense_stream': 'cost_centre string, total_expense decimal(28,2), posting_count bigint, avg_expense double',
    'cost_centre_expense_trend': 'cost_centre string, fiscal_year int, period string, month_num int, expense decimal(28,2), prev_expense decimal(28,2), expense_variance decimal(29,2), variance_pct double',
    'cost_centre_expenses': 'cost_centre string, total_expense decimal(28,2), posting_count bigint, avg_expense double',
    'cost_centre_heatmap_data': 'cost_centre string, Jan double, Feb double, Mar double, Apr double, May double, Jun double, Jul double, Aug double, Sep double, Oct double, Nov double, Dec double',
    'cost_centre_month_expense': 'cost_centre string, Jan decimal(28,2), Feb decimal(28,2), Mar decimal(28,2), Apr decimal(28,2), May decimal(28,2), Jun decimal(28,2), Jul decimal(28,2), Aug decimal(28,2), Sep decimal(28,2), Oct decimal(28,2), Nov decimal(28,2), Dec decimal(28,2)',
    'current_collection_scorecard': 'profit_centre string, total_ar decimal(28,2), total_overdue decimal(28,2), avg_overdue_days double, collection_rate double',
    'days_sales_outstanding': 'profit_centre string, open_ar decimal(28,2), billed decimal(28,2), dso_days double',
    'doc_type_distribution': 'doc_type string, doc_desc string, doc_count bigint, total_amount decimal(28,2)',
    'doc_type_distribution_stream': 'doc_type string, doc_desc string, doc_count bigint, total_amount decimal(28,2)',
    'doc_type_labels': 'doc_type string, doc_desc string',
    'doc_type_share': 'doc_type string, doc_desc string, doc_count bigint, total_amount decimal(28,2), share_pct double',
    'enriched_invoices': 'invoice_no string, post_date date, due_date date, profit_centre string, invoice_amt decimal(18,2), paid_amt decimal(18,2), status string, overdue_days int',
    'enriched_journal': 'doc_no string, post_date date, period string, fiscal_year int, company_code string, gl_account string, gl_desc string, cost_centre string, profit_centre string, amount_lc decimal(18,2), currency string, doc_type string, cleared string, month string, month_num int, is_revenue int, is_expense int',
    'executive_kpis': 'total_revenue decimal(28,2), total_expense decimal(28,2), net_profit decimal(29,2), overdue_ar decimal(28,2), collection_rate double, top_cost_centre string, gl_postings bigint, ar_invoices bigint',
    'expense_postings': 'doc_no string, post_date date, entered_at timestamp_ntz, company_code string, gl_account string, cost_centre string, profit_centre string, amount_lc decimal(18,2), currency string, doc_type string, cleared string, line_text string',
    'export_data_products': 'product string, column_count int, row_count bigint',
    'incremental_pnl_refresh': 'fiscal_year int, period string, month_num int, total_revenue decimal(28,2), total_expense decimal(28,2), net_profit decimal(28,2), margin_pct double, prev_revenue decimal(28,2), mom_variance decimal(29,2), mom_pct double, rolling_3m_rev double',
    'invoice_duplicate_check': 'invoice_no string, copies bigint',
    'invoice_ingest': 'invoice_no string, post_date date, due_date date, profit_centre string, invoice_amt decimal(18,2), status string',
    'invoice_overdue_days': 'invoice_no string, due_date date, overdue_days int',
    'invoice_paid_amount': 'invoice_no string, status string, paid_amt decimal(18,2)',
    'invoice_quarantine': 'invoice_no string, post_date date, due_date date, profit_centre string, invoice_amt decimal(18,2), status string, reason string',
    'invoice_status_merge': 'invoice_no string, post_date date, due_date date, profit_centre string, invoice_amt decimal(18,2), status string',
    'invoice_status_stream': 'invoice_no string, post_date date, due_date date, profit_centre string, invoice_amt decimal(18,2), status string',
    'invoices_by_status': 'invoice_no string, post_date date, due_date date, profit_centre string, invoice_amt decimal(18,2), status string',
    'journal_calendar_labels': 'doc_no string, post_date date, period string, fiscal_year int, month string, month_num int',
    'journal_change_merge': 'doc_no string, post_date date, entered_at timestamp_ntz, company_code string, gl_account string, cost_centre string, profit_centre string, amount_lc decimal(18,2), currency string, doc_type string, cleared string, line_text string',
    'journal_change_stream': 'doc_no string, post_date date, entered_at timestamp_ntz, company_code string, gl_account string, cost_centre string, profit_centre string, amount_lc decimal(18,2), currency string, doc_type string, cleared string, line_text string',
    'journal_duplicate_check': 'doc_no string, copies bigint',
    'journal_ingest': 'doc_no string, post_date date, entered_at timestamp_ntz, company_code string, gl_account string, cost_centre string, profit_centre string, amount_lc decimal(18,2), currency string, doc_type string, cleared string, line_text string',
    'journal_quarantine': 'doc_no string, post_date date, entered_at timestamp_ntz, company_code string, gl_account string, cost_centre string, profit_centre string, amount_lc decimal(18,2), currency string, doc_type string, cleared string, line_text string, reason string',
    'journal_stream_ingest': 'doc_no string, post_date date, entered_at timestamp_ntz, company_code string, gl_account string, cost_centre string, profit_centre string, amount_lc decimal(18,2), currency string, doc_type string, cleared string, line_text string',
    'kpi_display_labels': 'total_revenue_label string, total_expense_label string, net_profit_label string, overdue_ar_label string, collection_rate_label string, top_cost_centre string, gl_postings_label string, ar_invoices_label string',
    'late_postings': 'doc_no string, post_date date, period string, entered_at timestamp_ntz, days_late int',
    'merged_trial_balance': 'gl_account string, gl_desc string, balance decimal(28,2), posting_count bigint, avg_posting_amt double',
    'mom_revenue_variance': 'fiscal_year int, period string, month_num int, total_revenue decimal(28,2), prev_revenue decimal(28,2), mom_variance decimal(29,2), mom_pct double',
    'monthly_pnl_chart_data': 'fiscal_year int, period string, month_num int, revenue_m double, expense_m double, net_profit_m double, margin_pct double, is_profit boolean',
    'open_item_ageing': 'profit_centre string, current_amt decimal(28,2), days_1_30 decimal(28,2), days_31_60 decimal(28,2), over_60 decimal(28,2), invoice_count bigint',
    'period_close_run': 'total_revenue decimal(28,2), total_expense decimal(28,2), net_profit decimal(29,2), overdue_ar decimal(28,2), collection_rate double, top_cost_centre string, gl_postings bigint, ar_invoices bigint',
    'period_margin': 'fiscal_year int, period string, month_num int, total_revenue decimal(28,2), net_profit decimal(28,2), margin_pct double',
    'period_pnl_stream': 'fiscal_year int, period string, month_num int, total_revenue decimal(28,2), total_expense decimal(28,2), net_profit decimal(28,2)',
    'pnl_by_period': 'fiscal_year int, period string, month_num int, total_revenue decimal(28,2), total_expense decimal(28,2), net_profit decimal(28,2)',
    'pnl_trend': 'fiscal_year int, period string, month_num int, total_revenue decimal(28,2), total_expense decimal(28,2), net_profit decimal(28,2), margin_pct double, prev_revenue decimal(28,2), mom_variance decimal(29,2), mom_pct double, rolling_3m_rev double',
    'pnl_trend_stream': 'fiscal_year int, period string, month_num int, total_revenue decimal(28,2), total_expense decimal(28,2), net_profit decimal(28,2), margin_pct double, prev_revenue decimal(28,2), mom_variance decimal(29,2), mom_pct double, rolling_3m_rev double',
    'previous_period_revenue': 'fiscal_year int, period string, month_num int, total_revenue decimal(28,2), prev_revenue decimal(28,2)',
    'profit_centre_chart_data': 'profit_centre string, revenue_m double, expense_m double, net_m double, is_profit boolean',
    'profit_centre_pnl': 'profit_centre string, revenue decimal(28,2), expense decimal(28,2), net decimal(28,2)',
    'report_csv_roundtrip': 'GL_ACCOUNT string, GL_DESC string, BALANCE decimal(28,2), POSTING_COUNT bigint, AVG_POSTING_AMT double',
    'report_row_order': 'report string, position int, row_key string',
    'revenue_postings': 'doc_no string, post_date date, entered_at timestamp_ntz, company_code string, gl_account string, cost_centre string, profit_centre string, amount_lc decimal(18,2), currency string, doc_type string, cleared string, line_text string',
    'revenue_trend_chart_data': 'fiscal_year int, period string, month_num int, revenue_m double, rolling_3m_rev_m double',
    'rolling_3m_revenue': 'fiscal_year int, period string, month_num int, total_revenue decimal(28,2), rolling_3m_rev double',
    'top_cost_centre': 'rank int, cost_centre string, total_expense decimal(28,2), posting_count bigint, avg_expense double',
    'trial_balance': 'gl_account string, gl_desc string, balance decimal(28,2), posting_count bigint, avg_posting_amt double',
    'unmapped_accounts': 'gl_account string, line_count bigint, balance decimal(28,2), abs_amount decimal(28,2)',
}


@pytest.fixture(scope="module")
def tables(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("schema-tables")
    for table in TABLES:
        shutil.copy(f"{data_root}/sf0.001/{table}.parquet", folder / f"{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_columns_and_types(spark, tables, name):
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    schema = job(spark, tables).schema
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields) == EXPECTED[name]
