"""The shared ledger summary stays as small as the reports it serves, from one scan of the journal."""

from __future__ import annotations

from closebook.operators import ledger
from closebook.operators.summary import ledger_summary
from closebook.sources import readers


def _rows(report):
    return sorted(map(str, report.collect()))


def test_summary_is_as_small_as_its_reports(spark, data_root):
    journal = readers.read_journal(spark, f"{data_root}/sf0.01/gl_postings.parquet")
    summary = ledger_summary(journal)
    reports = [
        ledger.period_measures_of, ledger.account_balances_of, ledger.cost_centre_expenses_of,
        ledger.profit_centre_pnl_of, ledger.doc_type_distribution_of,
    ]
    sizes = [report(summary).count() for report in reports]
    # At most three rows (revenue, expense, unknown account) per report row.
    assert summary.count() <= 3 * sum(sizes)
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_reports_from_the_summary_equal_reports_over_lines(edge_journal):
    summary = ledger_summary(edge_journal, ("period", "account", "cost_centre", "profit_centre", "doc_type", "cost_centre_month"))
    for of_summary, of_lines in [
        (ledger.period_measures_of, ledger.period_measures),
        (ledger.account_balances_of, ledger.account_balances),
        (ledger.cost_centre_expenses_of, ledger.cost_centre_expenses),
        (ledger.profit_centre_pnl_of, ledger.profit_centre_pnl),
        (ledger.doc_type_distribution_of, ledger.doc_type_distribution),
        (ledger.expense_matrix_of, ledger.expense_matrix),
    ]:
        assert _rows(of_summary(summary)) == _rows(of_lines(edge_journal)), of_lines.__name__
