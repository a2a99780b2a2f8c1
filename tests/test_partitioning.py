"""Results do not depend on how the input is partitioned or on a dominant key."""

from __future__ import annotations

from pyspark.sql import functions as F

from closebook.operators import kpis, ledger, merge, receivables, reconcile, trend
from closebook.sources import readers

AS_OF = "2024-12-31"


def _tables(spark, data_root):
    folder = f"{data_root}/odd"
    return (
        readers.read_journal(spark, readers.table_path(folder, "gl_postings")),
        readers.read_invoices(spark, readers.table_path(folder, "ar_invoices")),
        readers.read_journal_changes(spark, readers.table_path(folder, "gl_changes")),
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_repartitioning_changes_nothing(spark, data_root):
    journal, invoices, changes = _tables(spark, data_root)
    shuffled_journal = journal.repartition(13)
    shuffled_invoices = invoices.repartition(5, "status")
    assert _rows(trend.pnl_trend(journal)) == _rows(trend.pnl_trend(shuffled_journal))
    assert _rows(ledger.cost_centre_expenses(journal)) == _rows(ledger.cost_centre_expenses(shuffled_journal))
    assert _rows(receivables.collection_scorecard(invoices, AS_OF)) == _rows(
        receivables.collection_scorecard(shuffled_invoices, AS_OF)
    )
    assert _rows(kpis.executive_kpis(journal, invoices)) == _rows(kpis.executive_kpis(shuffled_journal, shuffled_invoices))
    assert _rows(merge.apply_journal_changes(journal, changes)) == _rows(
        merge.apply_journal_changes(shuffled_journal, changes.repartition(3))
    )


def test_a_dominant_account_is_summed_exactly(spark, data_root):
    journal, _, _ = _tables(spark, data_root)
    # Put every line on one account: one key now holds all rows.
    hot = journal.withColumn("gl_account", F.lit("401000"))
    balance = ledger.account_balances(hot).collect()
    total = journal.agg(F.sum("amount_lc"), F.count(F.lit(1))).first()
    assert len(balance) == 1
    assert (balance[0].balance, balance[0].posting_count) == (total[0], total[1])


def test_close_reports_reconcile_on_the_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        journal = readers.read_journal(spark, readers.table_path(f"{data_root}/{folder}", "gl_postings"))
        invoices = readers.read_invoices(spark, readers.table_path(f"{data_root}/{folder}", "ar_invoices"))
        checks = reconcile.close_reconciliation(journal, invoices, AS_OF).collect()
        assert len(checks) == 6 and all(c.passed for c in checks), checks
