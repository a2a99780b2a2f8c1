"""Physical plans stay on built-in operators and the intended strategies."""

from __future__ import annotations

import contextlib
import io
import re

from closebook.operators import drift, enrich, filters, ledger, merge, trend
from closebook.sources import readers
from closebook.streaming import tables


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def shuffles_of(df) -> int:
    return len(re.findall(r"\bExchange \(", plan_of(df).split("\n\n")[0]))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    journal = readers.read_journal(spark, readers.table_path(folder, "gl_postings"))
    accounts = readers.read_accounts(spark, readers.table_path(folder, "gl_accounts"))
    changes = readers.read_journal_changes(spark, readers.table_path(folder, "gl_changes"))
    return journal, accounts, changes


def test_no_python_evaluation_anywhere(spark, data_root):
    journal, accounts, changes = _tables(spark, data_root)
    for df in [
        trend.pnl_trend(journal),
        ledger.trial_balance(journal, accounts),
        ledger.cost_centre_expenses(journal),
        enrich.enrich_journal(journal, accounts),
        merge.apply_journal_changes(journal, changes),
    ]:
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_chart_of_accounts_is_broadcast(spark, data_root):
    journal, accounts, _ = _tables(spark, data_root)
    assert "BroadcastHashJoin" in plan_of(enrich.enrich_journal(journal, accounts))


def test_scan_is_pruned_and_filtered(spark, data_root):
    journal, _, _ = _tables(spark, data_root)
    plan = plan_of(ledger.cost_centre_expenses(journal))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "line_text" not in scan and "entered_at" not in scan
    pushed = plan_of(filters.expense_postings(journal))
    assert "PushedFilters: [IsNotNull(gl_account)" in pushed


def test_aggregation_is_partial_before_the_shuffle(spark, data_root):
    journal, _, _ = _tables(spark, data_root)
    plan = plan_of(ledger.period_measures(journal))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_trend_window_runs_above_the_monthly_aggregate(spark, data_root):
    journal, _, _ = _tables(spark, data_root)
    plan = plan_of(trend.pnl_trend(journal))
    tree = plan.split("\n\n")[0]
    assert tree.index("Window") < tree.index("HashAggregate")


def test_drift_leaves_lines_of_equal_parts_in_place(spark, data_root):
    """Only the last join moves lines, whatever size of table Spark takes for small."""
    journal, _, _ = _tables(spark, data_root)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        assert shuffles_of(drift.replica_drift(journal, journal.where("doc_no not like '%7'"))) == 2
    finally:
        spark.conf.set(setting, usual)


def _count_shuffles(monkeypatch) -> list[int]:
    """The shuffles behind each version of a table that is written from now on."""
    counts = []

    def replace(self, rows, key, write=tables.BucketTable.replace):
        counts.append(shuffles_of(rows))
        write(self, rows, key)

    monkeypatch.setattr(tables.BucketTable, "replace", replace)
    return counts


def test_compaction_moves_each_line_once(spark, data_root, tmp_path, monkeypatch):
    journal, _, changes = _tables(spark, data_root)
    counts = _count_shuffles(monkeypatch)
    tables.compact_journal(journal, changes, str(tmp_path / "snapshot"))
    assert counts == [1]


def test_a_batch_of_changes_moves_each_line_once(spark, data_root, tmp_path, monkeypatch):
    journal, _, changes = _tables(spark, data_root)
    counts = _count_shuffles(monkeypatch)
    tables.create_journal(journal, str(tmp_path / "journal"))
    tables.merge_journal(changes, str(tmp_path / "journal"))
    assert counts == [1, 1]
