"""Jobs over a folder of tables: results that outlive other jobs, filters at the scan, SQL over both facts."""

from __future__ import annotations

from decimal import Decimal as D

from closebook.plans import jobs
from closebook.sources import ingest


def test_results_stay_readable_while_other_jobs_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = ["journal_ingest", "journal_quarantine", "invoice_ingest", "invoice_quarantine", "journal_change_merge",
             "invoice_status_merge", "merged_trial_balance", "current_collection_scorecard"]
    held = {name: getattr(jobs, name)(spark, folder) for name in names}
    for name, result in held.items():
        assert result.count() > 0, name


def test_null_checks_reach_the_scan(spark, data_root, capsys):
    journal = spark.read.parquet(f"{data_root}/sf0.001/gl_postings.parquet")
    ingest.journal_quarantine(journal).explain()
    ingest.valid_journal_lines(journal).explain()
    plans = capsys.readouterr().out
    assert "IsNull(post_date)" in plans and "IsNotNull(amount_lc)" in plans and "PushedFilters: []" not in plans


def test_billed_vs_booked(spark, edge_journal, edge_invoices, edge_accounts, tmp_path):
    for name, table in (("gl_postings", edge_journal), ("ar_invoices", edge_invoices), ("gl_accounts", edge_accounts)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r.period, r.profit_centre): (r.booked, r.billed, r.difference)
           for r in jobs.sql_billed_vs_booked(spark, str(tmp_path)).collect()}
    assert got == {
        ("P01/2024", "PC_INDIA"): (D("1001.00"), D("0.00"), D("1001.00")),
        ("P03/2024", "PC_USA"): (D("800.00"), D("0.00"), D("800.00")),
        ("P05/2024", "PC_INDIA"): (D("500.00"), D("0.00"), D("500.00")),
        ("P10/2024", "PC_INDIA"): (D("0.00"), D("1000.00"), D("-1000.00")),
        ("P10/2024", "PC_USA"): (D("0.00"), D("2000.00"), D("-2000.00")),
    }
