"""CSV products keep codes, text and nulls intact through a write and a read."""

# Every journal line, invoice, change and update below is made up for the tests.

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from closebook.plans import close
from closebook.sources import readers, schemas


def test_csv_source_reads_by_header_name(spark, tmp_path):
    path = tmp_path / "journal.csv"
    # Columns in a different order from the declared schema.
    path.write_text(
        "gl_account,doc_no,amount_lc,post_date,entered_at,company_code,cost_centre,profit_centre,currency,doc_type,cleared,line_text\n"
        '090000,7,-12.50,2024-03-01,2024-03-02 10:00:00,1000,CC_A,PC_A,INR,SA,Y,"a, ""b"""\n'
    )
    row = readers.read_journal(spark, str(path), fmt="csv").first()
    assert (row.doc_no, row.gl_account, row.amount_lc, row.post_date, row.line_text) == (
        "7", "090000", D("-12.50"), dt.date(2024, 3, 1), 'a, "b"'
    )


def test_command_line_close(spark, data_root, tmp_path, capsys):
    from closebook.__main__ import main

    labels = main(["--tables", f"{data_root}/sf0.001", "--out", str(tmp_path / "close"), "--as-of", "2024-12-31"])
    printed = capsys.readouterr().out
    assert labels["total_revenue_label"].startswith("₹") and f"gl_postings_label: {labels['gl_postings_label']}" in printed
    products = sorted(p.name for p in (tmp_path / "close").iterdir())
    assert products == sorted(
        ["DP_GL_Journal_Entries", "DP_PnL_By_Period", "DP_Trial_Balance", "DP_CostCentre_Expenses",
         "DP_ProfitCentre_PnL", "DP_DSO_Scorecard", "DP_AR_Ageing"]
    )


def test_multiline_csv_fields(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    # A made-up chart of accounts whose description spans two lines.
    path.write_text('gl_account,gl_desc\n090000,"Suspense\nsecond line"\n401000,Sales\n')
    rows = readers.read_accounts(spark, str(path), fmt="csv", multiline=True).collect()
    assert [tuple(r) for r in rows] == [("090000", "Suspense\nsecond line"), ("401000", "Sales")]


def test_unreadable_csv_values_are_quarantined_not_fatal(spark, tmp_path):
    from closebook.sources import ingest

    header = ",".join(f.name for f in schemas.JOURNAL.fields)
    path = tmp_path / "journal.csv"
    # Made-up lines: the second has an unreadable date, the third an unreadable amount.
    path.write_text(
        header + "\n"
        "1,2024-03-01,2024-03-02 10:00:00,1000,500000,CC_A,PC_A,-1.00,INR,SA,Y,\n"
        "2,N/A,2024-03-02 10:00:00,1000,500000,CC_A,PC_A,-2.00,INR,SA,Y,\n"
        "3,2024-03-01,2024-03-02 10:00:00,1000,500000,CC_A,PC_A,12;50,INR,SA,Y,\n"
    )
    valid = ingest.ingest_journal(spark, str(path), f"{tmp_path}/j", f"{tmp_path}/q", fmt="csv")
    assert [r.doc_no for r in valid.collect()] == ["1"]
    reasons = sorted((r.doc_no, r.reason) for r in spark.read.parquet(f"{tmp_path}/q").collect())
    assert reasons == [("2", "missing_post_date"), ("3", "missing_amount")]
