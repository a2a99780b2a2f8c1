"""The month-end close run and its seven CSV data products."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closebook.operators import enrich, kpis, ledger, receivables, trend
from closebook.operators.summary import ledger_summary
from closebook.sources import readers
from closebook.sources.export import export_csv

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("column_count", T.IntegerType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def data_products(
    journal: DataFrame,
    invoices: DataFrame,
    accounts: DataFrame,
    as_of: dt.date | str,
    summary: DataFrame | None = None,
    by_centre: DataFrame | None = None,
) -> list[tuple[str, DataFrame, bool]]:
    """The seven products as (name, frame, single_file); the two facts stay multi-file.

    The five reports derive from the ledger summary and the per-centre
    receivables aggregate; pass them in (for example checkpointed) to share
    one pass over each input between all products.
    """
    summary = ledger_summary(journal) if summary is None else summary
    by_centre = receivables.receivables_by_centre(invoices, as_of) if by_centre is None else by_centre
    scorecard = by_centre.select(
        "profit_centre", "total_ar", "total_overdue", *receivables.scorecard_columns()
    ).orderBy(F.asc_nulls_last("profit_centre"))
    return [
        ("DP_GL_Journal_Entries", enrich.enrich_journal(journal, accounts), False),
        ("DP_PnL_By_Period", trend.pnl_trend_of(summary).drop("fiscal_year"), True),
        ("DP_Trial_Balance", ledger.trial_balance_of(summary, accounts), True),
        ("DP_CostCentre_Expenses", ledger.cost_centre_expenses_of(summary), True),
        ("DP_ProfitCentre_PnL", ledger.profit_centre_pnl_of(summary), True),
        ("DP_DSO_Scorecard", scorecard, True),
        ("DP_AR_Ageing", enrich.enrich_invoices(invoices, as_of), False),
    ]


def export_data_products(
    spark: SparkSession,
    journal: DataFrame,
    invoices: DataFrame,
    accounts: DataFrame,
    out_dir: str,
    as_of: dt.date | str,
    summary: DataFrame | None = None,
    by_centre: DataFrame | None = None,
) -> DataFrame:
    """Write the seven products under ``out_dir`` and return a manifest of what was written.

    Each product replaces its earlier output. The journal is summarised and
    the invoices aggregated per centre once, checkpointed (both are small), and
    every report product derives from them. The seven write jobs are
    submitted together, so small products do not wait behind the large facts.
    The manifest's row counts are observed by the write jobs themselves, so
    they count exactly the rows written, with no second pass.
    """
    if summary is None:
        summary = ledger_summary(journal).checkpoint(eager=True)
    if by_centre is None:
        by_centre = receivables.receivables_by_centre(invoices, as_of).checkpoint(eager=True)
    products = data_products(journal, invoices, accounts, as_of, summary, by_centre)

    def write(product: tuple[str, DataFrame, bool]) -> tuple[str, int, int]:
        name, frame, single_file = product
        written = Observation(name)
        export_csv(frame.observe(written, F.count(F.lit(1)).alias("rows")), f"{out_dir.rstrip('/')}/{name}", single_file)
        return name, len(frame.columns), written.get["rows"]

    # The products are independent, so their write jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(products)) as pool:
        manifest = list(pool.map(write, products))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def period_close_run(
    spark: SparkSession,
    journal_path: str,
    invoices_path: str,
    accounts_path: str,
    out_dir: str,
    as_of: dt.date | str,
    fmt: str = "parquet",
) -> DataFrame:
    """Load, enrich, report, publish the seven products and return the headline KPI row.

    Every product is a function of the inputs alone and is written with
    overwrite, so a rerun after a stop leaves identical products. The journal
    is aggregated once into the ledger summary and the invoices once per
    profit centre; both small results are checkpointed and feed every report
    product and the KPI row.
    """
    journal = readers.read_journal(spark, journal_path, fmt)
    invoices = readers.read_invoices(spark, invoices_path, fmt)
    accounts = readers.read_accounts(spark, accounts_path, fmt)
    summary = ledger_summary(journal).checkpoint(eager=True)
    by_centre = receivables.receivables_by_centre(invoices, as_of).checkpoint(eager=True)
    export_data_products(spark, journal, invoices, accounts, out_dir, as_of, summary, by_centre)
    return kpis.executive_kpis_of(summary, by_centre)


# Reference SQL (DuckDB) for the manifest: the product sizes the definitions imply.
EXPORT_DATA_PRODUCTS_SQL = """
SELECT 'DP_GL_Journal_Entries' AS product, 17 AS column_count, (SELECT COUNT(*) FROM gl_postings) AS row_count
UNION ALL SELECT 'DP_PnL_By_Period', 10,
  (SELECT COUNT(*) FROM (SELECT DISTINCT year(post_date), month(post_date) FROM gl_postings WHERE post_date IS NOT NULL))
UNION ALL SELECT 'DP_Trial_Balance', 5, (SELECT COUNT(*) FROM (SELECT DISTINCT gl_account FROM gl_postings))
UNION ALL SELECT 'DP_CostCentre_Expenses', 4, (SELECT COUNT(*) FROM (SELECT DISTINCT cost_centre FROM gl_postings))
UNION ALL SELECT 'DP_ProfitCentre_PnL', 4, (SELECT COUNT(*) FROM (SELECT DISTINCT profit_centre FROM gl_postings))
UNION ALL SELECT 'DP_DSO_Scorecard', 5, (SELECT COUNT(*) FROM (SELECT DISTINCT profit_centre FROM ar_invoices))
UNION ALL SELECT 'DP_AR_Ageing', 8, (SELECT COUNT(*) FROM ar_invoices)
"""
