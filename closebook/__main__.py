"""Run the month-end close from the command line.

    python -m closebook --tables DIR --out DIR --as-of 2024-12-31 [--format csv]

Reads gl_postings, ar_invoices and gl_accounts from ``--tables`` (as
``<name>.parquet``, or ``<name>.csv`` with ``--format csv``), writes the seven
data products under ``--out`` and prints the headline KPIs as display labels.
Submit it with spark-submit on a cluster; ``spark.checkpoint.dir`` must name a
shared folder (``--checkpoint-dir`` sets it for a new session).
"""

from __future__ import annotations

import argparse
import datetime as dt

from closebook.operators.kpis import kpi_display_labels
from closebook.plans.close import period_close_run
from closebook.session import build_session


def _table(tables_dir: str, name: str, fmt: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def main(argv: list[str] | None = None) -> dict[str, str]:
    parser = argparse.ArgumentParser(prog="closebook", description="Run the month-end close.")
    parser.add_argument("--tables", required=True, help="folder holding gl_postings, ar_invoices and gl_accounts")
    parser.add_argument("--out", required=True, help="folder for the seven CSV data products")
    parser.add_argument("--as-of", required=True, type=dt.date.fromisoformat, help="as-of date, YYYY-MM-DD")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="input file format")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, for a new session")
    args = parser.parse_args(argv)

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(app_name="closebook-close", extra_conf=extra)
    kpis = period_close_run(
        spark,
        _table(args.tables, "gl_postings", args.format),
        _table(args.tables, "ar_invoices", args.format),
        _table(args.tables, "gl_accounts", args.format),
        args.out,
        args.as_of,
        fmt=args.format,
    )
    labels = kpi_display_labels(kpis).first().asDict()
    for name, value in labels.items():
        print(f"{name}: {value}")
    return labels


if __name__ == "__main__":
    main()
