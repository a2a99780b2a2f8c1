"""Readers that bind input files to the declared schemas by column name.

Parquet columns are selected by name and cast to the declared type (a no-op
when the file already has it), so column order in the file never matters and
projections still prune the scan. CSV is read as text with a header and then
cast, so codes such as '090000' keep their leading zero; ``.schema()`` on CSV
would bind by position instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closebook.sources import schemas

# Read-side marker for a quoted empty CSV cell; it is turned back into ''
# so an empty string stays distinct from a null (an unquoted empty cell).
EMPTY_MARKER = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def bind_schema(df: DataFrame, schema: T.StructType, lenient: bool = False) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types.

    With ``lenient`` (used for text inputs) a value that does not parse as its
    type becomes null instead of failing the job, so validation can
    quarantine the line; typed inputs keep the strict cast.
    """
    def bind(field: T.StructField):
        column = F.col(field.name)
        return (column.try_cast(field.dataType) if lenient else column.cast(field.dataType)).alias(field.name)

    return df.select([bind(f) for f in schema.fields])


def restore_empty_strings(raw: DataFrame) -> DataFrame:
    """Turn the read-side marker of quoted empty CSV cells back into ''."""
    return raw.select(
        [F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )


def text_schema(schema: T.StructType) -> T.StructType:
    """The same column names, every column as text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV with a header, every column as text, quoted empty cells as ''.

    ``multiline=True`` accepts line breaks inside quoted fields; each file is
    then read by one task, so leave it off for large files without them.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARKER)
    if multiline:
        reader = reader.option("multiLine", "true")
    return restore_empty_strings(reader.csv(path))


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", multiline: bool = False
) -> DataFrame:
    """Read a table in ``fmt`` ('parquet' or 'csv') into ``schema`` by column name.

    ``multiline`` applies to CSV whose quoted fields hold line breaks.
    """
    if fmt == "csv":
        return bind_schema(read_csv_text(spark, path, multiline), schema, lenient=True)
    return bind_schema(spark.read.format(fmt).load(path), schema)


def read_journal(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Journal lines: the twelve declared columns."""
    return read_table(spark, path, schemas.JOURNAL, fmt, multiline)


def read_invoices(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Customer invoices: the six declared columns."""
    return read_table(spark, path, schemas.INVOICES, fmt, multiline)


def read_accounts(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Chart of accounts: code and description."""
    return read_table(spark, path, schemas.ACCOUNTS, fmt, multiline)


def read_journal_changes(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Replicated journal change feed."""
    return read_table(spark, path, schemas.JOURNAL_CHANGES, fmt, multiline)


def read_status_updates(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Invoice status updates."""
    return read_table(spark, path, schemas.STATUS_UPDATES, fmt, multiline)


def read_fx_rates(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Monthly exchange rates."""
    return read_table(spark, path, schemas.FX_RATES, fmt, multiline)


def read_payments(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Customer payments."""
    return read_table(spark, path, schemas.PAYMENTS, fmt, multiline)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def register_facts(journal: DataFrame, invoices: DataFrame, journal_view: str = "gl_fact", invoice_view: str = "ar_fact") -> None:
    """Make the (enriched) journal and invoices queryable in Spark SQL under the given view names.

    The views are session-scoped temporary views; SQL over them is planned by
    Catalyst like the DataFrame reports.
    """
    journal.createOrReplaceTempView(journal_view)
    invoices.createOrReplaceTempView(invoice_view)
