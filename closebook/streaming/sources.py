"""Streaming sources of arriving files bound to the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from closebook.sources import readers, schemas


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files arriving in ``source_dir`` whose names match ``file_glob``, as a stream.

    Parquet columns bind to ``schema`` by name. A stream needs its schema up
    front, and CSV would apply it by position, so CSV files are read as text
    with Spark checking each file's header against the declared names (a file
    whose columns differ or come in another order fails instead of being
    misread), then cast. ``max_files_per_trigger`` bounds one micro-batch.
    """
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        raw = (
            reader.schema(readers.text_schema(schema))
            .options(**readers.CSV_OPTIONS)
            .option("enforceSchema", "false")
            .option("emptyValue", readers.EMPTY_MARKER)
            .csv(source_dir)
        )
        return readers.bind_schema(readers.restore_empty_strings(raw), schema, lenient=True)
    return reader.schema(schema).format(fmt).load(source_dir)


def journal_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", **kwargs) -> DataFrame:
    """Arriving journal files with the twelve declared columns."""
    return file_stream(spark, source_dir, schemas.JOURNAL, file_glob, **kwargs)


def journal_change_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", **kwargs) -> DataFrame:
    """Arriving journal change records."""
    return file_stream(spark, source_dir, schemas.JOURNAL_CHANGES, file_glob, **kwargs)


def status_update_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", **kwargs) -> DataFrame:
    """Arriving invoice status updates."""
    return file_stream(spark, source_dir, schemas.STATUS_UPDATES, file_glob, **kwargs)


def payment_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", **kwargs) -> DataFrame:
    """Arriving customer payments."""
    return file_stream(spark, source_dir, schemas.PAYMENTS, file_glob, **kwargs)
