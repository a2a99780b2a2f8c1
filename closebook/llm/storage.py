"""Intermediate results of corpus jobs, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from closebook.session import shared_dir


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, store them in the shared checkpoint folder and read them from there.

    A lost executor then costs a re-read, not a re-run of everything before.
    """
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like ``cut_lineage``, as a Parquet table: compressed, and of a known size, so that Spark can choose joins by it."""
    path = f"{shared_dir(rows.sparkSession)}/closebook/corpus/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
