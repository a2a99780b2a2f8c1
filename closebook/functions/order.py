"""The default row order of a grouped report.

A report is ordered by its key ascending, or by a measure descending with
ties going to the smaller key. Nulls come last either way, and text keys
compare by code point (Spark compares UTF-8 bytes, which orders the same).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_order(key: str | list[str], measure: str | None = None) -> list[Column]:
    """Sort expressions: ``measure`` descending (if given), then ``key`` ascending, nulls last."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.desc_nulls_last(measure)] if measure else []
    return order + [F.asc_nulls_last(k) for k in keys]
