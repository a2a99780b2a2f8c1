"""Calendar labels of a posting date.

Labels are built from the date's year and month numbers, so no session time
zone plays a part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_abbrev(month_num: str | Column) -> Column:
    """'Jan' .. 'Dec' for a month number 1 .. 12; null for null."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.element_at(names, _col(month_num).cast("int"))


def period_label(year: str | Column, month_num: str | Column) -> Column:
    """'P03/2024': 'P', the two-digit month, '/', the four-digit year; null for a null date."""
    y, m = _col(year), _col(month_num)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("P%02d/%04d", m, y))


def month_label(year: str | Column, month_num: str | Column) -> Column:
    """'Mar-2024': the month abbreviation, '-', the four-digit year; null for a null date."""
    y, m = _col(year), _col(month_num)
    return F.when(y.isNotNull() & m.isNotNull(), F.concat(month_abbrev(m), F.format_string("-%04d", y)))
