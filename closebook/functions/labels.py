"""Display labels for codes and measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.numeric import round_half_even

# Document type codes and their labels. Only these exact codes are decoded;
# any other value, lower case or padded codes included, has no label.
DOC_TYPE_LABELS = {
    "SA": "GL Transfer",
    "DR": "Customer Invoice",
    "KR": "Vendor Invoice",
    "AB": "Asset Posting",
}

RUPEE = "₹"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def doc_type_label(doc_type: str | Column = "doc_type") -> Column:
    """Label of an exact document type code, null for anything else."""
    code = _col(doc_type)
    expr = None
    for key, label in DOC_TYPE_LABELS.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    return expr


def money_label(amount: str | Column) -> Column:
    """'₹1,234,568': whole units rounded half to even on the exact decimal, comma grouped.

    A negative amount reads '₹-1,234'. Null stays null.
    """
    whole = F.bround(_col(amount).cast("decimal(38,2)"), 0)
    return F.concat(F.lit(RUPEE), F.format_number(whole, 0))


def millions_label(amount: str | Column) -> Column:
    """'₹-12.3M': the amount in millions at one decimal, half to even on the exact decimal."""
    hundred_thousands = F.bround(_col(amount).cast("decimal(36,2)"), -5)
    millions = (hundred_thousands / F.lit(1_000_000)).cast("decimal(32,1)")
    return F.concat(F.lit(RUPEE), millions.cast("string"), F.lit("M"))


def percent_label(rate: str | Column, places: int) -> Column:
    """'45.0%' at one place or '45%' at none, rounded half to even, no grouping."""
    rounded = round_half_even(rate, places)
    return F.when(rounded.isNotNull(), F.concat(F.format_string(f"%.{places}f", rounded), F.lit("%")))


def count_label(count: str | Column) -> Column:
    """'12,345': a count with comma grouping."""
    return F.format_number(_col(count).cast("long"), 0)
