"""What drove a month's change in net profit: accounts, cost centres and document types, alone or combined."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.calendar import period_label
from closebook.sources.schemas import MONEY_SUM

CODES = ["gl_account", "cost_centre", "doc_type"]


def _monthly_changes(journal: DataFrame) -> DataFrame:
    """Change of every combination of codes from the previous month present: ``month`` (12 * year + month - 1), codes, ``change``."""
    month = 12 * F.year("post_date") + F.month("post_date") - 1
    sums = (
        journal.where("post_date is not null")
        .groupBy(month.alias("own_month"), *CODES)
        .agg(F.sum(F.coalesce("amount_lc", F.lit(0))).cast(MONEY_SUM).alias("amount"))
        .checkpoint()
    )
    in_order = Window.orderBy("own_month")
    months = sums.select("own_month").distinct().select(
        "own_month", F.lead("own_month").over(in_order).alias("next_month"), (F.row_number().over(in_order) == 1).alias("is_first")
    )
    # An amount adds to its own month's change and takes away from the next one's.
    sides = F.array(
        F.struct(F.when(~F.col("is_first"), F.col("own_month")).alias("month"), F.col("amount")),
        F.struct(F.col("next_month").alias("month"), (-F.col("amount")).cast(MONEY_SUM).alias("amount")),
    )
    return (
        sums.join(months, "own_month")
        .select(*CODES, F.inline(sides))
        .where("month is not null")
        .groupBy("month", *CODES)
        .agg(F.sum("amount").cast(MONEY_SUM).alias("change"))
    )


def _take_parts(cells: list[tuple[tuple, object]], limit: object) -> list[tuple[tuple, tuple, object]]:
    """Take the largest parts above ``limit``, as (indices of the given codes, their values, change); the rest comes last.

    ``cells`` are the combinations of all codes with their changes.
    """
    taken, left = [], dict(cells)
    for width in (3, 2, 1):
        subsets = list(combinations(range(3), width))
        changes, members = defaultdict(int), defaultdict(list)
        for codes, change in left.items():
            for subset in subsets:
                part = subset, tuple(codes[i] for i in subset)
                changes[part] += change
                members[part].append(codes)
        while changes:
            part = max(changes, key=lambda p: (abs(changes[p]), p[0], [(v is not None, v or "") for v in p[1]]))
            if abs(changes[part]) <= limit:
                break
            taken.append((*part, changes[part]))
            for codes in members[part]:
                if codes in left:
                    change = left.pop(codes)
                    for subset in subsets:
                        changes[subset, tuple(codes[i] for i in subset)] -= change
    return [*taken, ((), (), sum(left.values()))]


def variance_drivers(journal: DataFrame, limit_percent: int = 2) -> DataFrame:
    """The parts of the journal that explain each month's change in net profit from the previous month present.

    A part is all lines that share one, two or all three of the codes. Parts with three given
    codes come first, then those with two and one, always the largest change that is left and
    above ``limit_percent`` of all absolute changes. Lines of a taken part count in no later one,
    so the changes of a month add up to its whole change; the last row holds the rest.

    Lines are summed per combination of codes by Spark. A month's choice then runs
    in one task over these sums, whose number depends on the codes in use, not on the lines.
    """

    def explain(key: tuple, month: pa.Table) -> pa.Table:
        cells = [(tuple(row[c] for c in CODES), row["change"]) for row in month.to_pylist()]
        parts = _take_parts(cells, limit_percent * sum(abs(change) for _, change in cells) / 100)
        rows = [
            {"month": key[0].as_py(), "position": position, "given_columns": [CODES[i] for i in given],
             **dict.fromkeys(CODES), **{CODES[i]: value for i, value in zip(given, values)}, "change": change}
            for position, (given, values, change) in enumerate(parts, 1)
        ]
        return pa.Table.from_pylist(rows, schema)

    schema = pa.schema([
        ("month", pa.int32()), ("position", pa.int32()), ("given_columns", pa.list_(pa.string())),
        *((code, pa.string()) for code in CODES), ("change", pa.decimal128(28, 2)),
    ])
    columns = f"month int, position int, given_columns array<string>, {', '.join(f'{c} string' for c in CODES)}, change {MONEY_SUM.simpleString()}"
    year, month_num = F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int")
    return (
        _monthly_changes(journal).groupBy("month").applyInArrow(explain, columns)
        .withColumns({"fiscal_year": year, "month_num": month_num})
        .select("fiscal_year", period_label("fiscal_year", "month_num").alias("period"), "month_num", "position", "given_columns", *CODES, "change")
    )
