"""Rounding and display labels."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from closebook.functions import count_label, millions_label, money_label, percent_label, round_half_even


def test_round_half_even_scales_then_rounds(spark):
    row = spark.range(1).select(
        round_half_even(F.lit(0.125), 2).alias("a"),
        round_half_even(F.lit(500.5), 0).alias("b"),
        round_half_even(F.lit(-0.4), 0).alias("c"),
        round_half_even(F.lit(None).cast("double"), 1).alias("d"),
    ).first()
    assert (row.a, row.b, row.c, row.d) == (0.12, 500.0, 0.0, None)
    assert str(row.c) == "0.0"


def test_money_and_count_labels(spark):
    df = spark.createDataFrame([(D("1234567.50"), 12345), (D("-1234.49"), 0), (None, None)], "amount decimal(28,2), n long")
    got = [(r.m, r.c) for r in df.select(money_label("amount").alias("m"), count_label("n").alias("c")).collect()]
    assert got == [("₹1,234,568", "12,345"), ("₹-1,234", "0"), (None, None)]


def test_millions_and_percent_labels(spark):
    df = spark.createDataFrame([(D("-12345678.55"), 45.0), (D("1250000.00"), 44.5), (None, None)], "b decimal(28,2), r double")
    got = [
        (r.ml, r.p1, r.p0)
        for r in df.select(
            millions_label("b").alias("ml"), percent_label("r", 1).alias("p1"), percent_label("r", 0).alias("p0")
        ).collect()
    ]
    assert got == [("₹-12.3M", "45.0%", "45%"), ("₹1.2M", "44.5%", "44%"), (None, None, None)]


def test_millions_label_rounds_the_exact_amount(spark):
    # One unit either side of a tie, ties to even, and negative amounts.
    cases = {"1250000.01": "₹1.3M", "1249999.99": "₹1.2M", "1250000.00": "₹1.2M", "1350000.00": "₹1.4M",
             "-12450000.30": "₹-12.5M", "-12450000.00": "₹-12.4M", "0.00": "₹0.0M"}
    df = spark.createDataFrame([(D(amount),) for amount in cases], "amount decimal(28,2)")
    assert [r[0] for r in df.select(millions_label("amount")).collect()] == list(cases.values())
