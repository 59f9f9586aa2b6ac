"""Value parsing: which texts count as numbers, money, integers and months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.functions import (
    day_month_year, to_cents, to_int, to_month, to_number, to_quarter, truncate, year_month,
    year_month_padded, year_quarter,
)

NUMBER_CASES = [
    ("-3.00", -3.0), ("123.00", 123.0), ("12.", 12.0), (".5", 0.5), ("+7", 7.0), ("0", 0.0),
    ("NaN", None), ("Infinity", None), ("-Infinity", None), ("inf", None), ("NA", None),
    ("bad", None), ("", None), (None, None), (" 1.00", None), ("1e5", None), ("1.0d", None),
    ("PASSENGERS", None), ("1,000", None),
]


@pytest.mark.parametrize("text,expected", NUMBER_CASES)
def test_to_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(to_number("t")).first()[0]
    assert got == expected


def test_to_cents_keeps_two_decimals_exactly(spark):
    df = spark.createDataFrame([("0.10",), ("-5.25",), ("3",), ("1.005",), ("NET_INCOME",),
                                (None,), ("12.5",)], "t string")
    got = [r[0] for r in df.select(to_cents("t")).collect()]
    assert [None if g is None else str(g) for g in got] == \
        ["0.10", "-5.25", "3.00", None, None, None, "12.50"]


def test_integers_months_quarters(spark):
    df = spark.createDataFrame([("1",), ("12",), ("13",), ("0",), ("MONTH",), (None,), ("4",),
                                ("99999999999",)], "t string")
    rows = df.select(to_int("t"), to_month("t"), to_quarter("t")).collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, 1), (12, 12, None), (13, None, None), (0, None, None), (None, None, None),
        (None, None, None), (4, 4, 4), (None, None, None)]


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(2.9,), (-2.9,), (None,), (0.75,)], "x double")
    assert [r[0] for r in df.select(truncate("x")).collect()] == [2, -2, None, 0]


def test_period_labels(spark):
    df = spark.createDataFrame([(1992, 1), (1990, 10), (None, 3), (2001, None)], "y int, m int")
    rows = df.select(year_month("y", "m"), year_month_padded("y", "m"), day_month_year("y", "m"),
                     year_quarter("y", "m")).collect()
    assert [tuple(r) for r in rows] == [
        ("1992-1", "1992-01", "1/01/1992", "1992-1"),
        ("1990-10", "1990-10", "10/01/1990", "1990-10"),
        (None, None, None, None), (None, None, None, None)]


def test_parsing_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("1.00",)], "t string").select(to_number(F.col("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_sizing_conf_scales_partitions():
    from contrail.session import sizing_conf
    small = sizing_conf(10 << 20)
    big = sizing_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
