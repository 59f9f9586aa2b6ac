"""Unit tests of the aggregate and filter operators on made-up rows."""

from __future__ import annotations

from contrail.operators.aggregates import count_flag, means, rate, sums, whole_sums
from contrail.operators.filters import drop_invalid, for_carrier, for_source
from contrail.operators.ranking import top_k_per_group
from pyspark.sql import functions as F
from tests.helpers import as_set


def _df(spark):
    return spark.createDataFrame(
        [("a", 1.0, 2.0, "DU", "X"), ("a", None, 4.0, "DU", None), ("a", 3.0, None, "IU", "x"),
         ("b", 2.9, -2.9, "DU", "X"), ("b", None, None, None, "X")],
        "k string, u double, v double, data_source string, unique_carrier_name string")


def test_aggregates(spark):
    df = _df(spark)
    assert as_set(count_flag(df, ["k"], "u", "n").collect()) == as_set([("a", 4), ("b", 2)])
    assert as_set(rate(df, ["k"], "u", "r").collect()) == as_set([("a", 2.0), ("b", 2.9)])
    # one shared count: only rows with both u and v
    assert as_set(means(df, ["k"], {"u": "mu", "v": "mv"}).collect()) == as_set(
        [("a", 1.0, 2.0), ("b", 2.9, -2.9)])
    assert as_set(sums(df, ["k"], {"u": "su", "v": "sv"}).collect()) == as_set(
        [("a", 4.0, 6.0), ("b", 2.9, -2.9)])
    assert as_set(whole_sums(df, ["k"], "v", "w").collect()) == as_set([("a", 6), ("b", -2)])


def test_filters(spark):
    df = _df(spark)
    assert for_source(df, "DU").count() == 3
    assert for_carrier(df, None).count() == 5
    assert for_carrier(df, "X").count() == 3
    assert for_carrier(df, "x").count() == 1
    assert drop_invalid(df, "u", "v").count() == 2


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("g", "b", 1.0), ("g", "a", 1.0), ("g", "c", 2.0), ("h", "z", 0.0)],
                               "g string, n string, v double")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("n")], 2).select("g", "rank", "n")
    assert as_set(got.collect()) == as_set([("g", 1, "c"), ("g", 2, "a"), ("h", 1, "z")])
