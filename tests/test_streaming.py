"""Streaming jobs over hand-built landing folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.streaming import flights, income
from tests.helpers import as_list, flights_df, income_df


def _land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


# The flights and filings below are made up for the test.


def test_late_cutoff_counts_closes_and_drops(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    t = dt.datetime
    # January file on time, then a correction loaded 40 days after Jan 2 ended
    # (counted) and one loaded 60 days after (dropped), then a March file whose
    # load time closes both January days.
    _land(flights_df(spark, [
        ("2001-01-01", "Ohio", "1.00", "2.00", "1.00", "flights_2001_01.csv", t(2001, 2, 3)),
        ("2001-01-02", "Ohio", "1.00", "2.00", "0.00", "flights_2001_01.csv", t(2001, 2, 3)),
        ("2001-01-02", "Utah", None, None, "NaN", "flights_2001_01.csv", t(2001, 2, 3)),
    ]), landing, "00000-flights_2001_01.csv")
    _land(flights_df(spark, [
        ("2001-01-02", "Iowa", "1.00", "2.00", "1.00", "flights_2001_02.csv", t(2001, 2, 12)),
    ]), landing, "00001-flights_2001_02.csv")
    _land(flights_df(spark, [
        ("2001-01-02", "Iowa", "1.00", "2.00", "1.00", "flights_2001_03.csv", t(2001, 3, 3)),
        ("2001-03-01", "Ohio", "1.00", "2.00", "0.00", "flights_2001_03.csv", t(2001, 4, 3)),
    ]), landing, "00002-flights_2001_03.csv")
    flights.start_cancellations_with_late_cutoff(spark, f"{landing}/*", out).awaitTermination()
    got = as_list(flights.cancellations_with_late_cutoff_result(spark, out).collect())
    assert got == [("2001-01-01", 1, 1, 0), ("2001-01-02", 2, 1, 1), ("2001-03-01", 1, 0, 0)]
    closed = spark.read.parquet(f"{out}/closed")
    assert closed.count() == closed.select("fl_date").distinct().count() == 2
    assert "dropped_rows" not in closed.columns
    dropped = spark.read.parquet(f"{out}/dropped")
    assert [r.source_file for r in dropped.collect()] == ["flights_2001_03.csv"]
    # restarting with nothing new changes nothing
    flights.start_cancellations_with_late_cutoff(spark, f"{landing}/*", out).awaitTermination()
    assert as_list(flights.cancellations_with_late_cutoff_result(spark, out).collect()) == got


def test_daily_counts_follow_late_files(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(flights_df(spark, [("2001-01-01", "Ohio", None, None, "1.00"),
                             ("2001-01-02", "Ohio", None, None, "0.00")]), landing, "a")
    flights.start_cancellations_by_date(spark, f"{landing}/*", out).awaitTermination()
    assert as_list(flights.cancellations_by_date_result(spark, out).collect()) == [
        ("2001-01-01", 1), ("2001-01-02", 0)]
    _land(flights_df(spark, [("2001-01-02", "Ohio", None, None, "1.00"),
                             ("2001-01-03", "Ohio", None, None, None)]), landing, "b")
    flights.start_cancellations_by_date(spark, f"{landing}/*", out).awaitTermination()
    assert as_list(flights.cancellations_by_date_result(spark, out).collect()) == [
        ("2001-01-01", 1), ("2001-01-02", 1), ("2001-01-03", None)]
    changes = spark.read.parquet(f"{out}/changes")
    assert changes.where(F.col("fl_date") == dt.date(2001, 1, 1)).count() == 1


def test_income_stream_is_exact_in_any_file_order(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(income_df(spark, [("0.20", "A", "1990", "1"), ("NET_INCOME", "N", "YEAR", "QUARTER")]),
          landing, "x2")
    _land(income_df(spark, [("0.10", "A", "1990", "1", "schedule_p12_amend_1991.csv")]),
          landing, "x1")
    income.start_net_income_by_quarter(spark, f"{landing}/*", out).awaitTermination()
    rows = income.net_income_by_quarter_result(spark, out).collect()
    assert [tuple(r) for r in rows] == [("1990-1", 0.3)]
