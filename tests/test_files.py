"""Raw CSV readers and report writers, round-tripped through files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from contrail.operators.typing import typed_flights, typed_income, typed_market
from contrail.plans import flights, income, traffic
from contrail.sources import csv_files
from tests.test_reports_small import FLIGHT_ROWS, INCOME_ROWS, MARKET_ROWS, ODD_FLIGHT_ROWS
from tests.helpers import as_list, csv_field, flights_df, market_line


# The rows written to files here are the made-up tables of test_reports_small.


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_flight_files_read_like_the_table(spark, tmp_path):
    header = "AIRLINE_ID,FL_DATE,UNIQUE_CARRIER,ORIGIN,STATE,DEST,FL_NUM,DEP_DELAY,ARR_DELAY,CANCELLED,"
    rows = FLIGHT_ROWS + ODD_FLIGHT_ROWS
    body = [f"100,{d},AA,ORD,{csv_field(s)},LGA,7,{csv_field(a)},{csv_field(b)},{csv_field(c)},"
            for d, s, a, b, c in rows]
    _write(str(tmp_path / "in" / "flights_2001_01.csv"), [header] + body)
    read = csv_files.read_flight_files(spark, str(tmp_path / "in"))
    assert read.count() == len(rows)
    assert read.select("source_file").distinct().first()[0] == "flights_2001_01.csv"
    from_files = flights.cancellations_by_state(typed_flights(read)).collect()
    from_table = flights.cancellations_by_state(typed_flights(flights_df(spark, rows))).collect()
    assert as_list(from_files) == as_list(from_table)


def test_market_files_with_and_without_header_or_trailing_comma(spark, tmp_path):
    folder = tmp_path / "market"
    lines = [market_line(True, **r) for r in MARKET_ROWS[:4]]
    header = ",".join(f'"{c.upper()}"' for c in
                      ["passengers"] + list(csv_files.MARKET_FIELDS[1:]))
    _write(str(folder / "t100_market_1990.csv"), [header] + lines)
    _write(str(folder / "t100_market_1991.csv"),
           [market_line(False, **r) for r in MARKET_ROWS[4:]])
    raw = csv_files.read_market_year_files(spark, str(folder), 1990, 1992)
    assert raw.count() == len(MARKET_ROWS) + 1
    market = typed_market(raw)
    assert as_list(traffic.domestic_total_traffic(market).collect()) == [
        (None, 3.0, 30.0, 3.0), ("Acme Air, LLC", 16.5, 100.0, 3.0)]
    with pytest.raises(AnalysisException):
        csv_files.read_market_year_files(spark, str(folder), 1990, 1993).count()


def test_income_file(spark, tmp_path):
    path = tmp_path / "p12" / "schedule_p12.csv"
    _write(str(path), ["NET_INCOME,UNIQUE_CARRIER_NAME,YEAR,QUARTER,"] +
           [",".join(csv_field(v) for v in r) + "," for r in INCOME_ROWS[:-1]])
    inc = typed_income(csv_files.read_income_files(spark, str(path)))
    assert as_list(income.net_income_by_carrier(inc).collect()) == [
        (None, 2.0), ("Acme Air, LLC", -4.95)]


def test_market_reader_short_rows_and_out_of_range_files(spark, tmp_path):
    folder = tmp_path / "years"
    # made-up lines: a short row, a NaN measure, month 13, and a file outside the range
    short = "5.00,1.00"
    _write(str(folder / "t100_market_1990.csv"), [
        market_line(True, passengers="2.00", freight="1.00", mail="1.00", unique_carrier_name="A",
                    year="1990", month="1", data_source="DU"),
        market_line(False, passengers="NaN", freight="3.00", mail="1.00", unique_carrier_name="A",
                    year="1990", month="1", data_source="DU"),
        market_line(True, passengers="7.00", freight="1.00", mail="1.00", unique_carrier_name="A",
                    year="1990", month="13", data_source="DU"),
        short,
    ])
    _write(str(folder / "t100_market_1989.csv"), [
        market_line(True, passengers="100.00", freight="1.00", mail="1.00", unique_carrier_name="A",
                    year="1989", month="1", data_source="DU")])
    raw = csv_files.read_market_year_files(spark, str(folder), 1990, 1991)
    assert raw.count() == 4
    short_row = raw.where("freight = '1.00' AND passengers = '5.00'").first()
    assert short_row["mail"] is None and short_row["data_source"] is None
    market = typed_market(raw)
    assert as_list(traffic.domestic_monthly_traffic(market).collect()) == [
        ("1990-01", "A", 2.0, 4.0, 2.0)]
    assert as_list(traffic.domestic_total_traffic(market).collect()) == [("A", 9.0, 5.0, 3.0)]
