"""Analyses and audits over small made-up tables with hand-worked answers."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.operators.typing import typed_flights, typed_market
from contrail.plans import analysis, flights, traffic
from tests.helpers import as_list, as_set, flights_df, market_df


def _m(p, name, year, month, source="DU", origin="AAA", dest="BBB", freight="0.00", mail="0.00",
       region="D", source_file=None):
    return dict(passengers=p, freight=freight, mail=mail, distance="100.00",
                unique_carrier_name=name, region=region, year=year, month=month,
                data_source=source, origin=origin, dest=dest,
                source_file=source_file or f"t100_market_{year}.csv")


# Made-up carriers and airports.
ROWS = [
    _m("60.00", "Alpha", "2001", "1"), _m("30.00", "Beta", "2001", "1"),
    _m("10.00", None, "2001", "1"),
    _m("0.00", "Gamma", "2001", "1", freight="500.00", mail="5.00"),
    _m("0.00", "Gamma", "2001", "2", freight="100.00", mail=None),
    _m("100.00", "Alpha", "2002", "3", origin="BBB", dest="AAA"),
    _m("50.00", "Alpha", "2004", "3", origin="CCC", dest="AAA"),
    _m("NaN", "Beta", "2002", "7"),
    _m("7.00", "Beta", "2002", "13"),
]


@pytest.fixture(scope="module")
def mk(spark):
    return typed_market(market_df(spark, ROWS))


def test_share_counts_unnamed_traffic_in_the_total(mk):
    got = as_list(analysis.carrier_passenger_share_by_month(mk).where("period = '2001-01'").collect())
    assert got == [("2001-01", "Alpha", 60.0, 0.6), ("2001-01", "Beta", 30.0, 0.3),
                   ("2001-01", "Gamma", 0.0, 0.0)]


def test_growth_needs_the_previous_year(mk):
    got = as_set(analysis.passenger_growth_by_carrier_year(mk).where("unique_carrier_name = 'Alpha'")
                 .collect())
    assert got == as_set([("Alpha", 2001, 60.0, None, None), ("Alpha", 2002, 100.0, 60.0, 100 / 60 - 1),
                          ("Alpha", 2004, 50.0, None, None)])


def test_activity_span_counts_gaps(mk):
    got = {r.unique_carrier_name: tuple(r)[2:] for r in analysis.carrier_activity_span(mk).collect()}
    assert got["Alpha"] == ("2001-01", "2004-03", 3, 36 + 3 - 3)
    assert got["Beta"] == ("2001-01", "2002-07", 2, 19 - 2)


def test_busiest_pairs_are_unordered(mk):
    # both directions add up, and the month-13 row still counts: month plays no part
    got = as_list(analysis.busiest_airport_pairs_by_year(mk).where("year = 2002").collect())
    assert got == [(2002, 1, "AAA", "BBB", 107.0)]


def test_cargo_carriers(mk):
    assert as_list(analysis.cargo_carriers_by_year(mk).collect()) == [("Gamma", 2001, 600.0, 5.0)]


def test_top_carriers_rank_ties_by_name(spark):
    rows = [_m("5.00", n, "2001", "1") for n in ("Zed", "Ann", "Bob")]
    got = as_list(analysis.top_carriers_by_passengers_per_year(
        typed_market(market_df(spark, rows)), k=2).collect())
    assert got == [("DU", 2001, 1, "Ann", 5.0), ("DU", 2001, 2, "Bob", 5.0)]


def test_market_quality_audit(spark):
    header = {c: c.upper() for c in ROWS[0] if c != "source_file"}
    header["source_file"] = "t100_market_2001.csv"
    rows = ROWS + [ROWS[0], ROWS[0], header, _m("1.00", "Beta", "2003", "2", source_file="t100_market_2001.csv")]
    got = {r.source_file: r for r in traffic.market_load_quality_by_file(market_df(spark, rows)).collect()}
    r2001 = got["t100_market_2001.csv"]
    assert (r2001.rows, r2001.header_rows, r2001.repeated_rows, r2001.year_mismatch,
            r2001.null_carrier_name) == (9, 1, 2, 1, 1)
    r2002 = got["t100_market_2002.csv"]
    assert (r2002.rows, r2002.bad_measures, r2002.bad_month, r2002.null_passengers) == (3, 1, 1, 0)


def test_late_corrections_and_file_audit(spark):
    t = dt.datetime
    rows = [
        ("2001-01-05", "Ohio", "1.00", "2.00", "1.00", "flights_2001_01.csv", t(2001, 2, 3)),
        ("2001-01-06", "Ohio", None, None, "1.00", "flights_2001_03.csv", t(2001, 4, 3)),
        ("2001-01-06", "Ohio", None, None, "1.00", "flights_2001_03.csv", t(2001, 4, 3)),
        ("2001-03-01", "Ohio", "5.00", None, "bad", "flights_2001_03.csv", t(2001, 4, 3)),
    ]
    raw = flights_df(spark, rows)
    got = as_list(flights.late_flight_corrections(typed_flights(raw)).collect())
    assert got == [("2001-01", 1, 2, 1, 3, t(2001, 4, 3)), ("2001-03", 1, 0, 0, 0, t(2001, 4, 3))]
    audit = {r.source_file: r for r in flights.flight_load_quality_by_file(raw).collect()}
    march = audit["flights_2001_03.csv"]
    assert (march.rows, march.late_rows, march.missing_both_delays, march.arrival_only_missing,
            march.bad_values, march.repeated_rows) == (3, 2, 2, 1, 1, 1)


def test_anomaly_days_use_population_sigma(spark):
    # Made-up delays: k ordinary days at 10 minutes and one day at 100 minutes put the
    # outlier at z = sqrt(k): inside 3 sigma for k = 8, outside for k = 10.
    for k, expected in ((8, 0), (10, 1)):
        rows = [(f"2001-01-{d:02d}", "Utah", "10.00", "0.00", "0.00") for d in range(1, k + 1)]
        rows.append(("2001-02-01", "Utah", "100.00", "0.00", "0.00"))
        got = flights.delay_anomaly_days(typed_flights(flights_df(spark, rows))).collect()
        assert len(got) == expected
    assert got[0].fl_date == dt.date(2001, 2, 1)
    assert got[0].z == pytest.approx(10 ** 0.5)
