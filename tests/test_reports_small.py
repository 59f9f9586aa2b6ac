"""Reports over small hand-built tables whose answers are worked out by hand.

The tables pin the rules: truncation before summing, NULL for missing flags,
means over rows with both delays, exact state and carrier text, groups dropped
when a total has no valid value, exact money sums.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators.typing import typed_flights, typed_income, typed_market
from contrail.plans import flights, income, traffic
from tests.helpers import (
    LINES_SCHEMA, as_list, as_set, flights_df, income_df, market_df, market_line,
)

# All carrier names, states, amounts and dates in these tables are made up for the test.
FLIGHT_ROWS = [
    ("2001-01-01", "Ohio", "10.00", "20.00", "0.00"),
    ("2001-01-01", "Ohio", "20.00", "0.00", "0.00"),
    ("2001-01-01", "Utah", None, None, "1.00"),
    ("2001-01-01", "Iowa", "90.00", None, "0.00"),
    ("2001-01-02", "Ohio", None, None, "1.00"),
    ("2001-01-02", "Ohio", None, None, "1.00"),
]
# Odd rows: a date whose flags are all unusable, an upper-cased state, a NULL
# state, a state with a trailing space, and one row present twice.
ODD_FLIGHT_ROWS = [
    ("2001-01-03", "OHIO", "NA", "NaN", "NaN"),
    ("2001-01-03", None, "5.00", "-5.00", None),
    ("2001-01-04", "Ohio ", "-2.00", "3.00", "0.00"),
    ("2001-01-04", "Ohio ", "-2.00", "3.00", "0.00"),
]


@pytest.fixture(scope="module")
def fl(spark):
    return typed_flights(flights_df(spark, FLIGHT_ROWS))


@pytest.fixture(scope="module")
def fl_odd(spark):
    return typed_flights(flights_df(spark, FLIGHT_ROWS + ODD_FLIGHT_ROWS))


def test_cancellation_reports(fl):
    assert as_list(flights.cancellations_by_date(fl).collect()) == [
        ("2001-01-01", 1), ("2001-01-02", 2)]
    assert as_list(flights.cancellations_by_state(fl).collect()) == [
        ("Iowa", 0), ("Ohio", 2), ("Utah", 1)]
    assert as_list(flights.cancellation_rate_by_date(fl).collect()) == [
        ("2001-01-01", 0.25), ("2001-01-02", 1.0)]
    assert as_list(flights.cancellation_rate_by_state(fl).collect()) == [
        ("Iowa", 0.0), ("Ohio", 0.5), ("Utah", 1.0)]
    assert as_list(flights.daily_delays(fl).collect()) == [("2001-01-01", 15.0, 10.0)]


def test_cancellation_reports_odd_rows(fl_odd):
    assert as_list(flights.cancellations_by_date(fl_odd).collect()) == [
        ("2001-01-01", 1), ("2001-01-02", 2), ("2001-01-03", None), ("2001-01-04", 0)]
    assert as_list(flights.cancellations_by_state(fl_odd).collect()) == [
        (None, None), ("Iowa", 0), ("OHIO", None), ("Ohio", 2), ("Ohio ", 0), ("Utah", 1)]
    assert as_list(flights.cancellation_rate_by_state(fl_odd).collect()) == [
        (None, None), ("Iowa", 0.0), ("OHIO", None), ("Ohio", 0.5), ("Ohio ", 0.0), ("Utah", 1.0)]
    assert as_list(flights.daily_delays(fl_odd).collect()) == [
        ("2001-01-01", 15.0, 10.0), ("2001-01-03", 5.0, -5.0), ("2001-01-04", -2.0, 3.0)]


def test_one_scan_equals_the_five_reports(fl_odd):
    got = flights.flight_reports_one_scan(fl_odd)
    expected = []
    for name in ("cancellations_by_date", "cancellation_rate_by_date"):
        for d, v in getattr(flights, name)(fl_odd).collect():
            expected.append((name, d, None, None if v is None else float(v), None))
    for name in ("cancellations_by_state", "cancellation_rate_by_state"):
        for s, v in getattr(flights, name)(fl_odd).collect():
            expected.append((name, None, s, None if v is None else float(v), None))
    for d, a, b in flights.daily_delays(fl_odd).collect():
        expected.append(("daily_delays", d, None, a, b))
    assert as_set(got.collect()) == as_set(expected)


def test_date_state_and_summary(fl_odd):
    rows = {(r[0].isoformat(), r[1]): tuple(r[2:])
            for r in flights.cancellations_by_date_state(fl_odd).collect()}
    assert rows[("2001-01-01", "Ohio")] == (2, 0, 0.0)
    assert rows[("2001-01-03", "OHIO")] == (0, None, None)
    summary = flights.monthly_flight_summary(fl_odd).collect()
    assert len(summary) == 1
    month, n, cancelled, rate, dep, arr = summary[0]
    assert (month, n, cancelled) == ("2001-01", 10, 3)
    assert rate == pytest.approx(3 / 8)
    assert dep == pytest.approx((10 + 20 + 5 - 2 - 2) / 5)
    assert arr == pytest.approx((20 + 0 - 5 + 3 + 3) / 5)


def test_reconcile_cancellations(fl_odd):
    row = flights.reconcile_cancellation_totals(fl_odd).first()
    assert tuple(row) == (3, 3, 8, 8, True)


MARKET_ROWS = [
    dict(passengers="10.75", freight="100.00", mail="1.00", distance="200.75",
         unique_carrier_name="Acme Air, LLC", region="D", year="1990", month="1", data_source="DU"),
    dict(passengers="5.75", freight="bad", mail="2.00", distance="100.75",
         unique_carrier_name="Acme Air, LLC", region="D", year="1990", month="1", data_source="DU"),
    dict(passengers="7.00", freight="70.00", mail=None, distance="50.00",
         unique_carrier_name="Birch Air", region="D", year="1990", month="1", data_source="DU"),
    dict(passengers="3.00", freight="30.00", mail="3.00", distance="40.00",
         unique_carrier_name=None, region="D", year="1990", month="10", data_source="DU"),
    dict(passengers="20.00", freight="200.00", mail="4.00", distance="900.00",
         unique_carrier_name="Acme Air, LLC", region="A", year="1990", month="2", data_source="IU"),
    dict(passengers="1.00", freight="10.00", mail="1.00", distance="800.00",
         unique_carrier_name="Acme Air, LLC", region="A", year="1990", month=None, data_source="IU"),
    dict(passengers="0.00", freight="5.00", mail="0.00", distance="700.00",
         unique_carrier_name="Cedar Air", region="I", year="1990", month="2", data_source="IF"),
]
HEADER_ROW = {c: c.upper() for c in MARKET_ROWS[0]}


@pytest.fixture(scope="module")
def mk(spark):
    return typed_market(market_df(spark, MARKET_ROWS + [HEADER_ROW]))


def test_monthly_and_total_traffic(mk):
    assert as_list(traffic.domestic_monthly_traffic(mk).collect()) == [
        ("1990-01", "Acme Air, LLC", 16.5, 100.0, 3.0), ("1990-10", None, 3.0, 30.0, 3.0)]
    assert as_list(traffic.domestic_monthly_traffic(mk, "Acme Air, LLC").collect()) == [
        ("1990-01", "Acme Air, LLC", 16.5, 100.0, 3.0)]
    assert as_list(traffic.domestic_monthly_traffic(mk, "acme air, llc").collect()) == []
    assert as_list(traffic.international_monthly_traffic(mk).collect()) == [
        ("1990-02", "Acme Air, LLC", 20.0, 200.0, 4.0)]
    assert as_list(traffic.domestic_total_traffic(mk).collect()) == [
        (None, 3.0, 30.0, 3.0), ("Acme Air, LLC", 16.5, 100.0, 3.0)]
    assert as_list(traffic.international_total_traffic(mk).collect()) == [
        ("Acme Air, LLC", 21.0, 210.0, 5.0)]


def test_traffic_one_scan_equals_reports(mk):
    got = traffic.carrier_traffic_reports_one_scan(mk).collect()
    expected = [("domestic_monthly_traffic",) + tuple(r)
                for r in traffic.domestic_monthly_traffic(mk).collect()]
    expected += [("international_monthly_traffic",) + tuple(r)
                 for r in traffic.international_monthly_traffic(mk).collect()]
    expected += [("domestic_total_traffic", None) + tuple(r)
                 for r in traffic.domestic_total_traffic(mk).collect()]
    expected += [("international_total_traffic", None) + tuple(r)
                 for r in traffic.international_total_traffic(mk).collect()]
    assert as_set(got) == as_set(expected)


def test_rejected_rows_name_every_failing_column(spark):
    raw = market_df(spark, MARKET_ROWS + [
        HEADER_ROW,
        dict(passengers="NaN", freight="1.00", mail="Infinity", distance="3.00", month="13",
             data_source="DU", year="1990"),
    ])
    got = as_set(traffic.market_rejected_rows(raw).select("reason").collect())
    assert got == as_set([("freight",), ("header",), ("passengers,mail,month",)])


def _lines_df(spark, rows, source="t100_market_1990.csv"):
    lines = [(i, source, market_line(trailing_comma=i % 2 == 0, **r)) for i, r in enumerate(rows)]
    lines.append((len(lines), source, ""))
    lines.append((len(lines), source, ",".join(f'"{c.upper()}"' for c in MARKET_ROWS[0])))
    return spark.createDataFrame(lines, LINES_SCHEMA)


INCOME_ROWS = [
    ("0.10", "Acme Air, LLC", "1990", "1"),
    ("0.20", "Acme Air, LLC", "1990", "1"),
    ("-5.25", "Acme Air, LLC", "1990", "2"),
    ("2.00", None, "1990", "2"),
    (None, "Birch Air", "1990", "3"),
    ("NET_INCOME", "UNIQUE_CARRIER_NAME", "YEAR", "QUARTER"),
]


@pytest.fixture(scope="module")
def inc(spark):
    return typed_income(income_df(spark, INCOME_ROWS))


def test_income_reports_are_exact(inc):
    assert as_list(income.net_income_by_quarter(inc).collect()) == [("1990-1", 0.3), ("1990-2", -3.25)]
    assert income.net_income_by_quarter(inc).first()["net_income"] == 0.3
    assert as_list(income.net_income_by_carrier(inc).collect()) == [
        (None, 2.0), ("Acme Air, LLC", -4.95)]
    assert as_list(income.carrier_net_income_by_quarter(inc, "Acme Air, LLC").collect()) == [
        ("1990-1", "Acme Air, LLC", 0.3), ("1990-2", "Acme Air, LLC", -5.25)]
    assert income.carrier_net_income_by_quarter(inc, "ACME AIR, LLC").count() == 0


def test_income_one_scan_and_reconcile(inc):
    got = income.net_income_reports_one_scan(inc, "Acme Air, LLC").collect()
    assert as_set(got) == as_set([
        ("net_income_by_quarter", "1990-1", None, 0.3), ("net_income_by_quarter", "1990-2", None, -3.25),
        ("net_income_by_carrier", None, None, 2.0), ("net_income_by_carrier", None, "Acme Air, LLC", -4.95),
        ("carrier_net_income_by_quarter", "1990-1", "Acme Air, LLC", 0.3),
        ("carrier_net_income_by_quarter", "1990-2", "Acme Air, LLC", -5.25)])
    checks = {r["check"]: r for r in income.reconcile_income_totals(inc, "Acme Air, LLC").collect()}
    assert checks["quarters_vs_carriers"]["holds"] is True
    assert str(checks["carrier_quarters_vs_total"]["left_value"]) == "-4.95"
    missing = {r["check"]: r for r in income.reconcile_income_totals(inc, "Nobody").collect()}
    assert missing["carrier_quarters_vs_total"]["right_value"] is None
    assert missing["carrier_quarters_vs_total"]["holds"] is False


def test_income_rejections(spark):
    raw = income_df(spark, INCOME_ROWS + [("1.005", "X", "19x0", "5"), (None, None, None, None)])
    got = as_set(income.income_rejected_rows(raw).select("net_income", "reason").collect())
    assert got == as_set([("NET_INCOME", "net_income,year,quarter"),
                          ("1.005", "net_income,year,quarter")])


def test_repeated_filings(spark):
    raw = income_df(spark, INCOME_ROWS + [("0.10", "Acme Air, LLC", "1990", "1"),
                                          ("1.00", "Acme Air, LLC", "1990", "1",
                                           "schedule_p12_amend_1995.csv")])
    rows = income.repeated_income_filings(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["filings"], r["identical_copies"], r["files"]) == (4, 1, 2)
    assert str(r["net_income"]) == "1.40"


def test_typed_tables_keep_every_non_header_row(spark, mk, inc):
    assert mk.count() == len(MARKET_ROWS)
    assert inc.count() == len(INCOME_ROWS) - 1
    assert mk.where(F.col("month").isNull()).count() == 1


def test_measure_join_equals_single_aggregate(mk):
    joined = traffic.carrier_monthly_traffic_by_measure(mk, "DU").collect()
    assert as_list(joined) == as_list(traffic.domestic_monthly_traffic(mk).collect())
    assert any(r["unique_carrier_name"] is None for r in joined)


def test_union_all_keeps_repeats(spark, mk):
    from contrail.operators.combine import union_all
    assert union_all([mk, mk, mk]).count() == 3 * mk.count()


def test_rollup_and_report_laws_hold_on_clean_traffic(spark):
    # whole-number, fully valid measures: the truncated roll-up equals the report,
    # and monthly rows add up to the all-years totals
    clean = [dict(r, passengers=str(int(float(r["passengers"]))) + ".00")
             for r in MARKET_ROWS if r["freight"] != "bad" and r["mail"] is not None
             and r["month"] is not None]
    mk = typed_market(market_df(spark, clean))
    totals = {r["data_source"]: r for r in traffic.reconcile_source_passenger_totals(mk).collect()}
    assert totals["DU"]["holds"] and totals["IU"]["holds"]
    assert totals["DU"]["rollup_passengers"] == 13
    assert all(r["holds"] for r in traffic.reconcile_carrier_monthly_totals(mk).collect())


def test_fractions_break_the_rollup_law(mk):
    du = [r for r in traffic.reconcile_source_passenger_totals(mk).collect() if r[0] == "DU"][0]
    # roll-up 10 + 5 + 7 + 3 = 25; the report keeps 16.5 + 3.0 (Birch has no valid mail)
    assert du["holds"] is False and du["difference"] == pytest.approx(19.5 - 25)


def test_results_do_not_depend_on_partitioning(fl_odd, mk, inc):
    for report, df in ((flights.flight_reports_one_scan, fl_odd),
                       (traffic.carrier_traffic_reports_one_scan, mk),
                       (income.net_income_reports_one_scan, inc)):
        one = as_set(report(df.coalesce(1)).collect())
        many = as_set(report(df.repartition(7)).collect())
        assert one == many
