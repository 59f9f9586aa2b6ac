"""Hand-worked tables for punctuality, routes, passenger-miles and market shares."""

from __future__ import annotations

import pytest

from contrail.functions.values import to_number
from contrail.operators.typing import typed_flights, typed_market
from contrail.plans import analysis, flights
from tests.helpers import flights_df, market_df


def test_on_time_share_and_routes(spark):
    rows = [("2001-01-02", "Ohio", "1.00", "15.00", "0.00"), ("2001-01-03", "Ohio", "30.00", "16.00", "0.00"),
            ("2001-01-04", "Ohio", None, None, "1.00"), ("2001-02-01", "Ohio", "-5.00", "-9.00", None)]
    typed = typed_flights(flights_df(spark, rows))
    assert [tuple(r) for r in flights.on_time_share_by_carrier_month(typed).collect()] == [
        ("AA", "2001-01", 2, 1, 0.5), ("AA", "2001-02", 1, 1, 1.0)]
    (route,) = flights.delays_and_cancellations_by_route(typed).collect()
    assert tuple(route) == ("ORD", "LGA", 4, 1, pytest.approx(1 / 3), pytest.approx(26 / 3), pytest.approx(22 / 3))


def test_passenger_miles_and_pair_shares(spark):
    def row(name, a, b, passengers, distance="100.00"):
        return {"unique_carrier_name": name, "origin": a, "dest": b, "passengers": passengers,
                "distance": distance, "year": "1990", "month": "1", "data_source": "DU"}

    market = typed_market(market_df(spark, [
        row("A", "X", "Y", "30.00"), row("A", "Y", "X", "10.00", "50.00"), row("B", "X", "Y", "40.00", None),
        row(None, "X", "Y", "20.00"), row("C", "X", "Z", "0.00")]))
    assert [tuple(r) for r in analysis.passenger_miles_by_carrier_year(market).collect()] == [
        (None, 1990, 20.0, 2000.0, 100.0), ("A", 1990, 40.0, 3500.0, 87.5), ("C", 1990, 0.0, 0.0, None)]
    assert [tuple(r) for r in analysis.carrier_share_by_airport_pair_year(market).collect()] == [
        (1990, "X", "Y", "A", 40.0, 0.4), (1990, "X", "Y", "B", 40.0, 0.4), (1990, "X", "Z", "C", 0.0, None)]


def test_distinct_routes_stay_within_five_percent(spark):
    groups = spark.range(0, 2000).selectExpr("id AS g", "explode(sequence(1, 20 + cast(id % 80 AS int))) AS r")
    market = groups.selectExpr("'DU' AS data_source", "1990 AS year", "1 AS month", "cast(g AS string) AS unique_carrier_name",
                               "concat('O', g * 7 + r) AS origin", "concat('D', r) AS dest")
    for r in analysis.approx_distinct_routes_by_carrier_month(market).collect():
        exact = 20 + int(r["unique_carrier_name"]) % 80
        assert abs(r["routes"] - exact) <= 0.05 * exact


def test_number_with_final_line_feed_is_no_number(spark):
    rows = spark.createDataFrame([("5.00\n",), ("5.00",)], "v string")
    assert [r[0] for r in rows.select(to_number("v")).collect()] == [None, 5.0]
    assert [r[0] for r in rows.select(to_number(rows["v"])).collect()] == [None, 5.0]
