"""Laws between reports, and approximate reports against brute force, on the tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from contrail.jobs import analysis, flights, income, traffic
from contrail.operators.typing import typed_flights, typed_market
from contrail.plans import flights as fplans
from contrail.plans import traffic as tplans
from contrail.sources.extracts import flight_records, market_records
from tests.helpers import as_set


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_date_and_state_cancellations_share_totals(spark, sf):
    by_date = flights.cancellations_by_date(spark, sf).agg(F.sum("cancellations")).first()[0]
    by_state = flights.cancellations_by_state(spark, sf).agg(F.sum("cancellations")).first()[0]
    assert by_date == by_state
    assert flights.reconcile_cancellation_totals(spark, sf).first()["holds"] is True


def test_rate_times_valid_flags_is_cancellations(spark, sf):
    for r in flights.cancellations_by_date_state(spark, sf).collect():
        if r.flights:
            assert r.cancellation_rate * r.flights == pytest.approx(r.cancellations)


def test_state_sums_give_daily_counts(spark, sf):
    per_pair = flights.cancellations_by_date_state(spark, sf).groupBy("fl_date").agg(
        F.sum("cancellations").alias("c"))
    assert as_set(per_pair.collect()) == as_set(flights.cancellations_by_date(spark, sf).collect())


def test_one_scan_reports_equal_their_parts(spark, sf):
    fl = typed_flights(flight_records(spark, sf))
    one = fplans.flight_reports_one_scan(fl)
    for name in ("cancellations_by_date", "cancellation_rate_by_date"):
        part = one.where(F.col("report") == name).select("key_date", "value1")
        assert as_set(part.collect()) == as_set(
            getattr(fplans, name)(fl).select("fl_date", F.col(fplans_col(name)).cast("double")).collect())
    mk = typed_market(market_records(spark, sf))
    one = tplans.carrier_traffic_reports_one_scan(mk)
    part = one.where(F.col("report") == "domestic_monthly_traffic").drop("report")
    assert as_set(part.collect()) == as_set(tplans.domestic_monthly_traffic(mk).collect())


def fplans_col(name):
    return "cancellations" if name.startswith("cancellations") else "cancellation_rate"


def test_one_carrier_rows_are_rows_of_the_full_report(spark, sf):
    full = traffic.domestic_monthly_traffic(spark, sf).where(
        F.col("unique_carrier_name") == traffic.DEFAULT_CARRIER)
    assert as_set(full.collect()) == as_set(
        traffic.domestic_monthly_traffic_for_carrier(spark, sf).collect())


def test_income_laws(spark, sf):
    q = income.net_income_by_quarter(spark, sf).agg(F.sum("net_income")).first()[0]
    c = income.net_income_by_carrier(spark, sf).agg(F.sum("net_income")).first()[0]
    assert q == pytest.approx(c, rel=1e-12)
    assert all(r.holds for r in income.reconcile_income_totals(spark, sf).collect())


def test_year_ranges_add_up(spark, sf):
    a = traffic.read_market_years(spark, sf, 1995, 2000).count()
    b = traffic.read_market_years(spark, sf, 2000, 2005).count()
    assert a + b == traffic.read_market_years(spark, sf, 1995, 2005).count()
    with pytest.raises(FileNotFoundError):
        traffic.read_market_years(spark, sf, 1985, 1995)


def test_approx_quantiles_within_rank_error(spark, sf):
    got = {r.fl_date: r for r in flights.approx_daily_delay_quantiles(spark, sf).collect()}
    path = f"{sf}/flight_records.parquet"
    values = duckdb.sql(f"""
        SELECT fl_date, list(CAST(dep_delay AS DOUBLE) ORDER BY CAST(dep_delay AS DOUBLE)) FROM '{path}'
        WHERE regexp_full_match(dep_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') GROUP BY 1""").fetchall()
    assert len(values) == len(got)
    for day, xs in values:
        n = len(xs)
        row = got[day]
        assert row.flights == n
        for q, v in ((0.5, row.p50_dep_delay), (0.9, row.p90_dep_delay)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_routes_close_to_exact(spark, sf):
    got = {(r.period, r.unique_carrier_name): r.routes
           for r in analysis.approx_distinct_routes_by_carrier_month(spark, sf).collect()}
    mk = typed_market(market_records(spark, sf))
    exact = (mk.where(F.col("data_source").isin("DU", "IU") & F.col("year").isNotNull()
                      & F.col("month").isNotNull() & F.col("unique_carrier_name").isNotNull()
                      & F.col("origin").isNotNull() & F.col("dest").isNotNull())
             .groupBy(tplans._period().alias("period"), "unique_carrier_name")
             .agg(F.count_distinct("origin", "dest").alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        est = got[(r.period, r.unique_carrier_name)]
        assert abs(est - r.n) <= (1 if r.n < 20 else 0.05 * r.n)


def test_sample_estimate_is_scaled_sample(spark, sf):
    est = analysis.approx_monthly_passengers_from_sample(spark, sf)
    sampled = est.agg(F.sum("sampled_rows")).first()[0]
    mk = typed_market(market_records(spark, sf))
    total_rows = mk.where((F.col("data_source") == "DU") & F.col("year").isNotNull()
                          & F.col("month").isNotNull() & F.col("passengers").isNotNull()).count()
    assert 0.07 * total_rows < sampled < 0.13 * total_rows
    exact = (mk.where((F.col("data_source") == "DU") & F.col("year").isNotNull()
                      & F.col("month").isNotNull()).agg(F.sum("passengers")).first()[0])
    estimated, se = est.agg(F.sum("estimated_passengers"),
                            F.sqrt(F.sum(F.col("standard_error") ** 2))).first()
    assert abs(estimated - exact) < 4 * se
