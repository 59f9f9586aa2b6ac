"""Carrier jobs that combine several extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.typing import typed_flights, typed_income, typed_market
from contrail.plans import carriers as plans
from contrail.sources.extracts import flight_legs, flight_records, income_records, market_records, segment_records


def load_factor_by_carrier_month(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.load_factor_by_carrier_month(segment_records(spark, extract_dir))


def routes_started_and_dropped_by_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.routes_started_and_dropped_by_year(typed_market(market_records(spark, extract_dir)))


def carrier_year_scorecard(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.carrier_year_scorecard(typed_market(market_records(spark, extract_dir)), typed_income(income_records(spark, extract_dir)),
                                        typed_flights(flight_records(spark, extract_dir)))


def carrier_name_crosswalk(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.carrier_name_crosswalk(typed_market(market_records(spark, extract_dir)), income_records(spark, extract_dir))


def carriers_not_outdone(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.carriers_not_outdone(typed_market(market_records(spark, extract_dir)), typed_income(income_records(spark, extract_dir)),
                                      typed_flights(flight_records(spark, extract_dir)))


def passenger_hours_lost_by_carrier_month(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.passenger_hours_lost_by_carrier_month(flight_legs(spark, extract_dir), segment_records(spark, extract_dir))
