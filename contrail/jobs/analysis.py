"""Carrier analysis jobs over the market (and income) extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.typing import typed_income, typed_market
from contrail.plans import analysis as plans
from contrail.sources.extracts import income_records, market_records


def _market(spark: SparkSession, extract_dir: str) -> DataFrame:
    return typed_market(market_records(spark, extract_dir))


def carrier_passenger_share_by_month(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.carrier_passenger_share_by_month(_market(spark, extract_dir))


def top_carriers_by_passengers_per_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.top_carriers_by_passengers_per_year(_market(spark, extract_dir))


def passenger_growth_by_carrier_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.passenger_growth_by_carrier_year(_market(spark, extract_dir))


def income_per_passenger_by_carrier_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    income = typed_income(income_records(spark, extract_dir))
    return plans.income_per_passenger_by_carrier_year(_market(spark, extract_dir), income)


def carrier_activity_span(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.carrier_activity_span(_market(spark, extract_dir))


def freight_mail_by_region_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.freight_mail_by_region_year(_market(spark, extract_dir))


def busiest_airport_pairs_by_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.busiest_airport_pairs_by_year(_market(spark, extract_dir))


def cargo_carriers_by_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.cargo_carriers_by_year(_market(spark, extract_dir))


def approx_distinct_routes_by_carrier_month(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.approx_distinct_routes_by_carrier_month(_market(spark, extract_dir))


def approx_monthly_passengers_from_sample(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.approx_monthly_passengers_from_sample(_market(spark, extract_dir))


def carrier_concentration_by_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.carrier_concentration_by_year(_market(spark, extract_dir))


def international_passengers_by_country_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.international_passengers_by_country_year(_market(spark, extract_dir))


def passenger_miles_by_carrier_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.passenger_miles_by_carrier_year(_market(spark, extract_dir))


def carrier_share_by_airport_pair_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.carrier_share_by_airport_pair_year(_market(spark, extract_dir))
