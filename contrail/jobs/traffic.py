"""Market traffic jobs over the `t100_market` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.typing import typed_market
from contrail.plans import traffic as plans
from contrail.sources.extracts import market_records

# Carrier reported by the one-carrier jobs when no other is named.
DEFAULT_CARRIER = plans.DEFAULT_CARRIER


def _market(spark: SparkSession, extract_dir: str) -> DataFrame:
    return typed_market(market_records(spark, extract_dir))


def load_market_table(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Typed market rows, header rows dropped; write with `write_market_table`."""
    return _market(spark, extract_dir)


def domestic_monthly_traffic(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.domestic_monthly_traffic(_market(spark, extract_dir))


def domestic_monthly_traffic_for_carrier(spark: SparkSession, extract_dir: str,
                                         carrier: str = DEFAULT_CARRIER) -> DataFrame:
    return plans.domestic_monthly_traffic(_market(spark, extract_dir), carrier)


def international_monthly_traffic(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.international_monthly_traffic(_market(spark, extract_dir))


def international_monthly_traffic_for_carrier(spark: SparkSession, extract_dir: str,
                                              carrier: str = DEFAULT_CARRIER) -> DataFrame:
    return plans.international_monthly_traffic(_market(spark, extract_dir), carrier)


def domestic_total_traffic(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.domestic_total_traffic(_market(spark, extract_dir))


def international_total_traffic(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.international_total_traffic(_market(spark, extract_dir))


def carrier_monthly_traffic(spark: SparkSession, extract_dir: str, source: str = "DF",
                            carrier: str | None = None) -> DataFrame:
    return plans.carrier_monthly_traffic(_market(spark, extract_dir), source, carrier)


def carrier_traffic_reports_one_scan(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.carrier_traffic_reports_one_scan(_market(spark, extract_dir))


def traffic_by_source_month(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.traffic_by_source_month(_market(spark, extract_dir))


def market_rejected_rows(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.market_rejected_rows(market_records(spark, extract_dir))


def market_load_quality_by_file(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.market_load_quality_by_file(market_records(spark, extract_dir))


def dedupe_market_rows(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.dedupe_market_rows(market_records(spark, extract_dir))


def market_file_year_mismatch(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.market_file_year_mismatch(market_records(spark, extract_dir))


def read_market_years(spark: SparkSession, extract_dir: str, start: int = 1995,
                      stop: int = 2005) -> DataFrame:
    rows = plans.select_market_years(market_records(spark, extract_dir), start, stop)
    return plans.columns_first(rows, plans.YEAR_FILES_LEAD)


def reconcile_source_passenger_totals(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.reconcile_source_passenger_totals(_market(spark, extract_dir))


def reconcile_carrier_monthly_totals(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.reconcile_carrier_monthly_totals(_market(spark, extract_dir))


def combine_measures(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Domestic monthly traffic from three per-measure aggregates joined on their keys."""
    return plans.carrier_monthly_traffic_by_measure(_market(spark, extract_dir), plans.DOMESTIC)
