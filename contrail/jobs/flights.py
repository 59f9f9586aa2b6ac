"""Flight jobs over the `flight_records` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.typing import typed_flights
from contrail.plans import flights as plans
from contrail.sources.extracts import flight_records


def _flights(spark: SparkSession, extract_dir: str) -> DataFrame:
    return typed_flights(flight_records(spark, extract_dir))


def load_flight_records(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The typed flight table: delays and flag as doubles, all rows kept."""
    return _flights(spark, extract_dir)


def cancellations_by_date(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.cancellations_by_date(_flights(spark, extract_dir))


def cancellations_by_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.cancellations_by_state(_flights(spark, extract_dir))


def cancellation_rate_by_date(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.cancellation_rate_by_date(_flights(spark, extract_dir))


def cancellation_rate_by_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.cancellation_rate_by_state(_flights(spark, extract_dir))


def daily_delays(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.daily_delays(_flights(spark, extract_dir))


def flight_reports_one_scan(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.flight_reports_one_scan(_flights(spark, extract_dir))


def cancellations_by_date_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.cancellations_by_date_state(_flights(spark, extract_dir))


def delays_by_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.delays_by_state(_flights(spark, extract_dir))


def monthly_flight_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.monthly_flight_summary(_flights(spark, extract_dir))


def reconcile_cancellation_totals(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.reconcile_cancellation_totals(_flights(spark, extract_dir))


def flight_load_quality_by_file(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.flight_load_quality_by_file(flight_records(spark, extract_dir))


def late_flight_corrections(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.late_flight_corrections(_flights(spark, extract_dir))


def delay_anomaly_days(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.delay_anomaly_days(_flights(spark, extract_dir))


def approx_daily_delay_quantiles(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.approx_daily_delay_quantiles(_flights(spark, extract_dir))


def delays_by_carrier(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.delays_by_carrier(_flights(spark, extract_dir))


def cancellations_by_origin_airport(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.cancellations_by_origin_airport(_flights(spark, extract_dir))


def delays_by_day_of_week(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.delays_by_day_of_week(_flights(spark, extract_dir))


def on_time_share_by_carrier_month(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.on_time_share_by_carrier_month(_flights(spark, extract_dir))


def delays_and_cancellations_by_route(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.delays_and_cancellations_by_route(_flights(spark, extract_dir))


def cancellations_as_known_on(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.cancellations_as_known_on(_flights(spark, extract_dir))
