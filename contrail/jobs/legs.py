"""Jobs over the `flight_legs` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import legs as plans
from contrail.sources.extracts import flight_legs


def delays_by_departure_hour(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.delays_by_departure_hour(flight_legs(spark, extract_dir))


def inherited_delay_by_carrier_month(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.inherited_delay_by_carrier_month(flight_legs(spark, extract_dir))


def missed_connections_by_airport(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.missed_connections_by_airport(flight_legs(spark, extract_dir))


def knock_on_delay_by_root_airport(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.knock_on_delay_by_root_airport(flight_legs(spark, extract_dir))
