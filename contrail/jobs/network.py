"""Airport network jobs over the `t100_market` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.typing import typed_market
from contrail.plans import network as plans
from contrail.sources.extracts import market_records


def airport_network_components(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.airport_network_components(typed_market(market_records(spark, extract_dir)))


def airport_passenger_rank(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.airport_passenger_rank(typed_market(market_records(spark, extract_dir)))


def closed_triangles_by_airport(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.closed_triangles_by_airport(typed_market(market_records(spark, extract_dir)))


def airport_core_levels(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.airport_core_levels(typed_market(market_records(spark, extract_dir)))
