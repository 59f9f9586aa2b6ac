"""Model jobs: cancellation risk over flights, passenger forecasts over market traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.typing import typed_flights, typed_market
from contrail.plans import models as plans
from contrail.sources.extracts import flight_records, market_records


def cancellation_risk_model(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.cancellation_risk_model(typed_flights(flight_records(spark, extract_dir)))


def monthly_passenger_forecast(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.monthly_passenger_forecast(typed_market(market_records(spark, extract_dir)))
