"""Timetable jobs over the `flight_legs` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import schedule as plans
from contrail.sources.extracts import flight_legs


def earliest_arrival_by_airport_pair(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.earliest_arrival_by_airport_pair(flight_legs(spark, extract_dir))


def aircraft_rotations(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.aircraft_rotations(flight_legs(spark, extract_dir))


def peak_aircraft_on_ground(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.peak_aircraft_on_ground(flight_legs(spark, extract_dir))
