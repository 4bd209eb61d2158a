"""Queries for the model tables. ``folder`` contains either raw source files or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.model import facts
from stormledger.model.access import open_model


def build_municipality_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reference municipalities, plus an unknown member for missing or unlisted ones."""
    return open_model(spark, folder).municipalities


def build_cause_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return all interruption causes as a four-level hierarchy, plus an unknown member."""
    return open_model(spark, folder).causes


def build_network_set_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return each network set with its latest name and size, plus an unknown member."""
    return open_model(spark, folder).network_sets


def first_call_per_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest call per occurrence, so interruptions can join without fan-out."""
    return facts.first_calls(open_model(spark, folder).staged_calls)


def build_occurrence_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per occurrence with a call and an interruption, and per unmatched interruption."""
    return open_model(spark, folder).occurrences()


def build_station_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per weather station and year, with that year's name and coordinates."""
    return open_model(spark, folder).stations


def build_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return rain, gusts and temperatures per station and local day. Gaps are null, not zero."""
    return open_model(spark, folder).daily_weather


def link_nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three nearest stations per municipality and year, with their distances."""
    return open_model(spark, folder).station_links
