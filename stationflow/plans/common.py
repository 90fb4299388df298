"""Shared inputs of the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators.ingest import parse_stations
from stationflow.session import tune_session
from stationflow.sources.events import events_station_view
from stationflow.sources.tables import load_table, table_path

MESSAGES = "station_messages"
SEED_ROWS = "station_csv_rows"
ARCHIVE = "station_archive"
EVENTS = "events"
LEVEL_TABLES = ("minmax_levels", "average_levels", "median_levels")

# The feed's windows: 10 minutes sliding by 5.
WINDOW_S, SLIDE_S = 600, 300


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log."""
    tune_session(spark)
    return load_table(spark, tables_dir, MESSAGES)


def messages_path(tables_dir: str) -> str:
    """Location of the message log table."""
    return table_path(tables_dir, MESSAGES)


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station rows of every parsable delivery in the log."""
    return parse_stations(messages(spark, tables_dir))


def seed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed CSV records as text rows (file_name, line_no and six fields)."""
    tune_session(spark)
    return load_table(spark, tables_dir, SEED_ROWS)


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Parquet archive of earlier runs."""
    tune_session(spark)
    return load_table(spark, tables_dir, ARCHIVE)


def event_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station table derived from the shared events table."""
    tune_session(spark)
    return events_station_view(load_table(spark, tables_dir, EVENTS))


def level_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the three warehouse metric tables."""
    tune_session(spark)
    return load_table(spark, tables_dir, name)
