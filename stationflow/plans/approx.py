"""Approximate aggregates over the parsed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import approx
from stationflow.plans.common import SLIDE_S, WINDOW_S, parsed


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct station ids over the parsed feed (HLL sketch; exact for small counts)."""
    return approx.approx_distinct_stations(parsed(spark, tables_dir))


def approx_window_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and estimated distinct station ids per 10-minute window sliding by 5 (HLL per window)."""
    return approx.approx_window_station_count(parsed(spark, tables_dir), WINDOW_S, SLIDE_S)


def approx_elevation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elevation at the 1, 5, 25, 50, 75, 95 and 99 percent quantiles of the parsed feed."""
    return approx.elevation_quantiles(parsed(spark, tables_dir))


def approx_heavy_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids holding at least one percent of the parsed rows, with their row counts."""
    return approx.heavy_stations(parsed(spark, tables_dir))


def approx_window_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ordinary median elevation per window, for windows too large to rank exactly."""
    return approx.approx_window_median(parsed(spark, tables_dir), WINDOW_S, SLIDE_S)
