"""Metric jobs over stations derived from the shared ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.text import encode_payload
from stationflow.operators.ingest import parse_stations
from stationflow.operators.metrics import whole_table_metrics, window_metrics
from stationflow.plans.common import event_stations


def events_station_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with arrival times derived from the shared events table (stand-in input for the metric jobs)."""
    return event_stations(spark, tables_dir)


def events_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour windows sliding by 30 minutes over the events-derived stations."""
    rows = event_stations(spark, tables_dir).where(F.col("elevation").isNotNull())
    return window_metrics(rows, 3600, 1800)


def events_tumbling_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling one-hour windows over the events-derived stations."""
    rows = event_stations(spark, tables_dir).where(F.col("elevation").isNotNull())
    return window_metrics(rows, 3600, 3600)


def events_positional_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table metrics, positional median included, over the events-derived stations."""
    return whole_table_metrics(event_stations(spark, tables_dir))


def wire_ready_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View rows that the wire format carries intact: no nulls, no quote or comma in the name."""
    view = event_stations(spark, tables_dir).dropna()
    return view.where(~F.col("name").contains('"') & ~F.col("name").contains(","))


def station_payloads(stations: DataFrame) -> DataFrame:
    """Stations as wire payloads (numbers in their canonical text form), arrival time kept."""
    value = encode_payload(
        F.col("id").cast("string"), F.col("name"), F.col("address"),
        F.col("lon").cast("string"), F.col("lat").cast("string"), F.col("elevation").cast("string"),
    )
    return stations.select(F.col("id").alias("_view_id"), value.alias("value"), "arrival_ts")


def events_payload_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the events-derived stations as payloads and parse them back."""
    payloads = station_payloads(wire_ready_stations(spark, tables_dir))
    return parse_stations(payloads, ("arrival_ts",)).select(
        "id", "name", "address", "lon", "lat", "elevation", "arrival_ts"
    )


# DuckDB statements of the events jobs, over a view named ``events``.
EVENTS_STATION_VIEW_SQL = """
SELECT CAST(event_id AS INTEGER) AS id, event_type AS name,
       'Unit ' || CAST(user_id AS VARCHAR) || ', Zone ' || CAST(user_id % 7 AS VARCHAR) AS address,
       CAST(user_id % 1440 AS DOUBLE) / 4 - 180 AS lon,
       CAST(event_id % 720 AS DOUBLE) / 4 - 90 AS lat,
       CAST(FLOOR(value) AS INTEGER) AS elevation,
       CAST(ts AS TIMESTAMP) AS arrival_ts
FROM events
WHERE event_id IS NULL OR event_id BETWEEN -2147483648 AND 2147483647
"""


def _events_windows_sql(length_s: int, slide_s: int) -> str:
    return f"""
WITH v AS (
  SELECT CAST(event_id AS INTEGER) AS id, CAST(FLOOR(value) AS INTEGER) AS elevation,
         epoch_us(CAST(ts AS TIMESTAMP)) AS t
  FROM events
  WHERE event_id BETWEEN -2147483648 AND 2147483647 AND value IS NOT NULL AND ts IS NOT NULL
), w AS (
  SELECT id, elevation, (floor(t / {slide_s * 1_000_000}) - k) * {slide_s * 1_000_000} AS ws
  FROM v, range({length_s // slide_s}) AS r(k)
), r AS (
  SELECT ws, elevation,
         row_number() OVER (PARTITION BY ws ORDER BY id, elevation) AS rn,
         count(*) OVER (PARTITION BY ws) AS n
  FROM w
)
SELECT make_timestamp(CAST(ws AS BIGINT)) AS window_start,
       make_timestamp(CAST(ws AS BIGINT) + {length_s * 1_000_000}) AS window_end,
       n AS row_count, min(elevation) AS min_elevation, max(elevation) AS max_elevation,
       avg(elevation) AS avg_elevation,
       CASE WHEN n < 2 THEN NULL
            WHEN n % 2 = 0 THEN (max(CASE WHEN rn = n // 2 THEN elevation END)
                                 + max(CASE WHEN rn = n // 2 + 1 THEN elevation END)) / 2.0
            ELSE CAST(max(CASE WHEN rn = n // 2 THEN elevation END) AS DOUBLE) END AS median,
       CAST(quantile_cont(elevation, 0.5) AS DOUBLE) AS true_median
FROM r GROUP BY ws, n
"""


EVENTS_WINDOW_METRICS_SQL = _events_windows_sql(3600, 1800)
EVENTS_TUMBLING_METRICS_SQL = _events_windows_sql(3600, 3600)

EVENTS_POSITIONAL_MEDIAN_SQL = """
WITH v AS (
  SELECT CAST(event_id AS INTEGER) AS id, CAST(FLOOR(value) AS INTEGER) AS elevation
  FROM events WHERE event_id BETWEEN -2147483648 AND 2147483647 AND value IS NOT NULL
), r AS (
  SELECT elevation, row_number() OVER (ORDER BY id, elevation) AS rn, count(*) OVER () AS n FROM v
), agg AS (
  SELECT count(*) AS row_count, min(elevation) AS min_elevation, max(elevation) AS max_elevation,
         avg(elevation) AS avg_elevation, max(n) AS n,
         max(CASE WHEN rn = n // 2 THEN elevation END) AS lo,
         max(CASE WHEN rn = n // 2 + 1 THEN elevation END) AS hi,
         CAST(quantile_cont(elevation, 0.5) AS DOUBLE) AS true_median
  FROM r
)
SELECT row_count, min_elevation, max_elevation, avg_elevation,
       CASE WHEN row_count < 2 THEN NULL WHEN row_count % 2 = 0 THEN (lo + hi) / 2.0
            ELSE CAST(lo AS DOUBLE) END AS median,
       true_median
FROM agg
"""
