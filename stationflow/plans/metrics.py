"""Elevation metric jobs over the parsed message log and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.stamps import write_stamp
from stationflow.operators import reports
from stationflow.operators.deliveries import first_delivered_levels
from stationflow.operators.metrics import group_metrics, whole_table_metrics, window_metrics
from stationflow.operators.ranking import (
    RANK,
    number_rows,
    tuple_counts,
    values_at_ranks,
)
from stationflow.plans.common import SLIDE_S, WINDOW_S, archive, messages, parsed
from stationflow.session import stage_table


def stamped(metrics: DataFrame) -> DataFrame:
    """Add ``timestamp``: window_end as the feed's 12-hour text stamp."""
    return metrics.withColumn("timestamp", write_stamp(F.col("window_end")))


def window_level_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, mean, positional and true median elevation per 10-minute
    arrival window sliding by 5 minutes, stamped with the window end."""
    return stamped(window_metrics(parsed(spark, tables_dir), WINDOW_S, SLIDE_S))


def tumbling_level_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same metrics per non-overlapping 10-minute arrival window."""
    return stamped(window_metrics(parsed(spark, tables_dir), WINDOW_S, WINDOW_S))


def hourly_level_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same metrics per one-hour arrival window sliding by 30 minutes."""
    return stamped(window_metrics(parsed(spark, tables_dir), 3600, 1800))


def dedup_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window metrics counting each queue message once (first arrival)."""
    return stamped(window_metrics(first_delivered_levels(messages(spark, tables_dir)), WINDOW_S, SLIDE_S))


def publish_time_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window metrics on publish time, each message once: independent of delivery delays."""
    rows = first_delivered_levels(messages(spark, tables_dir))
    return window_metrics(rows, WINDOW_S, SLIDE_S, ts_col="publish_ts")


def station_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max and mean elevation per window and station id."""
    return reports.station_window_metrics(parsed(spark, tables_dir), WINDOW_S, SLIDE_S)


def station_elevation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station id: count, min, max, mean, positional median (by elevation) and true median."""
    return group_metrics(parsed(spark, tables_dir), ["id"], order_cols=["elevation"])


def archive_stamp_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics recomputed from the Parquet archive, one row per write stamp."""
    return group_metrics(archive(spark, tables_dir), ["timestamp"])


def min_max_elevation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest elevation over every parsed delivery."""
    return reports.min_max(parsed(spark, tables_dir))


def average_elevation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean elevation over every parsed delivery, duplicates and zero fills counted."""
    return reports.average(parsed(spark, tables_dir))


def count_station_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of parsed deliveries: the count that locates the middle for the median."""
    return reports.row_count(parsed(spark, tables_dir))


def positional_median_elevation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's positional median over every parsed row, in (id, elevation) order."""
    return whole_table_metrics(parsed(spark, tables_dir)).select("median")


def true_median_elevation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ordinary median elevation over every parsed delivery."""
    return reports.true_median(parsed(spark, tables_dir))


def whole_feed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All metrics in one row over every parsed delivery."""
    return whole_table_metrics(parsed(spark, tables_dir))


def row_index_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed row numbered 1..n in (id, elevation) order, with no single-task sort."""
    rows = parsed(spark, tables_dir).select("id", "elevation")
    return number_rows(rows, [], ["id", "elevation"]).select("id", "elevation", "row_index")


def value_at_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elevation at ranks 1, floor(n/2), floor(n/2)+1 and n of the (id, elevation) order."""
    counts = stage_table(tuple_counts(parsed(spark, tables_dir), [], ["id", "elevation"]), "tuple-counts")

    def ranks(total):
        """First, the two middle and the last rank of n rows."""
        h = F.floor(total / 2)
        return [F.lit(1).cast("long"), h, h + 1, total]

    hits = values_at_ranks(counts, [], ["id", "elevation"], "elevation", ranks)
    return hits.select(F.col(RANK).cast("long").alias("rank"), "elevation")


def window_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and distinct station ids per 10-minute window sliding by 5."""
    return reports.window_station_counts(parsed(spark, tables_dir), WINDOW_S, SLIDE_S)


def empty_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows between the first and last busy window that hold no parsed row (such as an outage)."""
    return reports.empty_windows(parsed(spark, tables_dir), WINDOW_S, SLIDE_S)


def preview_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 500 parsed rows of each window, in a fixed order, numbered from 1."""
    return reports.preview_window_rows(parsed(spark, tables_dir), WINDOW_S, SLIDE_S)


def top_stations_by_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten station ids with the most parsed rows, ranked."""
    return reports.top_stations(parsed(spark, tables_dir))


def elevation_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows per 100-metre elevation bucket."""
    return reports.elevation_histogram(parsed(spark, tables_dir))


# DuckDB statement of the archive job, over a view named ``station_archive``.
ARCHIVE_STAMP_METRICS_SQL = """
WITH r AS (
  SELECT timestamp, elevation,
         row_number() OVER (PARTITION BY timestamp ORDER BY id, elevation) AS rn,
         count(*) OVER (PARTITION BY timestamp) AS n
  FROM station_archive
)
SELECT timestamp, n AS row_count, min(elevation) AS min_elevation, max(elevation) AS max_elevation,
       avg(elevation) AS avg_elevation,
       CASE WHEN n < 2 THEN NULL
            WHEN n % 2 = 0 THEN (max(CASE WHEN rn = n // 2 THEN elevation END)
                                 + max(CASE WHEN rn = n // 2 + 1 THEN elevation END)) / 2.0
            ELSE CAST(max(CASE WHEN rn = n // 2 THEN elevation END) AS DOUBLE) END AS median,
       CAST(quantile_cont(elevation, 0.5) AS DOUBLE) AS true_median
FROM r GROUP BY timestamp, n
"""
