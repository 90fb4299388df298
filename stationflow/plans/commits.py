"""Jobs over the end of the message log, whose rows carry the time of their commit."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators.commits import add_commits, late_rows, read_versions
from stationflow.plans.common import SLIDE_S, WINDOW_S
from stationflow.session import new_run_dir, tune_session
from stationflow.sources.tables import load_table

LATENESS_S = 4 * 3600
STATION_COLUMNS = ["id", "name", "address", "lon", "lat", "elevation"]


def committed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with commit times."""
    tune_session(spark)
    return load_table(spark, tables_dir, "station_log")


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that entered the log after their windows had closed, written to a table of their own."""
    late = late_rows(committed(spark, tables_dir), WINDOW_S, SLIDE_S, LATENESS_S)
    late = late.select("window_start", "window_end", "message_id", "arrival_ts", "commit_ts", *STATION_COLUMNS)
    path = os.path.join(new_run_dir(spark, "late-rows"), "late")
    late.write.parquet(path)
    return spark.read.schema(late.schema).parquet(path)


def window_level_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of every window as they stood after each commit that brought rows of it."""
    table_dir = new_run_dir(spark, "window-versions")
    add_commits(committed(spark, tables_dir), table_dir, WINDOW_S, SLIDE_S)
    return read_versions(spark, table_dir).select(
        "window_start", "window_end", "commit_ts", "superseded_ts", "row_count", "min_elevation", "max_elevation",
        "avg_elevation", "median", "true_median",
    )
