"""The feed's per-window outputs: three metric tables and the row archive.

Every output carries ``window_start`` and ``window_end`` (the 12-hour text
stamp alone cannot tell two windows twelve hours apart) and is partitioned by
``window_date``, the UTC date of the window start.  The unit of a re-run is a
day: the windows that start on it are computed from the log and take the place
of what the outputs held for it, after a failure between outputs or not.  Other
days are not touched.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.stamps import utc_wall_clock, write_stamp
from stationflow.operators.windows import assign_windows
from stationflow.sinks.files import read_back, replace_partitions

_WINDOW_KEYS = [
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("window_date", T.DateType()),
]
MINMAX_OUTPUT = T.StructType([
    T.StructField("min_elevation", T.IntegerType()), T.StructField("max_elevation", T.IntegerType()),
    T.StructField("timestamp", T.StringType()), *_WINDOW_KEYS,
])
AVERAGE_OUTPUT = T.StructType([
    T.StructField("avg_elevation", T.DoubleType()), T.StructField("timestamp", T.StringType()), *_WINDOW_KEYS,
])
MEDIAN_OUTPUT = T.StructType([
    T.StructField("median", T.DoubleType()), T.StructField("timestamp", T.StringType()), *_WINDOW_KEYS,
])

MINMAX_DIR, AVERAGE_DIR, MEDIAN_DIR, ARCHIVE_DIR = "minmax_levels", "average_levels", "median_levels", "archive"


def window_date(col: str = "window_start"):
    """UTC date of a window's start: the partition of every per-window output."""
    return F.to_date(utc_wall_clock(F.col(col)))


def archive_window_rows(stations: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Each station row once per window containing it, stamped with that window's end."""
    rows = stations.select("id", "name", "address", "lon", "lat", "elevation", "arrival_ts")
    windowed = assign_windows(rows, "arrival_ts", length_s, slide_s).drop("arrival_ts")
    return windowed.withColumn("timestamp", write_stamp(F.col("window_end")))


def write_archive(archived: DataFrame, path: str, days: Sequence[date] | None = None) -> None:
    """Put the rows of windows that start on ``days`` (None: on days with rows) in place of those archived."""
    replace_partitions(archived.withColumn("window_date", window_date()), path, "window_date", days)


def write_window_outputs(
    stations: DataFrame, out_dir: str, length_s: int, slide_s: int, days: Sequence[date] | None = None
) -> None:
    """Archive every window's rows, then write its three metric rows.

    ``days`` limits the run to windows that start on these UTC dates; ``stations``
    must hold all rows of such windows and may hold more.  Without ``days`` the
    run covers the days on which ``stations`` has windows; no other day is touched.
    The metrics are computed from the archive just
    written (three of its columns), so the log is parsed once and the four outputs
    agree by construction.  Null medians are skipped, as a window with one row has
    no median; a median that becomes null in a re-run goes.
    """
    from stationflow.operators.metrics import group_metrics
    from stationflow.session import stage_table, tasks_for

    if days is not None and not days:
        return
    archive_path = os.path.join(out_dir, ARCHIVE_DIR)
    span = Observation()
    archived = archive_window_rows(stations, length_s, slide_s)
    first, last = F.min(window_date()).alias("first"), F.max(window_date()).alias("last")
    archived = archived.observe(span, F.count(F.lit(1)).alias("rows"), first, last)
    write_archive(archived, archive_path, days)
    schema = archived.withColumn("window_date", window_date()).schema
    written = read_back(stations.sparkSession, archive_path, schema)
    if days is None:
        written = written.where(F.col("window_date").between(F.lit(span.get["first"]), F.lit(span.get["last"])))
    else:
        written = written.where(F.col("window_date").isin(list(days)))
    with tasks_for(stations.sparkSession, span.get["rows"]):
        metrics = group_metrics(written.select("window_start", "window_end", "id", "elevation"), ["window_start", "window_end"])
        metrics = stage_table(metrics.withColumn("timestamp", write_stamp(F.col("window_end"))), "window-metrics")
    for name, rows in metric_tables(metrics.withColumn("window_date", window_date())).items():
        replace_partitions(rows, os.path.join(out_dir, name), "window_date", days)


def metric_tables(metrics: DataFrame) -> dict[str, DataFrame]:
    """The rows that window metrics add to each of the three level tables; null medians add none."""
    keys = [c for c in ("timestamp", "window_start", "window_end", "window_date") if c in metrics.columns]
    return {
        MINMAX_DIR: metrics.select("min_elevation", "max_elevation", *keys),
        AVERAGE_DIR: metrics.select("avg_elevation", *keys),
        MEDIAN_DIR: metrics.where(F.col("median").isNotNull()).select("median", *keys),
    }


def read_window_outputs(spark, out_dir: str) -> DataFrame:
    """One row per window with the values written to the three metric outputs."""
    keys = ["window_start", "window_end"]
    mm = read_back(spark, os.path.join(out_dir, MINMAX_DIR), MINMAX_OUTPUT).drop("window_date")
    av = read_back(spark, os.path.join(out_dir, AVERAGE_DIR), AVERAGE_OUTPUT).drop("window_date", "timestamp")
    md = read_back(spark, os.path.join(out_dir, MEDIAN_DIR), MEDIAN_OUTPUT).drop("window_date", "timestamp")
    return (
        mm.join(av, keys, "left")
        .join(md, keys, "left")
        .select("window_start", "window_end", "min_elevation", "max_elevation", "avg_elevation", "median",
                "timestamp")
    )
