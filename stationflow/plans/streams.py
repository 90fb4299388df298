"""The continuous jobs, run over the message log until it is fully read.

Each job starts a Structured Streaming query with its own checkpoint and
output below a fresh run folder, processes everything available, stops, and
returns what it wrote.  For a continuous run, call the functions in
``stationflow.streaming`` with a processing-time trigger and
``streaming.runner.run_for``.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.operators.feed import archive_replay_log
from stationflow.operators.ingest import parse_stations
from stationflow.operators.metrics import group_metrics
from stationflow.plans.common import EVENTS, archive, messages_path
from stationflow.session import new_run_dir, tune_session
from stationflow.sources.events import events_station_view
from stationflow.sources.message_log import read_queue_stream, stream_message_log, streamable_path
from stationflow.sources.tables import table_path
from stationflow.streaming.ingest import read_table, start_ingest
from stationflow.streaming.previews import read_previews, start_window_previews
from stationflow.streaming.runner import run_for
from stationflow.streaming.window_metrics import (
    read_level_tables,
    read_open_windows,
    read_window_metrics,
    start_level_tables,
    start_window_metrics,
)

# How far an arrival may lie behind the newest one and still count in its windows.
LATENESS_S = 4 * 3600


def stations_in_time(spark: SparkSession, log_dir: str, batch_bytes: int = 16 << 30) -> DataFrame:
    """The log as a stream of stations, with the watermark that closes windows.

    The watermark is set before parsing, as time moves on with every delivery,
    readable or not.
    """
    log = stream_message_log(spark, log_dir, batch_bytes)
    return parse_stations(log.withWatermark("arrival_ts", f"{LATENESS_S} seconds"))


def _paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_run_dir(spark, label)
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


def stream_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window metrics as a stream: each window emitted once, four hours after it closes."""
    tune_session(spark)
    out, ckpt = _paths(spark, "stream-window-metrics")
    stations = stations_in_time(spark, messages_path(tables_dir))
    run_for([start_window_metrics(stations, out, ckpt, 600, 300)], 0)
    return read_window_metrics(spark, out)


def open_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the windows that the stopped metric stream still holds, from its state."""
    tune_session(spark)
    out, ckpt = _paths(spark, "open-windows")
    stations = stations_in_time(spark, messages_path(tables_dir))
    run_for([start_window_metrics(stations, out, ckpt, 600, 300)], 0)
    return read_open_windows(spark, ckpt)


def stream_window_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 500 rows of each window, shown as it closes while the log is streamed commit by commit."""
    tune_session(spark)
    out, ckpt = _paths(spark, "window-previews")
    path = table_path(tables_dir, "station_log")
    log = stream_message_log(spark, path, schema=schemas.COMMITTED_LOG)
    run_for([start_window_previews(log, out, ckpt, 600, 300, 4 * 3600)], 0)
    return read_previews(spark, out)


def events_stream_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events-derived flagship as an append-mode stream with zero lateness."""
    tune_session(spark)
    out, ckpt = _paths(spark, "events-stream")
    path = table_path(tables_dir, EVENTS)
    events = spark.readStream.schema(spark.read.parquet(path).schema).parquet(streamable_path(spark, path))
    stations = events_station_view(events).withWatermark("arrival_ts", "0 seconds")
    run_for([start_window_metrics(stations, out, ckpt, 3600, 1800, with_stamp=False)], 0)
    return read_window_metrics(spark, out, with_stamp=False)


STATION_COLUMNS = ["id", "name", "address", "lon", "lat", "elevation"]


def archive_log(spark: SparkSession, log_dir: str, root: str) -> DataFrame:
    """Stream a message log into an archive below ``root``; returns the stamped rows archived."""
    q = start_ingest(
        stream_message_log(spark, log_dir),
        os.path.join(root, "archive"), os.path.join(root, "quarantine"), os.path.join(root, "checkpoint"),
        stamp=True,
    )
    run_for([q], 0)
    return read_table(spark, os.path.join(root, "archive"), stamp=True)


def stream_archive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed delivery archived once with its stamp; rejects to a quarantine."""
    tune_session(spark)
    archived = archive_log(spark, messages_path(tables_dir), new_run_dir(spark, "stream-archive"))
    return archived.select(*STATION_COLUMNS, "arrival_ts", "timestamp")


def ingest_station_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job as a stream: typed station table plus quarantine, restartable."""
    tune_session(spark)
    root = new_run_dir(spark, "ingest")
    q = start_ingest(
        stream_message_log(spark, messages_path(tables_dir)),
        os.path.join(root, "stations"), os.path.join(root, "quarantine"), os.path.join(root, "checkpoint"),
    )
    run_for([q], 0)
    return read_table(spark, os.path.join(root, "stations")).select("message_id", "arrival_ts", *STATION_COLUMNS)


def read_queue_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages pulled through the generic queue source, committed per micro-batch.

    The log folder stands in for the subscription; any connector's format and
    options can be given to ``read_queue_stream`` instead.
    """
    tune_session(spark)
    out, ckpt = _paths(spark, "queue")
    stream = read_queue_stream(
        spark, "parquet", {"path": streamable_path(spark, messages_path(tables_dir))},
        value_col="value", time_col="arrival_ts", id_col="message_id", schema=schemas.MESSAGE_LOG,
    )
    q = (
        stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
        .trigger(availableNow=True).start()
    )
    run_for([q], 0)
    return spark.read.parquet(out)


def run_level_stream(
    spark: SparkSession, log_dir: str, root: str, minutes: float, trigger: dict, batch_bytes: int = 16 << 30
) -> DataFrame:
    """Archive the log and add its closed windows to the level tables below ``root``, batch by batch.

    The query goes on from its checkpoint when run again, and stops after ``minutes`` (0: when it
    ends or is stopped). Returns the level tables.
    """
    log = stream_message_log(spark, log_dir, batch_bytes)
    run_for([start_level_tables(log, root, os.path.join(root, "checkpoint"), LATENESS_S, trigger)], minutes)
    return read_level_tables(spark, os.path.join(root, "levels"))


def stream_level_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum, mean and median of each closed window in three level tables, rows archived alongside."""
    tune_session(spark)
    return run_level_stream(spark, messages_path(tables_dir), new_run_dir(spark, "level-stream"), 0, {"availableNow": True})


def stream_run_for_duration(spark: SparkSession, tables_dir: str, minutes: float = 0.5) -> DataFrame:
    """The same job on a timed trigger for the given minutes, taking in files that arrive meanwhile.

    What the log holds at the start is taken in to its end, even if that takes longer.
    """
    tune_session(spark)
    root = new_run_dir(spark, "timed-level-stream")
    began = time.monotonic()
    tables = run_level_stream(spark, messages_path(tables_dir), root, 0, {"availableNow": True})
    left = minutes - (time.monotonic() - began) / 60
    if minutes > 0 and left <= 0:
        return tables
    return run_level_stream(spark, messages_path(tables_dir), root, max(0, left), {"processingTime": "2 seconds"})


def replay_stream_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the archive through a message log and a stream, recomputing metrics per stamp.

    Archive rows are written back as payloads into a replay log, each with an
    arrival time rebuilt from its stamp.  The stream parses and archives them in
    bounded micro-batches; a stamp's metrics need all its rows, so they are
    computed once the replay has ended.  Rows whose name or address hold a comma
    outside their quotes misparse on the way, as they would on the original wire.
    """
    tune_session(spark)
    root = new_run_dir(spark, "replay-stream")
    log_dir = os.path.join(root, "log")
    archive_replay_log(archive(spark, tables_dir)).write.parquet(log_dir)
    return group_metrics(archive_log(spark, log_dir, root), ["timestamp"])
