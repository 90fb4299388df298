"""Jobs that deliver the feed's outputs: archive, metric tables, upserts, warehouse."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.feed import encode_station_payloads, payload_log
from stationflow.operators.ingest import parse_stations, reject_messages
from stationflow.operators.metrics import window_metrics
from stationflow.plans.common import SLIDE_S, WINDOW_S, level_table, parsed, seed_rows
from stationflow.plans.metrics import stamped
from stationflow.session import new_run_dir, stage_table
from stationflow.sinks.manifest import publish_run, published, read_published, write_folder
from stationflow.sinks.outputs import (
    ARCHIVE_DIR,
    AVERAGE_DIR,
    AVERAGE_OUTPUT,
    MEDIAN_DIR,
    MEDIAN_OUTPUT,
    MINMAX_DIR,
    MINMAX_OUTPUT,
    archive_window_rows as archive_rows,
    metric_tables,
    read_window_outputs,
    window_date,
    write_archive,
    write_window_outputs as write_outputs,
)
from stationflow.sinks.files import read_back
from stationflow.sinks.snapshots import replace_by_key, upsert
from stationflow.sinks.warehouse import append_table, load_once, stamp_rows
from stationflow.sources.message_log import read_message_log

ARCHIVE_COLUMNS = ["id", "name", "address", "lon", "lat", "elevation", "window_start", "window_end", "timestamp"]


def archive_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed row once per window containing it, archived as Parquet by window date."""
    archived = archive_rows(parsed(spark, tables_dir), WINDOW_S, SLIDE_S)
    path = os.path.join(new_run_dir(spark, "archive"), "archive")
    write_archive(archived, path)
    return read_back(spark, path, archived.schema).select(*ARCHIVE_COLUMNS)


def write_window_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive and the three metric outputs for every window, written retry-safe.

    The rows returned are read back from the written metric outputs.
    """
    out = new_run_dir(spark, "window-outputs")
    write_outputs(parsed(spark, tables_dir), out, WINDOW_S, SLIDE_S)
    return read_window_outputs(spark, out)


# Load boundary of the two-load demonstration of the window upsert.
FIRST_LOAD_BEFORE = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
# When the first record of the seed files arrives on the fixed clock.
FEED_START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def merge_window_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert window metrics into a table keyed by window_start, in two loads.

    Load 1 covers arrivals before ``FIRST_LOAD_BEFORE``, load 2 the whole log;
    windows already present are replaced, new ones inserted.  Either load can
    be repeated without changing the result.
    """
    stations = parsed(spark, tables_dir)
    table_dir = new_run_dir(spark, "window-levels")
    first = stations.where(F.col("arrival_ts") < F.lit(FIRST_LOAD_BEFORE))
    merge = replace_by_key(["window_start"])
    upsert(spark, table_dir, stamped(window_metrics(first, WINDOW_S, SLIDE_S)), merge)
    return upsert(spark, table_dir, stamped(window_metrics(stations, WINDOW_S, SLIDE_S)), merge)


#: The warehouse's metric tables: where their earlier rows are, and which output feeds them.
WAREHOUSE_TABLES = {
    "min__and_max_levels": (MINMAX_DIR, ["min_elevation", "max_elevation", "timestamp"]),
    "average_level": (AVERAGE_DIR, ["avg_elevation", "timestamp"]),
    "median_level": (MEDIAN_DIR, ["median", "timestamp"]),
}


def load_levels(metrics: DataFrame, warehouse_dir: str, load_id: str) -> None:
    """Add window metrics to the three warehouse tables; a repeated or broken load can run again."""
    rows = metric_tables(metrics)
    for name, (output, columns) in WAREHOUSE_TABLES.items():
        load_once(rows[output].select(columns), os.path.join(warehouse_dir, name), load_id)


def append_levels_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's window metrics appended to the existing warehouse tables, and the load retried once.

    Returns all rows of the three tables, named by ``level_table``.
    """
    warehouse = new_run_dir(spark, "level-warehouse")
    for name, (source, columns) in WAREHOUSE_TABLES.items():
        load_once(level_table(spark, tables_dir, source).select(columns), os.path.join(warehouse, name), "earlier")
    metrics = staged_metrics(parsed(spark, tables_dir))
    for _ in range(2):
        load_levels(metrics, warehouse, "feed-windows")
    tables = [
        spark.read.parquet(os.path.join(warehouse, name)).drop("load").withColumn("level_table", F.lit(name))
        for name in WAREHOUSE_TABLES
    ]
    merged = tables[0].unionByName(tables[1], True).unionByName(tables[2], True)
    return merged.select("level_table", "min_elevation", "max_elevation", "avg_elevation", "median", "timestamp")


def append_external_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped min/max window rows appended to a warehouse table through a staging folder.

    Here the warehouse is a Parquet folder; pass another connector's format and
    options to ``sinks.warehouse.append_table`` for a real warehouse.
    """
    metrics = window_metrics(parsed(spark, tables_dir), WINDOW_S, SLIDE_S)
    rows = stamp_rows(metrics.select("window_start", "window_end", "min_elevation", "max_elevation"),
                      at=F.col("window_end"))
    out = new_run_dir(spark, "warehouse")
    return append_table(rows, os.path.join(out, "staging"), "parquet", {"path": os.path.join(out, "table")})


def staged_metrics(stations: DataFrame) -> DataFrame:
    """Stamped metrics of all windows, written down for several readers."""
    return stage_table(stamped(window_metrics(stations, WINDOW_S, SLIDE_S)), "window-metrics")


PUBLISHED = {
    MINMAX_DIR: (MINMAX_OUTPUT, ["min_elevation", "max_elevation"]),
    AVERAGE_DIR: (AVERAGE_OUTPUT, ["avg_elevation"]),
    MEDIAN_DIR: (MEDIAN_OUTPUT, ["median"]),
}


def window_outputs(stations: DataFrame, metrics: DataFrame) -> dict[str, DataFrame]:
    """The rows that windows add to the three level tables and the archive."""
    rows = metric_tables(metrics.withColumn("window_date", window_date()))
    return rows | {ARCHIVE_DIR: archive_rows(stations, WINDOW_S, SLIDE_S)}


def read_window_levels(spark: SparkSession, out_dir: str, archive_schema, number: int | None = None) -> DataFrame:
    """What a manifest shows of each window: its values in the level tables and its rows in the archive."""
    keys = ["window_start", "window_end", "timestamp"]
    archived = read_published(spark, out_dir, ARCHIVE_DIR, archive_schema, number)
    found = archived.groupBy(*keys).agg(F.count("*").alias("archived_rows"))
    for name, (schema, values) in PUBLISHED.items():
        found = found.join(read_published(spark, out_dir, name, schema, number).select(*keys, *values), keys, "full")
    return found


def publish_outputs_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs that publish their four outputs at one moment each, the second after a failed attempt.

    The first run has the windows up to ``FIRST_LOAD_BEFORE``, the second the later ones. An attempt
    at the second breaks off after two outputs. Returns what readers see after each attempt.
    """
    stations = parsed(spark, tables_dir)
    root = new_run_dir(spark, "published-outputs")
    outputs = window_outputs(stations, staged_metrics(stations))
    early = F.col("window_end") <= F.lit(FIRST_LOAD_BEFORE)
    first, second = ({name: rows.where(which) for name, rows in outputs.items()} for which in (early, ~early))
    seen = [publish_run(first, root)]
    for name in (MINMAX_DIR, AVERAGE_DIR):
        write_folder(second[name], root, name)
    seen += [published(spark, root)[-1], publish_run(second, root)]
    views = [
        read_window_levels(spark, root, outputs[ARCHIVE_DIR].schema, number).withColumn("attempt", F.lit(k + 1))
        for k, number in enumerate(seen)
    ]
    return views[0].unionByName(views[1]).unionByName(views[2]).select(
        "attempt", "window_start", "window_end", "min_elevation", "max_elevation", "avg_elevation", "median",
        F.coalesce("archived_rows", F.lit(0).cast("long")).alias("archived_rows"), "timestamp",
    )


def seed_files_to_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From seed files to levels: message log, quarantine, level tables and archive, on a fixed clock.

    The files' records arrive ten seconds apart, in two passes. All outputs are published at one
    moment. Returns the metrics of every window.
    """
    root = new_run_dir(spark, "seed-to-levels")
    log = payload_log(encode_station_payloads(seed_rows(spark, tables_dir)), 2, FEED_START, 10)
    log.write.parquet(os.path.join(root, "log"))
    log = read_message_log(spark, os.path.join(root, "log"))
    stations = parse_stations(log)
    metrics = staged_metrics(stations)
    publish_run(window_outputs(stations, metrics) | {"quarantine": reject_messages(log)}, os.path.join(root, "outputs"))
    return metrics
