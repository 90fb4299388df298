"""Closed-window elevation metrics as a restartable stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.stamps import write_stamp
from stationflow.operators.metrics import METRIC_COLUMNS, metrics_from_counts, pane_counts
from stationflow.operators.ranking import N
from stationflow.operators.windows import assign_windows, window_column
from stationflow.session import new_run_dir, stage_table
from stationflow.sinks.files import exists, overwrite_partitions, read_back, remove_own_folder
from stationflow.sinks.outputs import (
    AVERAGE_DIR,
    AVERAGE_OUTPUT,
    MEDIAN_DIR,
    MEDIAN_OUTPUT,
    MINMAX_DIR,
    MINMAX_OUTPUT,
    metric_tables,
)
from stationflow.streaming.ingest import start_ingest
from stationflow.streaming.sinks import write_batch

# Windows of the level tables: 10 minutes sliding by 5.
WINDOW_S, SLIDE_S = 600, 300
# Names of the level tables in the warehouse.
LEVEL_TABLES = {MINMAX_DIR: "min__and_max_levels", AVERAGE_DIR: "average_level", MEDIAN_DIR: "median_level"}


def closed_window_counts(stations: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Streaming tuple counts per (window, id, elevation), emitted when the window closes.

    A window closes once the watermark on ``arrival_ts`` reaches its end, and its
    state is then dropped. Rows arriving for an already closed window are left
    out of it. ``stations`` brings the watermark, set where the log is read: rows
    that hold no station, and those without an elevation, move time on as well.
    For that reason null elevations are only left out after the aggregate; a
    filter would be moved below the watermark.
    """
    return (
        stations.groupBy(window_column("arrival_ts", length_s, slide_s).alias("window"), "id", "elevation")
        .agg(F.count(F.lit(1)).alias(N))
    )


def metrics_of_closed_windows(counts: DataFrame, with_stamp: bool = True) -> DataFrame:
    """Metric rows from (already materialised) closed-window tuple counts."""
    flat = counts.where(F.col("elevation").isNotNull()).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "id", "elevation", N
    )
    metrics = metrics_from_counts(flat, ["window_start", "window_end"]).select(
        "window_start", "window_end", *METRIC_COLUMNS
    )
    return metrics.withColumn("timestamp", write_stamp(F.col("window_end"))) if with_stamp else metrics


def start_window_metrics(
    stations: DataFrame,
    out_path: str,
    checkpoint_path: str,
    length_s: int = 600,
    slide_s: int = 300,
    with_stamp: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the query: each closed window's metric row is appended to ``out_path`` once.

    ``stations`` is a streaming DataFrame with arrival_ts, id and elevation, and a
    watermark on arrival_ts (see ``closed_window_counts``).
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop).
    """
    counts = closed_window_counts(stations, length_s, slide_s)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The counts are written once and read back, so the stateful step that
        # produced them runs once although the metrics read them in several
        # branches; the folder is removed when the batch's rows are written.
        spark = batch.sparkSession
        staged = new_run_dir(spark, "closed-window-counts")
        batch.write.parquet(staged)
        counts = spark.read.schema(batch.schema).parquet(staged)
        write_batch(metrics_of_closed_windows(counts, with_stamp), batch_id, out_path)
        remove_own_folder(spark, staged)

    return (
        counts.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_open_windows(spark, checkpoint_path: str, with_stamp: bool = True) -> DataFrame:
    """Metric rows of the windows that a stopped metric stream holds and has not emitted yet.

    The counts are read from the stream's state in its checkpoint, which stays as it is. They are
    copied, as the state changes when the stream goes on.
    """
    if not exists(spark, f"{checkpoint_path}/state/0"):
        return spark.createDataFrame([], metric_output_schema(with_stamp)).drop("batch_id")
    state = spark.read.format("statestore").load(checkpoint_path)
    return metrics_of_closed_windows(stage_table(state.select("key.*", "value.*").toDF("window", "id", "elevation", N), "open-window-counts"), with_stamp)


def start_level_tables(
    log_stream: DataFrame, root: str, checkpoint_path: str, lateness_s: int, trigger: dict | None = None
) -> StreamingQuery:
    """Start the query that archives the log and adds each closed 10-minute window to the three level tables.

    The log is parsed once, into ``archive`` and ``quarantine`` below ``root``; windows are counted from
    the archived rows. A window closes once a delivery arrives ``lateness_s`` after its end. A batch's rows
    lie in partitions of its own in each table below ``levels``. A batch that failed between two tables is
    run again and replaces what it had written, so each window is in each table once.
    """

    def add(rows: DataFrame, batch_id: int, newest: int | None) -> None:
        add_closed_windows(rows, batch_id, newest, f"{root}/levels", f"{root}/open-panes", lateness_s)

    return start_ingest(
        log_stream, f"{root}/archive", f"{root}/quarantine", checkpoint_path, stamp=True, trigger=trigger, then=add
    )


def add_closed_windows(
    rows: DataFrame, batch_id: int, newest: int | None, out_dir: str, open_dir: str, lateness_s: int
) -> None:
    """Add the windows that a batch closes to the level tables, and keep the counts of the open ones.

    Rows are counted per 5-minute pane. Only panes of windows still open are carried to the next batch, in
    ``open_dir``, so a long backlog passes through as an ordinary job and what is carried stays small. Two
    places there take turns: a batch reads what the one before it left and can be run again. A row without
    elevation holds the newest arrival so far as its pane.
    """
    spark = rows.sparkSession
    counts, before = pane_counts(rows, SLIDE_S), None
    if batch_id > 0:
        left = spark.read.schema(counts.schema).parquet(f"{open_dir}/turn={(batch_id - 1) % 2}")
        before = left.where(F.col("elevation").isNull()).select(F.unix_micros("pane")).first()[0]
        counts = counts.unionByName(left.where(F.col("elevation").isNotNull()))
    newest = max((t for t in (before, newest) if t is not None), default=None)
    counted, computed = new_run_dir(spark, "pane-counts"), new_run_dir(spark, "closed-window-metrics")
    counts.write.parquet(counted)
    counts = spark.read.schema(counts.schema).parquet(counted)

    def closed(end: Column, time: int | None) -> Column:
        return F.lit(False) if time is None else F.unix_micros(end) <= time - lateness_s * 1_000_000

    windows = assign_windows(counts, "pane", WINDOW_S, SLIDE_S).where(
        closed(F.col("window_end"), newest) & ~closed(F.col("window_end"), before)
    )
    metrics = metrics_from_counts(windows, ["window_start", "window_end"])
    metrics = metrics.withColumn("timestamp", write_stamp(F.col("window_end")))
    metrics.write.parquet(computed)
    for name, level_rows in metric_tables(spark.read.schema(metrics.schema).parquet(computed)).items():
        write_batch(level_rows, batch_id, f"{out_dir}/{name}")
    last_end = F.col("pane") + F.make_dt_interval(secs=F.lit(WINDOW_S))
    time = spark.range(1).select(
        F.timestamp_micros(F.lit(newest).cast("long")).alias("pane"), F.lit(None).cast("int").alias("id"),
        F.lit(None).cast("int").alias("elevation"), F.lit(0).cast("long").alias(N),
    )
    still_open = counts.where(~closed(last_end, newest)).unionByName(time)
    overwrite_partitions(still_open.withColumn("turn", F.lit(batch_id % 2)), open_dir, ["turn"])
    remove_own_folder(spark, counted)
    remove_own_folder(spark, computed)


def read_level_tables(spark, out_dir: str) -> DataFrame:
    """All rows of the three level tables, with the table's name; columns a table lacks are null."""
    values = {"min_elevation": "int", "max_elevation": "int", "avg_elevation": "double", "median": "double"}
    tables = []
    for name, schema in ((MINMAX_DIR, MINMAX_OUTPUT), (AVERAGE_DIR, AVERAGE_OUTPUT), (MEDIAN_DIR, MEDIAN_OUTPUT)):
        fields = [f for f in schema if f.name != "window_date"]
        rows = read_back(spark, f"{out_dir}/{name}", T.StructType([*fields, T.StructField("batch_id", T.LongType())]))
        own = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in values.items()]
        tables.append(rows.select(F.lit(LEVEL_TABLES[name]).alias("level_table"), "window_start", "window_end", *own, "timestamp"))
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def metric_output_schema(with_stamp: bool = True) -> T.StructType:
    """Schema of the rows ``start_window_metrics`` writes (batch tag included)."""
    fields = [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("min_elevation", T.IntegerType()),
        T.StructField("max_elevation", T.IntegerType()),
        T.StructField("avg_elevation", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("true_median", T.DoubleType()),
    ]
    if with_stamp:
        fields.append(T.StructField("timestamp", T.StringType()))
    return T.StructType([*fields, T.StructField("batch_id", T.LongType())])


def read_window_metrics(spark, out_path: str, with_stamp: bool = True) -> DataFrame:
    """The metric rows written so far (batch tags dropped); empty before the first window closes."""
    return read_back(spark, out_path, metric_output_schema(with_stamp)).drop("batch_id")
