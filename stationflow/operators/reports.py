"""Reports over the parsed station rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.stamps import epoch_floor
from stationflow.operators.ingest import (
    STATION_WIDTH,
    decode_messages,
    field_quality_flags,
    split_payloads,
)
from stationflow.operators.windows import assign_windows, pane_of


def min_max(rows: DataFrame) -> DataFrame:
    """Lowest and highest elevation; one row of nulls when there are no rows."""
    return rows.agg(F.min("elevation").alias("min_elevation"), F.max("elevation").alias("max_elevation"))


def average(rows: DataFrame) -> DataFrame:
    """Mean elevation from an exact 64-bit sum; null when there are no rows."""
    exact = F.sum(F.col("elevation").cast("long"))
    return rows.agg((exact.cast("double") / F.count("elevation")).alias("avg_elevation"))


def row_count(rows: DataFrame) -> DataFrame:
    """Number of rows; 0 when there are none."""
    return rows.agg(F.count(F.lit(1)).alias("row_count"))


def true_median(rows: DataFrame) -> DataFrame:
    """The ordinary median, exact, as one row (null when there are no rows).

    Elevations are counted per value (a partial aggregate) and the middle
    ranks found with the bucketed rank lookup, so no single task holds all
    distinct values of a large table.
    """
    from stationflow.operators.metrics import exact_median
    from stationflow.operators.ranking import tuple_counts

    counts = tuple_counts(rows.where(F.col("elevation").isNotNull()), [], ["elevation"])
    return rows.sparkSession.range(1).select(exact_median(counts).scalar().alias("true_median"))


def station_window_metrics(rows: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Count, min, max and mean elevation per (window, station id).

    The hot station is combined on each task before the shuffle, so its share
    of the rows never reaches a single reducer as raw rows.
    """
    windowed = assign_windows(rows.select("arrival_ts", "id", "elevation"), "arrival_ts", length_s, slide_s)
    return windowed.groupBy("window_start", "window_end", "id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("elevation").alias("min_elevation"),
        F.max("elevation").alias("max_elevation"),
        (F.sum(F.col("elevation").cast("long")) / F.count(F.lit(1))).alias("avg_elevation"),
    )


def window_station_counts(rows: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Exact rows and distinct station ids per window (two-level aggregate)."""
    windowed = assign_windows(rows.select("arrival_ts", "id"), "arrival_ts", length_s, slide_s)
    per_station = windowed.groupBy("window_start", "window_end", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_station.groupBy("window_start", "window_end").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("stations")
    )


def empty_windows(rows: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Windows between the first and last busy window that hold no row.

    The first and last busy slot (two numbers) come to the Spark driver; the
    candidate window starts between them are generated by ``spark.range``
    across the cluster and anti-joined with the busy windows, so no task
    holds the whole range.
    """
    spark = rows.sparkSession
    busy = (
        assign_windows(rows.select("arrival_ts"), "arrival_ts", length_s, slide_s)
        .select((F.unix_micros("window_start") / (slide_s * 1_000_000)).cast("long").alias("_slot"))
        .distinct()
    )
    lo, hi = busy.agg(F.min("_slot"), F.max("_slot")).first()
    if lo is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp")
    slots = spark.range(lo, hi + 1).withColumnRenamed("id", "_slot")
    gaps = slots.join(busy, "_slot", "left_anti")
    start = F.col("_slot") * (slide_s * 1_000_000)
    return gaps.select(
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + length_s * 1_000_000).alias("window_end"),
    )


def preview_window_rows(rows: DataFrame, length_s: int, slide_s: int, limit: int = 500) -> DataFrame:
    """Up to ``limit`` rows per window in (id, elevation, message_id, arrival_ts) order.

    A row_number filter: Spark keeps only the first ``limit`` rows of each group
    on every task before the shuffle. It runs per slide-long pane first, as the
    first rows of a window are among the first of its panes: so rows are not
    repeated for each of their windows before most of them are left out.
    """
    by = ["id", "elevation", "message_id", "arrival_ts"]
    in_pane = F.row_number().over(Window.partitionBy("_pane").orderBy(*by))
    first = rows.withColumn("_pane", pane_of("arrival_ts", slide_s)).withColumn("_position", in_pane)
    first = first.where(F.col("_position") <= limit).drop("_pane", "_position")
    windowed = assign_windows(first, "arrival_ts", length_s, slide_s)
    order = Window.partitionBy("window_start").orderBy(*by)
    return (
        windowed.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= limit)
        .select(
            "window_start", "window_end", "position", "message_id", "id", "name", "address", "lon", "lat",
            "elevation",
        )
    )


def top_stations(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k station ids with most rows (count desc, id asc), ranked 1..k.

    Counting is a partial aggregate; the top k is taken per task and merged,
    so only k rows per task reach the final step.
    """
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("row_count"))
    top = counts.orderBy(F.col("row_count").desc(), F.col("id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "row_count")


def elevation_histogram(rows: DataFrame, width: int = 100) -> DataFrame:
    """Rows per ``width``-metre elevation bucket, floor-aligned (-1 falls in -100)."""
    bucket = (F.floor(F.col("elevation") / width) * width).cast("int")
    return rows.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("row_count"))


def latest_station_record(rows: DataFrame) -> DataFrame:
    """Per station id (0 excluded): the row with the latest arrival, then larger message_id."""
    latest = F.max(
        F.struct("arrival_ts", "message_id", "name", "address", "lon", "lat", "elevation")
    ).alias("_latest")
    return (
        rows.where(F.col("id") != 0)
        .groupBy("id")
        .agg(latest)
        .select(
            "id", "_latest.name", "_latest.address", "_latest.lon", "_latest.lat", "_latest.elevation",
            "_latest.arrival_ts", "_latest.message_id",
        )
    )


def ingest_quality_report(log: DataFrame) -> DataFrame:
    """Hourly counts: deliveries, dropped, rejected, parsed and zero-filled fields.

    One pass over the log: every delivery is classified and counted in a
    single aggregate per UTC hour of arrival.
    """
    lines = split_payloads(decode_messages(log, ("arrival_ts",)))
    dropped = F.col("line").isNull() | (F.length("line") == 0)
    wide = F.coalesce(F.size("fields") >= STATION_WIDTH, F.lit(False))
    flagged = lines.select(
        epoch_floor(F.col("arrival_ts"), 3600).alias("hour_start"),
        dropped.alias("_dropped"),
        (~dropped & wide).alias("_parsed"),
        *field_quality_flags(),
    )

    def n(cond):
        return F.count(F.when(cond, 1))

    parsed_row = F.col("_parsed")
    return flagged.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("deliveries"),
        n(F.col("_dropped")).alias("dropped"),
        n(~F.col("_dropped") & ~parsed_row).alias("rejected"),
        n(parsed_row).alias("parsed"),
        n(parsed_row & F.col("bad_id")).alias("bad_id"),
        n(parsed_row & F.col("bad_coordinate")).alias("bad_coordinate"),
        n(parsed_row & F.col("bad_elevation")).alias("bad_elevation"),
    )
