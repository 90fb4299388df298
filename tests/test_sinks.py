"""Retry safety of the outputs and the laws of the keyed upserts."""

import os
import time
from datetime import date

from pyspark.sql import functions as F

from stationflow.operators import reports
from stationflow.operators.ingest import parse_stations
from stationflow.operators.metrics import window_metrics
from stationflow.plans.ingest import merge_latest
from stationflow.sinks.outputs import ARCHIVE_DIR, archive_window_rows, read_window_outputs, write_archive, write_window_outputs
from stationflow.sinks.snapshots import replace_by_key, upsert


def _stations(spark, small_dir):
    return parse_stations(spark.read.parquet(os.path.join(small_dir, "station_messages.parquet")))


def test_rerun_of_a_day_leaves_the_others(spark, small_dir, scratch):
    stations = _stations(spark, small_dir)
    write_window_outputs(stations, scratch, 600, 300)
    archive = lambda: spark.read.parquet(os.path.join(scratch, ARCHIVE_DIR)).groupBy("window_date").count().orderBy("window_date").collect()
    before, archived = read_window_outputs(spark, scratch).orderBy("window_start").collect(), archive()
    assert len(before) == window_metrics(stations, 600, 300).count()
    assert sum(r["count"] for r in archived) == 2 * stations.count()
    day = date(2026, 3, 4)
    write_window_outputs(stations.where("arrival_ts >= '2026-03-03 23:00:00'"), scratch, 600, 300, [day])
    assert read_window_outputs(spark, scratch).orderBy("window_start").collect() == before and archive() == archived
    # Without days named, only those with rows are written; the others stay.
    noon = stations.where("arrival_ts >= '2026-03-04 00:05:00' and arrival_ts < '2026-03-04 23:55:00'")
    write_window_outputs(noon, scratch, 600, 300)
    partly = read_window_outputs(spark, scratch).orderBy("window_start").collect()
    assert [r for r in partly if r.window_start.date() != day] == [r for r in before if r.window_start.date() != day]
    # A day named without rows is left empty.
    write_window_outputs(noon.limit(0), scratch, 600, 300, [day, date(2031, 1, 1)])
    emptied = read_window_outputs(spark, scratch).orderBy("window_start").collect()
    assert emptied == [r for r in before if r.window_start.date() != day]
    # One row is left of the day: its two windows have no median.
    one = stations.where("arrival_ts >= '2026-03-04 12:00:00'").orderBy("arrival_ts").limit(1)
    write_window_outputs(one, scratch, 600, 300, [day])
    after = read_window_outputs(spark, scratch).orderBy("window_start").collect()
    assert [r for r in after if r.window_start.date() != day] == [r for r in before if r.window_start.date() != day]
    assert [r.median for r in after if r.window_start.date() == day] == [None, None]


def test_window_upsert_is_idempotent(spark, small_dir, scratch):
    stations = _stations(spark, small_dir)
    early = window_metrics(stations.where(F.col("arrival_ts") < F.lit("2026-03-05 00:00:00")), 600, 300)
    whole = window_metrics(stations, 600, 300)
    merge = replace_by_key(["window_start"])
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for load in (early, early, whole, whole):
        result_a = upsert(spark, a, load, merge)
    result_b = upsert(spark, b, whole, merge)
    assert result_a.exceptAll(result_b).count() == 0 and result_b.exceptAll(result_a).count() == 0
    assert result_a.count() == whole.count()


def test_latest_record_in_batches(spark, small_dir, scratch):
    stations = _stations(spark, small_dir)
    cut = F.lit("2026-03-04 12:00:00")
    table = os.path.join(scratch, "latest")
    upsert(spark, table, reports.latest_station_record(stations.where(F.col("arrival_ts") < cut)), merge_latest)
    batched = upsert(spark, table, reports.latest_station_record(stations.where(F.col("arrival_ts") >= cut)), merge_latest)
    once = reports.latest_station_record(stations)
    assert batched.exceptAll(once).count() == 0 and once.exceptAll(batched).count() == 0


def test_plain_append(spark, scratch):
    from stationflow.sinks.files import append_parquet

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    append_parquet(df, os.path.join(scratch, "t"))
    append_parquet(df, os.path.join(scratch, "t"))
    assert spark.read.parquet(os.path.join(scratch, "t")).count() == 4


def test_warehouse_append_through_staging(spark, scratch):
    import datetime as dt

    from stationflow.sinks.warehouse import append_table, stamp_rows

    at = dt.datetime(2024, 1, 1, 13, 5, 59, tzinfo=dt.timezone.utc)
    rows = stamp_rows(spark.createDataFrame([(1, 2, at)], "min_elevation int, max_elevation int, t timestamp"),
                      at=F.col("t")).drop("t")
    target = os.path.join(scratch, "table")
    for k in range(2):
        staged = append_table(rows, os.path.join(scratch, f"staging-{k}"), "parquet", {"path": target})
        assert [r.timestamp for r in staged.collect()] == ["2024-01-01_01:05"]
    assert spark.read.parquet(target).count() == 2


def slow_stations(spark, folder):
    """Made-up stations, of which the last arrive only once a file below ``folder`` has been begun."""
    day = F.timestamp_seconds(1_772_600_000 + F.col("id") % 3 * 86_400)
    text = F.repeat(F.lit("x"), 200)
    rows = spark.range(0, 3000, 1, 1).select(
        F.col("id").cast("int").alias("id"), text.alias("name"), text.alias("address"), F.lit(1.5).alias("lon"),
        F.lit(2.5).alias("lat"), F.lit(7).alias("elevation"), day.alias("arrival_ts"),
    )

    def wait(batches):
        for batch in batches:
            yield from (batch, batch)
            end = time.monotonic() + 20
            while not any(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names):
                assert time.monotonic() < end, "rows are held back"
                time.sleep(0.05)
            yield batch

    return rows.mapInArrow(wait, rows.schema)


def test_archive_is_written_as_rows_come(spark, scratch):
    write_archive(archive_window_rows(slow_stations(spark, scratch), 600, 300), os.path.join(scratch, "archive"))
    days = spark.read.parquet(os.path.join(scratch, "archive")).groupBy("window_date").count().collect()
    assert sorted(r["count"] for r in days) == [6000] * 3


def test_window_outputs_are_written_as_rows_come(spark, scratch):
    write_window_outputs(slow_stations(spark, scratch), scratch, 600, 300)
    assert sorted(r.median for r in read_window_outputs(spark, scratch).collect()) == [7.0] * 6


def test_metrics_of_a_larger_archive_get_more_tasks(spark, small_dir, scratch, monkeypatch):
    from stationflow import session
    from stationflow.operators import metrics

    seen, group = [], metrics.group_metrics
    partitions = "spark.sql.shuffle.partitions"
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(metrics, "group_metrics", lambda *a: seen.append(int(spark.conf.get(partitions))) or group(*a))
    before = spark.conf.get(partitions)
    rows = _stations(spark, small_dir).limit(500).localCheckpoint()
    write_window_outputs(rows, scratch, 600, 300)
    assert seen == [2 * rows.count() // 10] and spark.conf.get(partitions) == before
