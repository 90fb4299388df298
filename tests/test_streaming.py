"""Streams equal the batch jobs on closed windows, across batches and restarts."""

import os

from pyspark.sql import functions as F

from stationflow.operators.ingest import parse_stations
from stationflow.operators.metrics import window_metrics
from stationflow.schemas import MESSAGE_LOG
from stationflow.sources.message_log import stream_message_log
from stationflow.streaming.ingest import read_quarantine, read_table, start_ingest
from stationflow.streaming.runner import run_for
from stationflow.streaming.window_metrics import read_window_metrics, start_window_metrics
from tests import brute_force as bf


def _write_log_files(spark, log, folder, cuts):
    """Split the log by arrival time into files written in time order."""
    bounds = [None, *cuts, None]
    for k in range(len(bounds) - 1):
        part = log
        if bounds[k] is not None:
            part = part.where(F.col("arrival_ts") >= F.lit(bounds[k]))
        if bounds[k + 1] is not None:
            part = part.where(F.col("arrival_ts") < F.lit(bounds[k + 1]))
        part.coalesce(1).write.mode("append").parquet(folder)


def _metric_rows(df):
    return {r.window_start: r for r in df.collect()}


def test_stream_equals_batch_with_restart(spark, small_dir, scratch):
    log = spark.read.schema(MESSAGE_LOG).parquet(os.path.join(small_dir, "station_messages.parquet"))
    log_dir = os.path.join(scratch, "log")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _write_log_files(spark, log, log_dir, ["2026-03-04 00:00:00"])
    delay = 4 * 3600

    def run():
        stations = parse_stations(stream_message_log(spark, log_dir).withWatermark("arrival_ts", f"{delay} seconds"))
        run_for([start_window_metrics(stations, out, ckpt, 600, 300)], 0)

    run()
    first = _metric_rows(read_window_metrics(spark, out))
    # Second half arrives later; the restarted query resumes from its checkpoint.
    _write_log_files(spark, log.where(F.col("arrival_ts") < F.lit("1970-01-02")), log_dir, [])
    extra = log.where(F.col("arrival_ts") >= F.lit("2026-03-04 00:00:00"))
    extra.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "later"))
    for f in os.listdir(os.path.join(scratch, "later")):
        if f.endswith(".parquet"):
            os.replace(os.path.join(scratch, "later", f), os.path.join(log_dir, "z-" + f))
    run()
    run()
    streamed = read_window_metrics(spark, out)
    assert streamed.count() == streamed.select("window_start").distinct().count()
    got = _metric_rows(streamed)
    assert set(first) <= set(got)

    batch = window_metrics(parse_stations(log), 600, 300)
    horizon = log.agg(F.max("arrival_ts")).first()[0]
    want = {
        r.window_start: r for r in batch.collect()
        if (horizon - r.window_end).total_seconds() >= delay
    }
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        for c in ["row_count", "min_elevation", "max_elevation", "avg_elevation", "median", "true_median"]:
            assert bf.same(getattr(g, c), getattr(w, c)), (k, c)


def test_ingest_stream_is_retry_safe(spark, small_dir, scratch):
    log_dir = os.path.join(scratch, "log")
    spark.read.parquet(os.path.join(small_dir, "station_messages.parquet")).write.parquet(log_dir)
    table, quarantine, ckpt = (os.path.join(scratch, n) for n in ("table", "quarantine", "ckpt"))
    for _ in range(2):
        run_for([start_ingest(stream_message_log(spark, log_dir), table, quarantine, ckpt)], 0)
    log = spark.read.parquet(log_dir)
    rows = read_table(spark, table)
    assert rows.count() == parse_stations(log).count()
    empty = log.where(F.col("value").isNull() | (F.length("value") == 0)).count()
    assert rows.count() + read_quarantine(spark, quarantine).count() + empty == log.count()


def test_fixture_windows_and_late_row(spark, scratch):
    """20 s windows sliding by 10 s; a late row reaches no window."""
    def payload(i, e):
        return f'{i},"n","a",1,2,{e}'.encode()

    batches = [
        [(101, 1, 40), (105, 2, 10), (112, 3, 20), (118, 4, 30)],
        [(120, 5, 70), (155, 6, 60)],
        [(102, 7, 99)],
        [(500, 8, 1)],
    ]
    log_dir, out, ckpt = (os.path.join(scratch, n) for n in ("log", "out", "ckpt"))
    emitted = []
    for k, batch in enumerate(batches):
        rows = [(100 * k + j, None, None, 1, payload(i, e)) for j, (_, i, e) in enumerate(batch)]
        df = spark.createDataFrame(rows, MESSAGE_LOG).withColumn(
            "arrival_ts", F.timestamp_seconds(F.element_at(F.array(*[F.lit(t) for t, _, _ in batch]), (F.col("message_id") % 100 + 1).cast("int")))
        )
        df.coalesce(1).write.mode("append").parquet(log_dir)
        stations = parse_stations(stream_message_log(spark, log_dir).withWatermark("arrival_ts", "0 seconds"))
        run_for([start_window_metrics(stations, out, ckpt, 20, 10, with_stamp=False)], 0)
        emitted.append(sorted(int(r.window_start.timestamp()) for r in read_window_metrics(spark, out).collect()))
    assert emitted[0] == [90]
    assert emitted[1] == [90, 100, 110, 120]
    assert emitted[2] == emitted[1]
    assert emitted[3] == [90, 100, 110, 120, 140, 150]
    final = {int(r.window_start.timestamp()): r for r in read_window_metrics(spark, out).collect()}
    assert final[90].median == 25.0 and final[100].median == 15.0 and final[100].row_count == 4
    assert final[110].median == 20.0 and final[110].true_median == 30.0 and final[110].row_count == 3
    assert final[120].median is None and final[140].median is None and 130 not in final


def test_level_tables_hold_each_closed_window_once(spark, small_dir, scratch):
    """Many small batches, a restart, and a run that has nothing new to read."""
    from stationflow.plans.streams import run_level_stream

    log = spark.read.parquet(os.path.join(small_dir, "station_messages.parquet"))
    days = ["2026-03-01", "2026-03-04", "2026-03-06", "2026-04-01"]
    for start, end in zip(days, days[1:]):
        part = log.where((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < end))
        part.coalesce(1).write.mode("append").parquet(scratch + "/log")
    for _ in range(2):
        found = run_level_stream(spark, scratch + "/log", scratch + "/run", 0, {"availableNow": True}, batch_bytes=1)
    assert len([d for d in os.listdir(scratch + "/run/levels/minmax_levels") if d.startswith("batch_id")]) >= 3
    closed = F.lit(log.agg(F.max("arrival_ts")).first()[0]) - F.expr("interval 4 hours")
    metrics = window_metrics(parse_stations(log), 600, 300).where(F.col("window_end") <= closed)
    rows = found.groupBy("level_table").count().collect()
    assert {r[0]: r[1] for r in rows} == {
        "min__and_max_levels": metrics.count(), "average_level": metrics.count(), "median_level": metrics.dropna(subset="median").count()
    }
    values = found.groupBy("window_start").agg(*(F.max(c).alias(c) for c in ("min_elevation", "max_elevation", "avg_elevation", "median")))
    assert values.exceptAll(metrics.select(*values.columns)).count() == 0


def test_level_stream_carries_open_windows_only(spark, scratch):
    """Closed windows leave what is carried between batches, and a batch that is run again changes nothing."""
    from stationflow.plans.streams import LATENESS_S, run_level_stream
    from stationflow.streaming.window_metrics import add_closed_windows, read_level_tables

    # Made-up log of four files: two stations, an unreadable line six hours later, a station after it, no time at all.
    files = [[(100, b'1,"a","b",1,2,10'), (400, b'2,"a","b",1,2,20')], [(21700, b"no,station")],
             [(21800, b'3,"a","b",1,2,30')], [(None, b'4,"a","b",1,2,40')]]
    for rows in files:
        log = spark.createDataFrame([(k, s, v) for k, (s, v) in enumerate(rows)], "message_id long, s long, value binary")
        log.select("message_id", F.timestamp_seconds("s").alias("arrival_ts"), "value").coalesce(1).write.mode("append").parquet(scratch + "/log")
    root = scratch + "/run"

    def found():
        rows = read_level_tables(spark, root + "/levels").where("level_table = 'average_level'").collect()
        return sorted((int(r.window_start.timestamp()), r.avg_elevation) for r in rows)

    for _ in range(2):
        run_level_stream(spark, scratch + "/log", root, 0, {"availableNow": True}, batch_bytes=1)
        assert found() == [(-300, 10.0), (0, 15.0), (300, 20.0)]
    assert read_table(spark, root + "/archive", stamp=True).count() == 4
    carried = spark.read.parquet(root + "/open-panes/turn=1").where("elevation is not null").collect()
    assert [(int(r.pane.timestamp()), r.id) for r in carried] == [(21600, 3)]

    nothing = spark.createDataFrame([], "arrival_ts timestamp, id int, elevation int")
    for _ in range(2):
        add_closed_windows(nothing, 4, (22200 + LATENESS_S) * 1_000_000, root + "/levels", root + "/open-panes", LATENESS_S)
        assert found()[3:] == [(21300, 30.0), (21600, 30.0)]


def test_regular_lines_are_never_rejected(spark):
    from stationflow.operators.ingest import reject_messages, reject_split, split_log

    # Made-up lines, regular and not.
    lines = ['1,"a","b, c",1,2,3', '1,"a","b",1,2,', '1,"a","b",1,2', '1,"a,"b",1,2,3', '1,"a""x","b",1,2,3', ',"","",,,3', "1,2,3,4,5,6",
             '1,"a","b",1,2,3\n', '1,"a,b,c,d,e",3', ",,,,,", " ", "", None, '1,"a","b",1,2,3,,', '1,"a","b",1,"2,3"']
    log = spark.createDataFrame([(k, None if v is None else v.encode()) for k, v in enumerate(lines)], "message_id long, value binary")
    got, want = reject_messages(log, ("message_id",)), reject_split(split_log(log, ("message_id",)), ("message_id",))
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() >= 5


def test_replay_equals_plain_python(spark, small_dir):
    from collections import defaultdict

    from stationflow.operators.feed import archive_payloads
    from stationflow.plans import streams

    archive = spark.read.parquet(os.path.join(small_dir, "station_archive.parquet"))
    groups = defaultdict(list)
    for r in archive_payloads(archive).collect():
        status, st = bf.parse(bytes(r.value))
        if status == "parsed":
            groups[r.timestamp].append((st[0], st[5]))
    want = {k: bf.metrics(v) for k, v in groups.items()}
    got = {r.timestamp: r for r in streams.replay_stream_metrics(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        for c, v in w.items():
            assert bf.same(getattr(got[k], c), v), (k, c)


def test_events_stream_equals_batch(spark, small_dir):
    from stationflow.plans import events, streams

    batch = {r.window_start: r for r in events.events_window_metrics(spark, small_dir).collect()}
    horizon = events.events_station_view(spark, small_dir).agg(F.max("arrival_ts")).first()[0]
    want = {k: r for k, r in batch.items() if r.window_end <= horizon}
    got = {r.window_start: r for r in streams.events_stream_window_metrics(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        for c in ["row_count", "min_elevation", "max_elevation", "avg_elevation", "median", "true_median"]:
            assert bf.same(getattr(got[k], c), getattr(w, c)), (k, c)


def test_queue_source_maps_connector_columns(spark, scratch):
    import datetime as dt

    from stationflow.sources.message_log import read_queue_stream

    src = os.path.join(scratch, "queue")
    at = dt.datetime(2026, 3, 2, 0, 0, 1, tzinfo=dt.timezone.utc)
    # Made-up queue rows under connector-specific column names.
    spark.createDataFrame([(7, b'1,"a","b",1,2,3', at), (8, None, at)], "mid long, payload binary, ts timestamp") \
        .write.parquet(src)
    stream = read_queue_stream(spark, "parquet", {"path": src}, value_col="payload", time_col="ts", id_col="mid",
                               schema="mid long, payload binary, ts timestamp")
    assert stream.columns == ["message_id", "value", "arrival_ts"]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt) \
        .trigger(availableNow=True).start()
    run_for([q], 0)
    got = sorted((r.message_id, r.value) for r in spark.read.parquet(out).collect())
    assert got == [(7, bytearray(b'1,"a","b",1,2,3')), (8, None)]


def test_timed_run_takes_in_the_whole_log_first(spark, small_dir):
    from stationflow.plans.streams import stream_level_tables, stream_run_for_duration

    timed = stream_run_for_duration(spark, small_dir, minutes=0.001)
    assert timed.count() == stream_level_tables(spark, small_dir).count() > 0


def test_unreadable_and_empty_rows_move_time_on(spark, scratch):
    """Windows close by the newest arrival, even if it holds no station or no elevation."""
    log_dir, out, ckpt = (os.path.join(scratch, n) for n in ("log", "out", "ckpt"))
    # Made-up log: a good row, and one of two fields six hours later.
    rows = [(1, None, None, 1, b'7,"a","b",1,2,30'), (2, None, None, 1, b"no,station")]
    at = F.timestamp_seconds((F.col("message_id") - 1) * 21600 + 100)
    spark.createDataFrame(rows, MESSAGE_LOG).withColumn("arrival_ts", at).coalesce(1).write.parquet(log_dir)
    stations = parse_stations(stream_message_log(spark, log_dir).withWatermark("arrival_ts", "4 hours"))
    run_for([start_window_metrics(stations, out, ckpt, 600, 300)], 0)
    assert sorted(r.window_start.timestamp() for r in read_window_metrics(spark, out).collect()) == [-300, 0]

    # The same with a station whose elevation is missing.
    table = os.path.join(scratch, "stations")
    spark.sql("select timestamp_seconds(s) arrival_ts, id, elevation from values (10, 1, 5), (90, 1, null) t(s, id, elevation)") \
        .coalesce(1).write.parquet(table)
    stream = spark.readStream.schema("arrival_ts timestamp, id int, elevation int").parquet(table).withWatermark("arrival_ts", "0 seconds")
    run_for([start_window_metrics(stream, out + "2", ckpt + "2", 20, 20, with_stamp=False)], 0)
    assert [r.row_count for r in read_window_metrics(spark, out + "2", with_stamp=False).collect()] == [1]
