"""Window and whole-table metrics against plain Python and the hand-worked cases."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F


from stationflow.operators.metrics import group_metrics, whole_table_metrics
from stationflow.plans import events as event_jobs
from stationflow.plans import metrics as jobs
from tests import brute_force as bf

# (rows of (id, elevation), min, max, avg, median, true_median)
METRIC_CASES = [
    ([(1, 10)], 10, 10, 10.0, None, 10.0),
    ([(1, 10), (2, 21)], 10, 21, 15.5, 15.5, 15.5),
    ([(1, 10), (2, 20), (3, 30)], 10, 30, 20.0, 10.0, 20.0),
    ([(1, 40), (2, 10), (3, 20), (4, 30)], 10, 40, 25.0, 15.0, 25.0),
    ([(1, 50), (2, 10), (3, 40), (4, 20), (5, 30)], 10, 50, 30.0, 10.0, 30.0),
    ([(1, 10), (2, 20), (3, 30), (1, 10), (2, 20), (3, 30)], 10, 30, 20.0, 20.0, 20.0),
    ([(1, 2147483647), (2, 2147483647)], 2147483647, 2147483647, 2147483647.0, 2147483647.0, 2147483647.0),
    ([(1, 30), (1, 10), (2, 20)], 10, 30, 20.0, 10.0, 20.0),
    ([(-5, 7), (0, 3), (-5, 1), (9, 2)], 1, 7, 3.25, 5.0, 2.5),
]


@pytest.mark.parametrize("rows,mn,mx,avg,median,true_median", METRIC_CASES)
def test_metric_cases(spark, rows, mn, mx, avg, median, true_median):
    df = spark.createDataFrame(rows, "id int, elevation int")
    got = whole_table_metrics(df).first()
    assert (got.row_count, got.min_elevation, got.max_elevation) == (len(rows), mn, mx)
    assert bf.same(got.avg_elevation, avg)
    assert bf.same(got.median, median)
    assert bf.same(got.true_median, true_median)
    grouped = group_metrics(df.withColumn("g", F.lit(1)), ["g"]).first()
    assert bf.same(grouped.median, median) and bf.same(grouped.true_median, true_median)


def test_empty_input_gives_one_row_of_nulls(spark):
    got = whole_table_metrics(spark.createDataFrame([], "id int, elevation int")).first()
    assert got.row_count == 0
    assert got.min_elevation is None and got.median is None and got.true_median is None


def test_small_buckets_match(spark):
    """Many tiny buckets (1 id each) give the same medians as the default."""
    rows = [(i % 37 - 18, (i * 7919) % 101) for i in range(997)]
    df = spark.createDataFrame(rows, "id int, elevation int").withColumn("g", F.lit(1) + F.col("id") % 3)
    from stationflow.operators.ranking import positional_median, tuple_counts

    counts = tuple_counts(df, ["g"], ["id", "elevation"])
    a = {r.g: r.median for r in positional_median(counts, ["g"], ["id", "elevation"], "elevation", bucket_bits=0).collect()}
    groups = defaultdict(list)
    for i, e in rows:
        groups[1 + (i % 3 if i >= 0 else -((-i) % 3))].append((i, e))
    for g, pairs in groups.items():
        assert bf.same(a[g], bf.positional_median(pairs))


def _expected_windows(pairs_with_time, length_s, slide_s):
    groups = defaultdict(list)
    for ts_us, i, e in pairs_with_time:
        for s in bf.window_starts(ts_us, length_s, slide_s):
            groups[s].append((i, e))
    return {s: bf.metrics(p) for s, p in groups.items()}


def _check_windows(got_rows, expected):
    got = {int(r.window_start.timestamp() * 1_000_000): r for r in got_rows}
    assert got.keys() == expected.keys()
    for s, want in expected.items():
        row = got[s]
        for k, v in want.items():
            assert bf.same(getattr(row, k), v), (s, k, getattr(row, k), v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_level_metrics(spark, data_dir, odd_dir, folder):
    tables = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    log = spark.read.parquet(os.path.join(tables, "station_messages.parquet"))
    rows = []
    for r in log.select("arrival_ts", "value").collect():
        status, station = bf.parse(r.value)
        if status == "parsed":
            rows.append((int(r.arrival_ts.timestamp() * 1_000_000), station[0], station[5]))
    got = jobs.window_level_metrics(spark, tables).collect()
    _check_windows(got, _expected_windows(rows, 600, 300))
    assert sum(r.row_count for r in got) == 2 * len(rows)
    stamps = {r.window_start: r.timestamp for r in got}
    for r in got:
        h = r.window_end.hour % 12 or 12
        assert stamps[r.window_start] == r.window_end.strftime("%Y-%m-%d_") + f"{h:02d}:{r.window_end.minute:02d}"


def test_tumbling_counts_each_row_once(spark, small_dir):
    got = jobs.tumbling_level_metrics(spark, small_dir).agg(F.sum("row_count")).first()[0]
    assert got == jobs.count_station_rows(spark, small_dir).first()[0]


def test_events_window_metrics(spark, small_dir):
    view = event_jobs.events_station_view(spark, small_dir).where(F.col("elevation").isNotNull()).collect()
    rows = [(int(r.arrival_ts.timestamp() * 1_000_000), r.id, r.elevation) for r in view if r.arrival_ts]
    got = event_jobs.events_window_metrics(spark, small_dir).collect()
    _check_windows(got, _expected_windows(rows, 3600, 1800))
    one_row = [r for r in got if r.row_count == 1]
    assert one_row and all(r.median is None for r in one_row)


def test_events_whole_table(spark, small_dir):
    got = event_jobs.events_positional_median(spark, small_dir).first()
    assert (got.row_count, got.min_elevation, got.max_elevation) == (1000, 0, 327)
    assert bf.same(got.avg_elevation, 49.552) and got.median == 20.0 and got.true_median == 35.0


def test_station_stats_order_by_elevation(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "station_messages.parquet"))
    per_id = defaultdict(list)
    for r in log.select("value").collect():
        status, st = bf.parse(r.value)
        if status == "parsed":
            per_id[st[0]].append((st[5],))
    got = {r.id: r for r in jobs.station_elevation_stats(spark, small_dir).collect()}
    assert got.keys() == per_id.keys()
    for i, vals in per_id.items():
        assert got[i].row_count == len(vals)
        assert bf.same(got[i].median, bf.positional_median(vals))


def test_whole_feed_positional_median(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "station_messages.parquet"))
    pairs = []
    for r in log.select("value").collect():
        status, st = bf.parse(r.value)
        if status == "parsed":
            pairs.append((st[0], st[5]))
    assert bf.same(jobs.positional_median_elevation(spark, small_dir).first().median, bf.positional_median(pairs))
    ranks = {r.rank: r.elevation for r in jobs.value_at_rank(spark, small_dir).collect()}
    ordered = sorted(pairs)
    n = len(ordered)
    assert ranks == {k: ordered[k - 1][1] for k in {1, n // 2, n // 2 + 1, n}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_delivery_windows(spark, data_dir, odd_dir, folder):
    tables = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    log = spark.read.parquet(os.path.join(tables, "station_messages.parquet"))
    first = {}
    for r in log.select("message_id", "publish_ts", "arrival_ts", "value").collect():
        if r.message_id not in first or r.arrival_ts < first[r.message_id].arrival_ts:
            first[r.message_id] = r
    by_arrival, by_publish = [], []
    for r in first.values():
        status, st = bf.parse(r.value)
        if status == "parsed":
            by_arrival.append((int(r.arrival_ts.timestamp() * 1_000_000), st[0], st[5]))
            by_publish.append((int(r.publish_ts.timestamp() * 1_000_000), st[0], st[5]))
    _check_windows(jobs.dedup_window_metrics(spark, tables).collect(), _expected_windows(by_arrival, 600, 300))
    _check_windows(jobs.publish_time_window_metrics(spark, tables).collect(), _expected_windows(by_publish, 600, 300))
