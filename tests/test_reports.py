"""Reports over parsed rows and deliveries, checked against plain Python."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stationflow.operators import reports
from stationflow.operators.windows import assign_windows
from stationflow.plans import approx, ingest, metrics, outputs
from tests import brute_force as bf


@pytest.fixture(scope="module")
def parsed_rows(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "station_messages.parquet"))
    rows = []
    for r in log.select("message_id", "arrival_ts", "value").collect():
        status, st = bf.parse(r.value)
        if status == "parsed":
            rows.append((r.message_id, r.arrival_ts, *st))
    return rows


def test_counts_and_extremes(spark, small_dir, parsed_rows):
    elev = [r[7] for r in parsed_rows]
    assert metrics.count_station_rows(spark, small_dir).first()[0] == len(elev)
    mm = metrics.min_max_elevation(spark, small_dir).first()
    assert (mm.min_elevation, mm.max_elevation) == (min(elev), max(elev))
    assert bf.same(metrics.average_elevation(spark, small_dir).first()[0], sum(elev) / len(elev))
    import statistics
    assert metrics.true_median_elevation(spark, small_dir).first()[0] == float(statistics.median(elev))


def test_top_stations_and_histogram(spark, small_dir, parsed_rows):
    counts = Counter(r[2] for r in parsed_rows)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.id, r.row_count) for r in metrics.top_stations_by_messages(spark, small_dir).orderBy("rank").collect()]
    assert got == [(k + 1, i, c) for k, (i, c) in enumerate(want)]
    hist = Counter((e // 100) * 100 for e in (r[7] for r in parsed_rows))
    assert {r.bucket_start: r.row_count for r in metrics.elevation_histogram(spark, small_dir).collect()} == dict(hist)


def test_window_station_counts_and_approx(spark, small_dir, parsed_rows):
    groups = defaultdict(list)
    for r in parsed_rows:
        for s in bf.window_starts(int(r[1].timestamp() * 1e6), 600, 300):
            groups[s].append(r[2])
    exact = {int(r.window_start.timestamp() * 1e6): r for r in metrics.window_station_counts(spark, small_dir).collect()}
    assert exact.keys() == groups.keys()
    for s, ids in groups.items():
        assert (exact[s].row_count, exact[s].stations) == (len(ids), len(set(ids)))
    approx_rows = approx.approx_window_station_count(spark, small_dir).collect()
    for r in approx_rows:
        ids = groups[int(r.window_start.timestamp() * 1e6)]
        assert r.row_count == len(ids)
        if len(set(ids)) <= 100:
            assert r.approx_stations == len(set(ids))


def test_approx_whole_feed(spark, small_dir, parsed_rows):
    ids = [r[2] for r in parsed_rows]
    n = len(ids)
    assert approx.approx_distinct_stations(spark, small_dir).first()[0] == len(set(ids))
    counts = Counter(ids)
    heavy = {r.id: r.est_rows for r in approx.approx_heavy_stations(spark, small_dir).collect()}
    for i, c in counts.items():
        if c >= 0.01 * n:
            assert i in heavy
        if c < 0.005 * n:
            assert i not in heavy
    for i, est in heavy.items():
        assert abs(est - counts[i]) <= 0.001 * n
    elev = sorted(r[7] for r in parsed_rows)
    prev = None
    for r in approx.approx_elevation_quantiles(spark, small_dir).orderBy("p").collect():
        target = math.ceil(r.p * n)
        positions = [k + 1 for k, e in enumerate(elev) if e == r.elevation]
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.001 * n)
        assert prev is None or r.elevation >= prev
        prev = r.elevation


def test_approx_window_median(spark, small_dir, parsed_rows):
    groups = defaultdict(list)
    for r in parsed_rows:
        for s in bf.window_starts(int(r[1].timestamp() * 1e6), 600, 300):
            groups[s].append(r[7])
    for r in approx.approx_window_median(spark, small_dir).collect():
        vals = sorted(groups[int(r.window_start.timestamp() * 1e6)])
        n = len(vals)
        target = math.ceil(n / 2)
        positions = [k + 1 for k, e in enumerate(vals) if e == r.approx_median]
        assert r.row_count == n
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_empty_windows(spark, small_dir, parsed_rows):
    starts = set()
    for r in parsed_rows:
        starts.update(bf.window_starts(int(r[1].timestamp() * 1e6), 600, 300))
    lo, hi = min(starts), max(starts)
    want = {s for s in range(lo, hi + 1, 300_000_000) if s not in starts}
    got = {int(r.window_start.timestamp() * 1e6) for r in metrics.empty_windows(spark, small_dir).collect()}
    assert got == want


def test_preview_positions(spark, small_dir):
    rows = metrics.preview_window_rows(spark, small_dir)
    per_window = rows.groupBy("window_start").agg(F.max("position").alias("m"), F.count(F.lit(1)).alias("c"))
    assert per_window.where((F.col("m") != F.col("c")) | (F.col("m") > 500)).count() == 0


def test_quality_report_law(spark, odd_dir):
    report = ingest.ingest_quality_report(spark, odd_dir)
    broken = report.where(F.col("deliveries") != F.col("dropped") + F.col("rejected") + F.col("parsed"))
    assert broken.count() == 0
    total = report.agg(F.sum("parsed"), F.sum("rejected")).first()
    assert total[0] == metrics.count_station_rows(spark, odd_dir).first()[0]
    assert total[1] == ingest.reject_messages(spark, odd_dir).count()


def test_latest_station_record(spark, small_dir, parsed_rows):
    best = {}
    for r in parsed_rows:
        if r[2] == 0:
            continue
        key = (r[1], r[0])
        if r[2] not in best or key > best[r[2]][0]:
            best[r[2]] = (key, r)
    got = {r.id: r for r in ingest.latest_station_record(spark, small_dir).collect()}
    assert got.keys() == best.keys()
    for i, (_, r) in best.items():
        assert (got[i].message_id, got[i].elevation, got[i].name) == (r[0], r[7], r[3])


def test_window_outputs_and_merge(spark, small_dir):
    base = metrics.window_level_metrics(spark, small_dir)
    want = {r.window_start: r for r in base.collect()}
    written = {r.window_start: r for r in outputs.write_window_outputs(spark, small_dir).collect()}
    assert written.keys() == want.keys()
    for k, r in written.items():
        assert bf.same(r.median, want[k].median) and r.timestamp == want[k].timestamp
    merged = outputs.merge_window_levels(spark, small_dir)
    assert merged.count() == len(want) == merged.select("window_start").distinct().count()


def test_archive_rows_twice_each(spark, small_dir):
    assert outputs.archive_window_rows(spark, small_dir).count() == 2 * metrics.count_station_rows(spark, small_dir).first()[0]


def test_arrival_lag_quantiles(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "station_messages.parquet")).collect()
    lags = defaultdict(list)
    for r in log:
        hour = r.publish_ts.replace(minute=0, second=0, microsecond=0)
        lags[hour].append((r.arrival_ts - r.publish_ts).total_seconds())
    for r in ingest.arrival_lag_quantiles(spark, small_dir).collect():
        vals = sorted(lags[r.hour_start])
        n = len(vals)
        assert r.deliveries == n and r.p50 <= r.p95 <= r.p99
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(p * n)
            positions = [k + 1 for k, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert positions and min(abs(q - target) for q in positions) <= max(1, 0.01 * n)


def test_preview_order(spark, small_dir, parsed_rows):
    groups = defaultdict(list)
    for r in parsed_rows:
        for s in bf.window_starts(int(r[1].timestamp() * 1e6), 600, 300):
            groups[s].append((r[2], r[7], r[0], r[1]))
    got = defaultdict(list)
    for r in metrics.preview_window_rows(spark, small_dir).collect():
        got[int(r.window_start.timestamp() * 1e6)].append((r.position, r.id, r.elevation, r.message_id))
    assert got.keys() == groups.keys()
    for s, rows in groups.items():
        want = [(k + 1, i, e, m) for k, (i, e, m, _) in enumerate(sorted(rows)[:500])]
        assert sorted(got[s]) == want


def test_row_index_job(spark, small_dir, parsed_rows):
    got = sorted((r.row_index, r.id, r.elevation) for r in metrics.row_index_by_id(spark, small_dir).collect())
    want = [(k + 1, i, e) for k, (i, e) in enumerate(sorted((r[2], r[7]) for r in parsed_rows))]
    assert got == want


def test_station_window_counts_add_up(spark, odd_dir):
    per_station = metrics.station_window_metrics(spark, odd_dir)
    totals = per_station.groupBy("window_start").agg(F.sum("row_count").alias("n"))
    windows = metrics.window_level_metrics(spark, odd_dir).select("window_start", F.col("row_count").alias("m"))
    joined = totals.join(windows, "window_start", "full_outer")
    assert joined.where(~F.equal_null(F.col("n"), F.col("m"))).count() == 0
    assert per_station.where(F.col("id") == 0).count() > 0 or per_station.count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_report_counts(spark, data_dir, odd_dir, folder):
    tables = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    log = spark.read.parquet(os.path.join(tables, "station_messages.parquet")).collect()
    want = defaultdict(lambda: [0] * 7)
    for r in log:
        hour = r.arrival_ts.replace(minute=0, second=0, microsecond=0)
        c = want[hour]
        c[0] += 1
        status, f = bf.parse(r.value)
        if status == "dropped":
            c[1] += 1
        elif status == "rejected":
            c[2] += 1
        else:
            c[3] += 1
            fields = bf.fields(bf.decode(r.value))
            int_ok = lambda t: bool(bf.INT_TEXT.fullmatch(t)) and -(2**31) <= int(t) < 2**31
            dbl_ok = lambda t: bool(bf.DOUBLE_TEXT.fullmatch(t.strip("".join(chr(x) for x in range(0x21)))))
            c[4] += not int_ok(fields[0])
            c[5] += not (dbl_ok(fields[3]) and dbl_ok(fields[4]))
            c[6] += not int_ok(fields[5])
    got = {r.hour_start: [r.deliveries, r.dropped, r.rejected, r.parsed, r.bad_id, r.bad_coordinate, r.bad_elevation]
           for r in ingest.ingest_quality_report(spark, tables).collect()}
    assert got == dict(want)


def test_preview_repeats_few_rows(spark, monkeypatch):
    """Rows that no preview can show are left out before rows are repeated for each of their windows."""
    repeated = []

    def spy(rows, *window):
        repeated.append(rows.count())
        return assign_windows(rows, *window)

    monkeypatch.setattr(reports, "assign_windows", spy)
    texts = [F.lit("x").alias(c) for c in ("name", "address", "lon", "lat")]
    rows = spark.range(900).select(F.col("id").alias("message_id"), "id", (-F.col("id")).alias("elevation"), *texts)
    shown = reports.preview_window_rows(rows.withColumn("arrival_ts", F.timestamp_seconds(F.lit(1_772_600_000))), 600, 300, 20)
    assert repeated == [20]
    assert sorted((r.position, r.id) for r in shown.collect()) == sorted([(k + 1, k) for k in range(20)] * 2)
