"""Late rows and window versions, from a log with commit times, against the batch metrics and plain Python."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stationflow.operators.commits import BUCKETS, add_commits, even_buckets, read_versions
from stationflow.operators.ingest import parse_stations
from stationflow.operators.metrics import METRIC_COLUMNS, window_metrics
from stationflow.plans.commits import stream_late_rows, window_level_versions
from tests import brute_force as bf


@pytest.fixture(scope="module")
def log(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "station_log.parquet"))


def windows_of(arrival: float) -> list[int]:
    pane = int(arrival // 300) * 300
    return [pane - 300, pane]


def parsed_rows(log):
    """(commit, arrival, id, elevation) of parsable rows and (commit, arrival) of all, in seconds."""
    rows, times = [], []
    for r in log.select("commit_ts", "arrival_ts", "value").collect():
        commit, arrival = r.commit_ts.timestamp(), r.arrival_ts.timestamp()
        times.append((commit, arrival))
        status, station = bf.parse(None if r.value is None else bytes(r.value))
        if status == "parsed":
            rows.append((commit, arrival, station[0], station[5]))
    return rows, times


def test_late_rows_equal_plain_python(spark, small_dir, log):
    rows, times = parsed_rows(log)
    newest, frontier, high = defaultdict(float), {}, None
    for commit, arrival in times:
        newest[commit] = max(newest[commit], arrival)
    for commit in sorted(newest):
        frontier[commit] = high
        high = newest[commit] if high is None else max(high, newest[commit])
    want = defaultdict(int)
    for commit, arrival, *_ in rows:
        for start in windows_of(arrival):
            if frontier[commit] is not None and frontier[commit] >= start + 600 + 4 * 3600:
                want[start] += 1
    late = stream_late_rows(spark, small_dir)
    got = {int(r.window_start.timestamp()): r["count"] for r in late.groupBy("window_start").count().collect()}
    assert want and got == dict(want)


def check_versions(versions, rows):
    windows, found = defaultdict(lambda: defaultdict(list)), {}
    for commit, arrival, *station in rows:
        for start in windows_of(arrival):
            windows[start][commit].append(tuple(station))
    for r in versions.collect():
        found[int(r.window_start.timestamp()), r.commit_ts.timestamp()] = r
    assert set(found) == {(w, c) for w, commits in windows.items() for c in commits}
    for start, commits in windows.items():
        held, order = [], sorted(commits)
        for commit, following in zip(order, [*order[1:], None]):
            held += commits[commit]
            row = found[start, commit]
            assert (row.superseded_ts and row.superseded_ts.timestamp()) == following
            for name, value in bf.metrics(held).items():
                assert bf.same(getattr(row, name), value), (start, commit, name)


def test_versions_equal_plain_python(spark, small_dir, log):
    check_versions(window_level_versions(spark, small_dir), parsed_rows(log)[0])


def test_commits_added_in_parts_and_again(spark, log, scratch):
    """Three loads, the middle one last and one of them twice, give what one load gives."""
    part = log.where("commit_ts < '2026-03-07 12:00:00'").cache()
    loads = [part.where(w) for w in ("hour(commit_ts) < 4", "hour(commit_ts) >= 8", "hour(commit_ts) between 4 and 7")]
    for load in (loads[0], loads[1], loads[2], loads[1]):
        add_commits(load, scratch, 600, 300)
    add_commits(part.limit(0), scratch, 600, 300)
    versions = read_versions(spark, scratch)
    check_versions(versions, parsed_rows(part)[0])
    last = versions.where("superseded_ts is null").select("window_start", "window_end", *METRIC_COLUMNS)
    assert last.exceptAll(window_metrics(parse_stations(part), 600, 300)).count() == 0


def test_late_and_timely_rows_add_up(spark, small_dir, log):
    late = stream_late_rows(spark, small_dir).groupBy("window_start").agg(F.count("*").alias("late"))
    whole = window_metrics(parse_stations(log), 600, 300).join(late, "window_start", "full")
    assert whole.where("row_count is null or late > row_count").count() == 0


def test_buckets_are_even_whatever_the_values(spark):
    """However many and far apart the ids are, no version looks through more buckets, and these stay small."""
    ids = spark.range(20_000).select((F.col("id") * 100_003 - 1_000_000_000).cast("int").alias("id"))
    found = ids.groupBy(even_buckets(ids, "id").alias("b")).agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    found = found.orderBy("b").collect()
    assert len(found) == BUCKETS and max(r.n for r in found) < 2 * 20_000 / BUCKETS
    assert all(a.high < b.low for a, b in zip(found, found[1:]))
