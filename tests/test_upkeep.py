"""Repair of elevations, stored quantile summaries and the archive's layout."""

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stationflow.operators.repair import repair_elevations
from stationflow.operators.summaries import hour_summaries, period_quantiles
from stationflow.plans.common import parsed
from stationflow.sinks.compaction import compact
from stationflow.sinks.manifest import publish, publish_run, read_published
from tests import brute_force as bf


def test_repair_equals_plain_python(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        log = spark.read.parquet(os.path.join(folder, "station_messages.parquet"))
        rows = []
        for r in log.select("message_id", "arrival_ts", "value").collect():
            status, station = bf.parse(None if r.value is None else bytes(r.value))
            if status == "parsed":
                text = bf.fields(bf.decode(bytes(r.value)))[5]
                plain = text.lstrip("+-").isascii() and text.lstrip("+-").isdigit() and len(text) - len(text.lstrip("+-")) < 2
                bad = not (plain and -(2**31) <= int(text) < 2**31) or station[5] == -9999
                rows.append((r.arrival_ts, r.message_id, station[0], station[5], bad))
        last, want = {}, Counter()
        for arrival, message, station, elevation, bad in sorted(rows):
            if not bad and station:
                last[station] = elevation
            value = elevation if not bad else last.get(station)
            want[message, arrival, station, elevation, value, bad] += 1
        for chunk_s in (300, 86_400):
            assert Counter(tuple(r) for r in repair_elevations(log, chunk_s).collect()) == want


def test_quantiles_lie_within_a_hundredth(spark, small_dir):
    stations = parsed(spark, small_dir)
    groups = defaultdict(list)
    for r in stations.select("arrival_ts", "elevation").collect():
        hour = int(r.arrival_ts.timestamp()) // 3600 * 3600
        day = hour // 86400 * 86400
        for period, start in (("hour", hour), ("day", day), ("week", day - (day // 86400 + 3) % 7 * 86400)):
            groups[period, start].append(r.elevation)
    found = period_quantiles(hour_summaries(stations), [0.05, 0.5, 0.95]).collect()
    assert len(found) == 3 * len(groups)
    for r in found:
        values = sorted(groups[r.period, int(r.period_start.timestamp())])
        n, slack = len(values), max(1, 0.01 * len(values))
        wanted = math.ceil(r.p * n)
        assert r.row_count == n
        assert any(v == r.elevation and abs(k - wanted) <= slack for k, v in enumerate(values, 1)), r


def test_compaction_keeps_rows_and_groups_files(spark, scratch):
    # Made-up archive: 40 stations, one of them with a third of all rows, over 8 days.
    rows = spark.range(24_000).selectExpr(
        "cast(if(id % 3 = 0, 7, id % 40) as int) id", "concat('2026-03-0', 1 + id % 8, '_', lpad(1 + id % 12, 2, 0), ':00') timestamp"
    )
    for part in range(6):
        publish_run({"archive": rows.where(f"hash(timestamp) % 6 = {part} or hash(timestamp) % 6 = -{part} and {part} > 0")}, scratch)
    compact(spark, scratch, "archive", rows.schema, rows_per_file=5000)
    found = read_published(spark, scratch, "archive", rows.schema)
    assert found.count() == 24_000 and found.exceptAll(rows).count() == 0
    files = found.groupBy("_metadata.file_path").agg(
        F.count("*").alias("n"), *(f(c) for c in (F.col("id"), F.substring("timestamp", 1, 10)) for f in (F.min, F.max))
    ).collect()
    ids, days = range(40), [f"2026-03-0{k}" for k in range(1, 9)]
    opened = [sum(f.n for f in files if f[2] <= k <= f[3]) for k in ids], [sum(f.n for f in files if f[4] <= d <= f[5]) for d in days]
    assert all(sum(o) / len(o) <= 24_000 / 4 for o in opened)


def test_rows_published_during_compaction_stay(spark, scratch, monkeypatch):
    from stationflow.sinks import compaction

    rows = spark.range(10).selectExpr("cast(id as int) id", "'2026-03-01_01:00' timestamp")
    publish_run({"archive": rows}, scratch)

    def publish_late(*args):
        publish_run({"archive": rows}, scratch)
        return publish(*args)

    monkeypatch.setattr(compaction, "publish", publish_late)
    compact(spark, scratch, "archive", rows.schema)
    assert read_published(spark, scratch, "archive", rows.schema).count() == 20
