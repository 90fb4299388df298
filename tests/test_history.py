"""Station histories and warehouse loads against plain Python."""

import os
from collections import Counter
from itertools import groupby

from stationflow.plans import ingest, metrics, outputs
from stationflow.plans.common import messages
from stationflow.operators.ingest import parse_stations


def _comparable(row):
    return tuple("nan" if v != v else v for v in (row.name, row.address, row.lon, row.lat, row.elevation))


def test_history_against_plain_python(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        rows = parse_stations(messages(spark, tables), ("message_id", "arrival_ts", "publish_ts")).where("id <> 0").collect()
        first = lambda value: (value is not None, value)
        rows.sort(key=lambda r: (r.id, *first(r.publish_ts), *first(r.message_id), *first(r.arrival_ts)))
        want = set()
        for station, own in groupby(rows, key=lambda r: r.id):
            runs = [(key, list(run)) for key, run in groupby(own, key=_comparable)]
            starts = [run[0].publish_ts for _, run in runs] + [None]
            want |= {(station, k + 1, key, starts[k], starts[k + 1], len(run)) for k, (key, run) in enumerate(runs)}
        got = ingest.station_history(spark, tables).collect()
        assert {(r.id, r.version_no, _comparable(r), r.valid_from, r.valid_to, r.deliveries) for r in got} == want
        assert len(got) == len(want)


def test_retried_load_adds_each_window_once(spark, small_dir):
    got = Counter(map(tuple, outputs.append_levels_to_warehouse(spark, small_dir).collect()))
    read = lambda name: spark.read.parquet(os.path.join(small_dir, f"{name}_levels.parquet"))
    windows = metrics.window_level_metrics(spark, small_dir).collect()
    want = Counter(("min__and_max_levels", r.min_elevation, r.max_elevation, None, None, r.timestamp) for r in read("minmax").collect() + windows)
    want += Counter(("average_level", None, None, r.avg_elevation, None, r.timestamp) for r in read("average").collect() + windows)
    medians = read("median").collect() + [r for r in windows if r.median is not None]
    want += Counter(("median_level", None, None, None, r.median, r.timestamp) for r in medians)
    assert got == want
