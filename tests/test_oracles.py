"""Each job that has a DuckDB statement of its result equals it, on small and odd tables."""

import math
import os

import duckdb
import pytest

from stationflow.plans import events, ingest, levels, metrics, seed
from stationflow.plans.oracles import ORACLE_SQL

JOBS = {
    "events_station_view": events.events_station_view,
    "events_window_metrics": events.events_window_metrics,
    "events_tumbling_metrics": events.events_tumbling_metrics,
    "events_positional_median": events.events_positional_median,
    "reconcile_level_tables": levels.reconcile_level_tables,
    "combined_level_view": levels.combined_level_view,
    "level_daily_summary": levels.level_daily_summary,
    "dedupe_redeliveries": ingest.dedupe_redeliveries,
    "late_deliveries": ingest.late_deliveries,
    "redelivery_report": ingest.redelivery_report,
    "message_rate_per_minute": ingest.message_rate_per_minute,
    "stamp_rows": ingest.stamp_rows,
    "coerce_int_fields": seed.coerce_int_fields,
    "seed_duplicate_records": seed.seed_duplicate_records,
    "replay_table_passes": seed.replay_table_passes,
    "encode_station_payloads": seed.encode_station_payloads,
    "escape_quote_payloads": seed.escape_quote_payloads,
    "archive_stamp_metrics": metrics.archive_stamp_metrics,
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_sql(spark, data_dir, odd_dir, name, folder):
    tables = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    assert set(JOBS) == set(ORACLE_SQL)
    df = JOBS[name](spark, tables)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in _duck(tables, ORACLE_SQL[name])), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 1e-6 * max(1, abs(b)), (name, g, w)
            else:
                assert a == b or (a is None and b is None) or str(a) == str(b), (name, g, w)
