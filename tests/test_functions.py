"""Column functions: stamps independent of the session time zone, and property tests of the split."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationflow.functions.numbers import coerce_double, coerce_int
from stationflow.functions.stamps import epoch_floor, write_stamp
from stationflow.functions.text import encode_payload, split_fields
from tests import brute_force as bf

UTC = dt.timezone.utc


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_stamps_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = [
            dt.datetime(2024, 1, 1, 0, 5, tzinfo=UTC),
            dt.datetime(2024, 1, 1, 12, 5, tzinfo=UTC),
            dt.datetime(2024, 1, 1, 1, 5, 59, tzinfo=UTC),
            dt.datetime(2024, 1, 1, 13, 5, tzinfo=UTC),
        ]
        df = spark.createDataFrame([(t,) for t in times], "t timestamp")
        rows = df.select(
            write_stamp(F.col("t")).alias("s"), F.unix_seconds(epoch_floor(F.col("t"), 3600)).alias("h")
        ).collect()
        assert [r.s for r in rows] == ["2024-01-01_12:05", "2024-01-01_12:05", "2024-01-01_01:05", "2024-01-01_01:05"]
        assert [r.h for r in rows] == [int(t.replace(minute=0, second=0).timestamp()) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


LINE_CHARS = st.sampled_from(list('ab ,"1.-'))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(LINE_CHARS, max_size=14), min_size=1, max_size=40))
def test_split_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == bf.fields(s), s


FIELD_TEXT = st.text(st.sampled_from(list("ab xy,.-")), max_size=8).filter(lambda t: "," not in t)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**31), 2**31 - 1), FIELD_TEXT, st.text(st.sampled_from(list("ab ,")), max_size=8),
                          st.integers(-1000, 1000)), min_size=1, max_size=30))
def test_encode_then_parse_round_trips(spark, records):
    rows = [(i, name, address, e / 8.0, e) for i, name, address, e in records]
    df = spark.createDataFrame(rows, "id int, name string, address string, lon double, elevation int")
    value = encode_payload(F.col("id").cast("string"), F.col("name"), F.col("address"), F.col("lon").cast("string"),
                           F.col("lon").cast("string"), F.col("elevation").cast("string"))
    line = value.cast("string")
    f = split_fields(line)
    parsed = df.select(
        "id", "name", "address", "lon", "elevation",
        coerce_int(F.get(f, 0)).alias("pid"), F.get(f, 1).alias("pname"), F.get(f, 2).alias("paddress"),
        coerce_double(F.get(f, 3)).alias("plon"), coerce_int(F.get(f, 5)).alias("pelevation"),
    ).collect()
    for r in parsed:
        assert (r.pid, r.pname, r.paddress, r.plon, r.pelevation) == (r.id, f'"{r.name}"', f'"{r.address}"', r.lon, r.elevation)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3600), st.integers(-3, 3), st.integers(-20, 20)), min_size=1, max_size=60),
    st.integers(1, 5),
)
def test_window_metrics_ignore_order_and_partitioning(spark, rows, parts):
    from stationflow.operators.metrics import window_metrics

    df = spark.createDataFrame(rows, "t long, id int, elevation int").select(
        F.timestamp_seconds("t").alias("arrival_ts"), "id", "elevation"
    )
    shuffled = df.repartition(parts).orderBy(F.rand(7))
    a = {r.window_start: r for r in window_metrics(df, 600, 300).collect()}
    b = {r.window_start: r for r in window_metrics(shuffled, 600, 300).collect()}
    assert a == b
    assert sum(r.row_count for r in a.values()) == 2 * len(rows)


NUMBER_CHARS = st.sampled_from(list("0123456789+-.eEdDfF xNaIinty,٣"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(NUMBER_CHARS, max_size=12), min_size=1, max_size=50))
def test_number_coercion_matches_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.n, r.d) for r in df.select("i", coerce_int(F.col("t")).alias("n"), coerce_double(F.col("t")).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == bf.to_int(t), t
        assert bf.same(got[i][1], bf.to_double(t)), t
