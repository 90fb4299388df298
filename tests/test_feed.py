"""Seed files, payload encoding and replays."""

import os

from pyspark.sql import functions as F

from stationflow.sinks.message_log import append_messages
from stationflow.sources.message_log import read_message_log
from stationflow.functions.text import strip_wire_quotes
from stationflow.operators.feed import replay_passes
from stationflow.operators.ingest import parse_stations
from stationflow.plans import events, seed
from stationflow.schemas import SEED_ROWS
from tests import brute_force as bf


def test_double_coercion(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "station_csv_rows.parquet")).collect()
    got = {(r.file_name, r.line_no): r for r in seed.coerce_double_fields(spark, small_dir).collect()}
    for r in rows:
        g = got[(r.file_name, r.line_no)]
        assert bf.same(g.lon, bf.to_double(r.lon)) and bf.same(g.lat, bf.to_double(r.lat))


def test_validation_problems(spark):
    # Made-up seed rows, one per problem.
    rows = [
        ("f", 1, "id", "name", "address", "lon", "lat", "elevation"),
        ("f", 2, "1", "ok", "a, b", "1.5", "2", "3"),
        ("f", 3, "\ufeff Station_ID ", "n", "a", "x", "1", "2"),
        ("f", 4, None, 'q"n', "a", "1", "2", "635m"),
        ("f", 5, "7", "n", "a", "inf", "1,5", " 635"),
    ]
    df = spark.createDataFrame(rows, SEED_ROWS)
    from stationflow.operators.seed import faulty_seed_records

    got = {r.line_no: r.problems for r in faulty_seed_records(df).collect()}
    assert got == {
        3: ["header_repeat", "bad_id", "bad_lon"],
        4: ["null_field", "bad_elevation", "quote_in_text"],
        5: ["bad_elevation", "bad_lon", "bad_lat"],
    }


def test_encode_parse_roundtrip_and_escape(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "station_csv_rows.parquet"))
    clean = rows.where(F.col("line_no") != 1).dropna()
    no_quote = clean.where(~F.col("name").contains('"') & ~F.col("address").contains('"') & ~F.col("name").contains(","))
    enc = seed.encode_station_payloads(spark, small_dir).join(no_quote, ["file_name", "line_no"])
    back = parse_stations(
        enc.select(F.col("line_no").alias("message_id"), F.current_timestamp().alias("arrival_ts"), "value",
                   F.col("address").alias("src_address")),
        ("message_id", "arrival_ts", "src_address"),
    )
    assert back.count() == no_quote.count()
    assert back.where(F.col("address") != F.concat(F.lit('"'), "src_address", F.lit('"'))).count() == 0
    esc = seed.escape_quote_payloads(spark, small_dir).join(
        clean.where(~F.col("id").rlike("[\",]") & ~F.col("lon").rlike("[\",]") & ~F.col("lat").rlike("[\",]") & ~F.col("elevation").rlike("[\",]")),
        ["file_name", "line_no"],
    )
    parsed = parse_stations(
        esc.select(F.col("line_no").alias("message_id"), F.current_timestamp().alias("arrival_ts"), "value",
                   F.col("name").alias("src_name"), F.col("address").alias("src_address")),
        ("message_id", "arrival_ts", "src_name", "src_address"),
    )
    mismatched = parsed.where(
        (strip_wire_quotes(F.col("name")) != F.col("src_name")) | (strip_wire_quotes(F.col("address")) != F.col("src_address"))
    )
    assert parsed.count() == esc.count() and mismatched.count() == 0


def test_replay_passes(spark):
    df = spark.createDataFrame([(1,), (1,)], "x int")
    assert replay_passes(df, 0).count() == 0
    assert sorted(r.pass_no for r in replay_passes(df, 3).collect()) == [1, 1, 2, 2, 3, 3]


def test_archive_replay_roundtrip(spark, small_dir):
    replayed = seed.replay_archive_to_log(spark, small_dir)
    archive = spark.read.parquet(os.path.join(small_dir, "station_archive.parquet"))
    assert replayed.count() == archive.count()
    parsed = parse_stations(replayed.select(F.lit(1).cast("long").alias("message_id"), F.current_timestamp().alias("arrival_ts"), "value", "timestamp"), ("timestamp",))
    texts = {text for row in archive.select("name", "address").distinct().collect() for text in row}
    whole = [text for text in texts if len(bf.fields(text + "x")) == 1]
    safe = archive.where(F.col("name").isin(whole) & F.col("address").isin(whole))
    cols = ["id", "name", "address", "lon", "lat", "elevation", "timestamp"]
    missing = safe.select(*cols).exceptAll(parsed.select(*cols))
    assert missing.count() == 0


def test_write_message_log_ids(spark, small_dir):
    appended = seed.write_message_log(spark, small_dir)
    log_max = spark.read.parquet(os.path.join(small_dir, "station_messages.parquet")).agg(F.max("message_id")).first()[0]
    assert appended.count() == seed.encode_station_payloads(spark, small_dir).count()
    assert appended.where(F.col("message_id") <= log_max).count() == 0
    assert appended.select("message_id").distinct().count() == appended.count()


def test_two_appends_to_one_log(spark, scratch):
    first = spark.createDataFrame([(b"a",), (b"b",)], "value binary").repartition(2)
    one = {r.message_id for r in append_messages(first, scratch + "/log").collect()}
    two = append_messages(first.limit(1), scratch + "/log").collect()
    assert len(two) == 1 and len(one) == 2 and two[0].message_id not in one
    assert read_message_log(spark, scratch + "/log").count() == 3


def test_events_roundtrip(spark, small_dir):
    back = events.events_payload_roundtrip(spark, small_dir)
    view = events.wire_ready_stations(spark, small_dir).select(
        "id", F.concat(F.lit('"'), "name", F.lit('"')).alias("name"),
        F.concat(F.lit('"'), "address", F.lit('"')).alias("address"), "lon", "lat", "elevation", "arrival_ts",
    )
    assert back.exceptAll(view).count() == 0 and view.exceptAll(back).count() == 0


def test_csv_folder_to_log(spark, scratch):
    # Made-up station files with differing headers: quoted comma, empty last field, doubled quote, line break.
    files = {
        "a.csv": 'id,name,address,lon,lat,elevation\n1,North,1 Main St,-3.70,40.42,635\n2,East,"Oak Rd, 12",-3.68,40.41,670\n',
        "b.csv": '\ufeffstation_id,n,a,x,y,z\n10,a, b ,1,2,\n13,"5"" pipe","b\nc",1,2,3\n,,,,,\n',
    }
    os.mkdir(scratch + "/files")
    for name, text in files.items():
        with open(f"{scratch}/files/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    log = scratch + "/log"
    earlier = append_messages(spark.createDataFrame([(b"held",)], "value binary"), log).collect()
    got = seed.publish_csv_folder(spark, scratch + "/files", log).collect()
    want = {
        "a.csv": [b'1,"North","1 Main St",-3.70,40.42,635', b'2,"East","Oak Rd, 12",-3.68,40.41,670'],
        "b.csv": [b'10,"a"," b ",1,2,', b'13,"5" pipe","b\nc",1,2,3', b',"","",,,'],
    }
    assert sorted((os.path.basename(r.file_path), r.pass_no, bytes(r.value)) for r in got) == sorted(
        (name, k, value) for name, values in want.items() for value in values for k in (1, 2)
    )
    held = read_message_log(spark, log).collect()
    assert len({r.message_id for r in held}) == len(held) == 11 and earlier[0] in held


def test_window_shape_is_checked():
    import pytest

    from stationflow.operators.windows import check_window

    check_window(600, 300)
    for length, slide in [(600, 400), (600, 0), (0, 300)]:
        with pytest.raises(ValueError):
            check_window(length, slide)


def test_runner_stops_a_continuous_query(spark, small_dir, scratch):
    import time as clock

    from stationflow.operators.ingest import parse_stations
    from stationflow.sources.message_log import stream_message_log
    from stationflow.streaming.runner import run_for
    from stationflow.streaming.window_metrics import start_window_metrics

    log = stream_message_log(spark, os.path.join(small_dir, "station_messages.parquet"))
    stations = parse_stations(log.withWatermark("arrival_ts", "4 hours"))
    q = start_window_metrics(stations, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
                             trigger={"processingTime": "2 seconds"})
    started = clock.monotonic()
    run_for([q], 0.25)
    assert not q.isActive and clock.monotonic() - started < 60


def test_validation_against_plain_python(spark, data_dir, odd_dir):
    for tables in (os.path.join(data_dir, "sf0.001"), odd_dir):
        rows = spark.read.parquet(os.path.join(tables, "station_csv_rows.parquet")).collect()
        pad = "".join(chr(c) for c in range(0x21))
        int_ok = lambda t: bool(bf.INT_TEXT.fullmatch(t)) and -(2**31) <= int(t) < 2**31
        dbl_ok = lambda t: bool(bf.DOUBLE_TEXT.fullmatch(t.strip(pad)))
        want = {}
        for r in rows:
            if r.line_no == 1:
                continue
            problems = []
            six = [r.id, r.name, r.address, r.lon, r.lat, r.elevation]
            if any(v is None for v in six):
                problems.append("null_field")
            if r.id is not None and r.id.strip(pad).lstrip("\ufeff").strip(pad).lower() in ("id", "station_id"):
                problems.append("header_repeat")
            if r.id is not None and not int_ok(r.id):
                problems.append("bad_id")
            if r.elevation is not None and not int_ok(r.elevation):
                problems.append("bad_elevation")
            if r.lon is not None and not dbl_ok(r.lon):
                problems.append("bad_lon")
            if r.lat is not None and not dbl_ok(r.lat):
                problems.append("bad_lat")
            if any(v is not None and '"' in v for v in (r.name, r.address)):
                problems.append("quote_in_text")
            if problems:
                want[(r.file_name, r.line_no)] = problems
        got = {(r.file_name, r.line_no): list(r.problems) for r in seed.validate_station_csv_rows(spark, tables).collect()}
        assert got == want


def test_seed_versions_against_plain_python(spark, odd_dir):
    import math

    rows = spark.read.parquet(os.path.join(odd_dir, "station_csv_rows.parquet")).collect()
    per_id = {}
    for r in rows:
        six = [r.id, r.name, r.address, r.lon, r.lat, r.elevation]
        if r.line_no == 1 or any(v is None for v in six):
            continue
        lon, lat = bf.to_double(r.lon), bf.to_double(r.lat)
        key = (r.name, r.address, "nan" if math.isnan(lon) else lon, "nan" if math.isnan(lat) else lat, bf.to_int(r.elevation))
        entry = per_id.setdefault(bf.to_int(r.id), [0, set(), set()])
        entry[0] += 1
        entry[1].add(r.file_name)
        entry[2].add(key)
    got = {r.id: (r.records, r.files, r.versions) for r in seed.seed_station_versions(spark, odd_dir).collect()}
    assert got == {i: (e[0], len(e[1]), len(e[2])) for i, e in per_id.items()}
