"""Payload parsing: the hand-worked cases and a row-by-row check of the whole log."""

import math
import os

import pytest
from pyspark.sql import functions as F

from stationflow.operators import ingest
from stationflow.functions.text import strip_wire_quotes
from stationflow.schemas import MESSAGE_LOG
from tests import brute_force as bf

# Made-up payloads covering the parse rules.
CASES = [
    (b'1,"North","1 Main St",-3.70,40.42,635', (1, '"North"', '"1 Main St"', -3.7, 40.42, 635)),
    (b'2,"East","Oak Rd, 12",-3.68,40.41,670', (2, '"East"', '"Oak Rd, 12"', -3.68, 40.41, 670)),
    (b"3,West,Elm,1.0,2.0,5", (3, "West", "Elm", 1.0, 2.0, 5)),
    (b"", "dropped"),
    (b'x,"a","b",bad,,12.5', (0, '"a"', '"b"', 0.0, 0.0, 0)),
    (b' 7,"a","b", 1.5 ,2e1, 9', (0, '"a"', '"b"', 1.5, 20.0, 0)),
    (b'+8,"a","b",1.5d,inf,2147483648', (8, '"a"', '"b"', 1.5, 0.0, 0)),
    (b'9,"a","b",1,2,3,extra', (9, '"a"', '"b"', 1.0, 2.0, 3)),
    (b'10,"a","b",1,2,', "rejected"),
    (b'11,"a","b",1,2,,z', (11, '"a"', '"b"', 1.0, 2.0, 0)),
    (b'12,"a"', "rejected"),
    (b" ", "rejected"),
    (b"id,name,address,lon,lat,elevation", (0, "name", "address", 0.0, 0.0, 0)),
    (b'13,"5" pipe","b",1,2,3', "rejected"),
    ('14,"Peñón","b",NaN,-Infinity,-4'.encode(), (14, '"Peñón"', '"b"', math.nan, -math.inf, -4)),
    (b'15,"\xff","b",1,2,3', (15, '"�"', '"b"', 1.0, 2.0, 3)),
    (b'16,"a","b",1,2,3\n', (16, '"a"', '"b"', 1.0, 2.0, 0)),
    (None, "dropped"),
    (b",,,", "rejected"),
    (b'17,"a","b",0x10,1e,-0', (17, '"a"', '"b"', 0.0, 0.0, 0)),
    (b'18,"a","b",+Infinity,.5,007', (18, '"a"', '"b"', math.inf, 0.5, 7)),
]


def _log(spark, payloads):
    rows = [(i, None, None, 1, v) for i, v in enumerate(payloads)]
    df = spark.createDataFrame(rows, MESSAGE_LOG)
    return df.withColumn("arrival_ts", F.timestamp_seconds(F.col("message_id")))


def test_parse_cases(spark):
    log = _log(spark, [p for p, _ in CASES])
    status = {r.message_id: r for r in ingest.ingest_status(log).collect()}
    parsed = {r.message_id: r for r in ingest.parse_stations(log).collect()}
    rejected = {r.message_id: r for r in ingest.reject_messages(log).collect()}
    for i, (payload, want) in enumerate(CASES):
        if want == "dropped":
            assert status[i].status == "dropped" and i not in parsed and i not in rejected, payload
        elif want == "rejected":
            assert status[i].status == "rejected" and i in rejected and i not in parsed, payload
            assert rejected[i].reason == "too_few_fields"
        else:
            got = parsed[i]
            assert status[i].status == "parsed", payload
            values = (got.id, got.name, got.address, got.lon, got.lat, got.elevation)
            assert all(bf.same(a, b) for a, b in zip(values, want)), (payload, values, want)


def test_reject_field_count(spark):
    log = _log(spark, [b'12,"a"', b" ", b'10,"a","b",1,2,', b",,,"])
    counts = sorted(r.field_count for r in ingest.reject_messages(log).collect())
    assert counts == [0, 1, 2, 5]


def test_whole_log_matches_plain_python(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "station_messages.parquet"))
    expected = {}
    for row in log.select("message_id", "arrival_ts", "value").collect():
        expected.setdefault((row.message_id, row.arrival_ts), []).append(bf.parse(row.value))
    got = {}
    for row in ingest.ingest_status(log).collect():
        if row.status == "parsed":
            item = ("parsed", (row.id, row.name, row.address, row.lon, row.lat, row.elevation))
        else:
            item = (row.status, None)
        got.setdefault((row.message_id, row.arrival_ts), []).append(item)
    assert got.keys() == expected.keys()
    for key, items in expected.items():
        want = sorted((s, v) for s, v in ((s, v if s == "parsed" else None) for s, v in items))
        have = sorted(got[key])
        assert len(want) == len(have)
        for (ws, wv), (hs, hv) in zip(want, have):
            assert ws == hs, key
            if ws == "parsed":
                assert all(bf.same(a, b) for a, b in zip(hv, wv)), (key, hv, wv)


def test_parse_and_rejects_cover_every_nonempty_line(spark, odd_dir):
    log = spark.read.parquet(os.path.join(odd_dir, "station_messages.parquet"))
    kept = ingest.drop_empty(ingest.decode_messages(log)).count()
    assert ingest.parse_stations(log).count() + ingest.reject_messages(log).count() == kept


@pytest.mark.parametrize(
    "text,want",
    [('"Oak Rd, 12"', "Oak Rd, 12"), ('"a""b"', 'a"b'), ("West", "West"), ('"', '"'), ('""', ""), (' "x" ', ' "x" ')],
)
def test_strip_wire_quotes(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(strip_wire_quotes(F.col("t"))).first()[0]
    assert got == want
