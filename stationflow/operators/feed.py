"""The publisher side: records to wire payloads, repeated passes, replays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.text import encode_payload
from stationflow.operators.ranking import START, N, tuple_starts
from stationflow.schemas import STATION_FIELDS
from stationflow.sources.seed_csv import seed_records


def record_payload(escape_quotes: bool = False) -> Column:
    """The payload of a seed record, from its six text columns."""
    return encode_payload(*(F.col(name) for name in STATION_FIELDS), escape_quotes=escape_quotes)


def encode_station_payloads(rows: DataFrame, escape_quotes: bool = False) -> DataFrame:
    """Seed records (header lines skipped) as payloads: file_name, line_no, value.

    Name and address are wrapped in double quotes, other fields verbatim, nulls
    as empty text.  With ``escape_quotes`` inner quotes are doubled so that a
    name holding quotes and commas survives the split.
    """
    return seed_records(rows).select("file_name", "line_no", record_payload(escape_quotes).alias("value"))


def replay_passes(df: DataFrame, passes: int = 2) -> DataFrame:
    """Every row ``passes`` times with ``pass_no`` 1..passes; 0 passes gives no rows."""
    if passes < 0:
        raise ValueError("passes must be >= 0")
    pass_no = F.explode(F.array(*[F.lit(i) for i in range(1, passes + 1)]).cast("array<int>"))
    return df.select("*", pass_no.alias("pass_no"))


def publish_payloads(rows: DataFrame, passes: int = 2) -> DataFrame:
    """The publisher's output: each seed record's payload once per pass."""
    return replay_passes(encode_station_payloads(rows), passes)


def payload_log(payloads: DataFrame, passes: int, first_arrival: datetime, step_s: int) -> DataFrame:
    """Payloads (file_name, line_no, value) as message-log rows that arrive one after another.

    Each pass takes the files by name and their lines by number; a message arrives ``step_s`` after
    the one before it. Messages are numbered by adding up the sizes of files and of blocks of lines,
    so no task sorts them all.
    """
    placed = tuple_starts(payloads.withColumn(N, F.lit(1).cast("long")), ["file_name"], ["line_no"])
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = payloads.groupBy("file_name").agg(F.count("*").alias("lines"))
    total = files.select(F.sum("lines")).scalar()
    files = files.select("file_name", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col(START) + (F.col("pass_no") - 1) * total
    numbered = replay_passes(placed.join(files, "file_name"), passes).select((number + 1).alias("message_id"), "value")
    at = F.timestamp_micros(F.unix_micros(F.lit(first_arrival)) + (F.col("message_id") - 1) * (step_s * 1_000_000))
    return numbered.select("message_id", at.alias("publish_ts"), at.alias("arrival_ts"), F.lit(1).alias("delivery_attempt"), "value")


def archive_payloads(archive: DataFrame) -> DataFrame:
    """Archive rows back to payloads, stamp carried along.

    Name and address already carry their wire quotes and are written verbatim;
    doubles are written in a form the parser reads back exactly (NaN included).
    """
    value = encode_payload(
        F.col("id").cast("string"), F.col("name"), F.col("address"),
        F.col("lon").cast("string"), F.col("lat").cast("string"), F.col("elevation").cast("string"),
        quote_text=False,
    )
    return archive.select(value.alias("value"), "timestamp")


def stamp_instant(stamp):
    """A ``yyyy-MM-dd_hh:mm`` stamp back to an instant (UTC, hours read as 00-11).

    The 12-hour stamp cannot tell 00:05 from 12:05; both become 00:05, which
    formats back to the same stamp.
    """
    def part(start, length):
        return F.substring(stamp, start, length).cast("int")

    return F.make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2) % 12, part(15, 2), F.lit(0), F.lit("UTC"))


def archive_replay_log(archive: DataFrame) -> DataFrame:
    """Archive rows as message-log rows whose arrival time is rebuilt from their stamp."""
    payloads = archive_payloads(archive)
    at = stamp_instant(F.col("timestamp"))
    return payloads.select(
        F.monotonically_increasing_id().alias("message_id"),
        at.alias("publish_ts"),
        at.alias("arrival_ts"),
        F.lit(1).alias("delivery_attempt"),
        "value",
    )
