"""Ingest: message payloads to typed station rows, with rejects kept apart.

Steps, all JVM-side column expressions (no Python per row):

1. ``decode_messages``  - payload bytes to text, invalid UTF-8 replaced.
2. ``drop_empty``       - null and zero-length lines are dropped.
3. ``split_payloads``   - split at separating commas, quotes kept.
4. ``parse_stations``   - six fields or more become a typed row; numbers
   are zero-filled where the text is bad; extra fields are ignored.
5. ``reject_messages``  - lines with fewer than six fields, which the original
   job would have crashed on, go to a quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.numbers import (
    coerce_int,
    coerce_trimmed_double,
    is_double_literal,
    is_int_literal,
    trim_padding,
)
from stationflow.functions.text import REGULAR_LINE, decode_utf8, split_trimmed

STATION_WIDTH = 6
REJECT_REASON = "too_few_fields"


def decode_messages(log: DataFrame, keep: tuple[str, ...] = ("message_id", "arrival_ts")) -> DataFrame:
    """``value`` bytes to a ``line`` of text; the ``keep`` columns are copied."""
    return log.select(*keep, decode_utf8(F.col("value")).alias("line"))


def drop_empty(lines: DataFrame) -> DataFrame:
    """Keep lines with at least one character; white-space-only lines pass."""
    return lines.where(F.length("line") > 0)


def split_payloads(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the line split at commas outside double quotes.

    The split is produced by a one-element generator. Filters on a generator's
    output stay above it, so a later filter on the number of fields does not
    make the optimizer split each line a second time. Only the line goes
    through the generator; the other columns pass alongside it and are pruned
    from the scan when a job does not use them.
    """
    others = [c for c in lines.columns if c != "line"]
    trimmed = lines.withColumn("_trimmed", F.rtrim("line", F.lit(",")))
    pair = F.struct(F.col("line").alias("line"), split_trimmed(F.col("_trimmed")).alias("fields"))
    return trimmed.select(*others, F.inline(F.array(pair)))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def type_fields(split: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The six station columns from ``fields``, with the zero-fill rules.

    Two projections: the first pulls out the field texts and trims the
    coordinates once, so the optimizer does not repeat the trim for the
    literal check and the cast.
    """
    texts = split.select(
        *keep,
        _field(0).alias("_id"),
        _field(1).alias("name"),
        _field(2).alias("address"),
        trim_padding(_field(3)).alias("_lon"),
        trim_padding(_field(4)).alias("_lat"),
        _field(5).alias("_elevation"),
    )
    return texts.select(
        *keep,
        coerce_int(F.col("_id")).alias("id"),
        "name",
        "address",
        coerce_trimmed_double(F.col("_lon")).alias("lon"),
        coerce_trimmed_double(F.col("_lat")).alias("lat"),
        coerce_int(F.col("_elevation")).alias("elevation"),
    )


def split_log(log: DataFrame, keep: tuple[str, ...] = ("message_id", "arrival_ts")) -> DataFrame:
    """Decode, split and drop empty lines: ``keep`` columns, ``line``, ``fields``.

    The empty-line filter comes after the split's generator (see ``split_payloads``).
    """
    return drop_empty(split_payloads(decode_messages(log, keep)))


def parse_split(split: DataFrame, keep: tuple[str, ...] = ("message_id", "arrival_ts")) -> DataFrame:
    """Typed station rows from split lines with at least six fields."""
    return type_fields(split.where(F.size("fields") >= STATION_WIDTH), keep)


def reject_split(split: DataFrame, keep: tuple[str, ...] = ("message_id", "arrival_ts")) -> DataFrame:
    """Split lines with fewer than six fields, with their field count and a reason."""
    return split.where(F.size("fields") < STATION_WIDTH).select(
        *keep,
        "line",
        F.size("fields").alias("field_count"),
        F.lit(REJECT_REASON).alias("reason"),
    )


def parse_stations(log: DataFrame, keep: tuple[str, ...] = ("message_id", "arrival_ts")) -> DataFrame:
    """The typed station table from the message log, one row per parsable delivery."""
    return parse_split(split_log(log, keep), keep)


def reject_messages(log: DataFrame, keep: tuple[str, ...] = ("message_id", "arrival_ts")) -> DataFrame:
    """The quarantine: deliveries whose line cannot form a station record.

    Regular lines are told by one match, so only the few others are split.
    """
    lines = decode_messages(log, keep).where(~F.col("line").rlike(REGULAR_LINE))
    return reject_split(drop_empty(split_payloads(lines)), keep)


def field_quality_flags() -> list[Column]:
    """Per parsed line: which numeric fields were not literals and were zero-filled."""
    return [
        (~is_int_literal(_field(0))).alias("bad_id"),
        (~(is_double_literal(_field(3)) & is_double_literal(_field(4)))).alias("bad_coordinate"),
        (~is_int_literal(_field(5))).alias("bad_elevation"),
    ]


def ingest_status(log: DataFrame, keep: tuple[str, ...] = ("message_id", "arrival_ts")) -> DataFrame:
    """Every delivery with its fate: status 'dropped', 'rejected' or 'parsed'.

    The six station columns are filled for parsed rows only.  One pass, no
    filter: each input row gives exactly one output row.
    """
    lines = split_payloads(decode_messages(log, keep))
    dropped = F.col("line").isNull() | (F.length("line") == 0)
    wide = F.coalesce(F.size("fields") >= STATION_WIDTH, F.lit(False))
    status = F.when(dropped, "dropped").when(wide, "parsed").otherwise("rejected")
    typed = type_fields(lines.withColumn("_status", status), (*keep, "_status"))
    ok = F.col("_status") == "parsed"
    return typed.select(
        *keep,
        F.col("_status").alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("id", "name", "address", "lon", "lat", "elevation")],
    )
