"""Seed CSV checks and typing: the station lists before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.numbers import coerce_double, coerce_int, is_double_literal, is_int_literal
from stationflow.schemas import STATION_FIELDS
from stationflow.sources.seed_csv import seed_records

# Header names seen at the top of seed files, compared case-insensitively.
HEADER_IDS = ["id", "station_id"]
# Leading padding and byte-order marks stripped before the header check.
_HEADER_PADDING = "\ufeff" + "".join(chr(c) for c in range(0x21))

PROBLEMS = ["null_field", "header_repeat", "bad_id", "bad_elevation", "bad_lon", "bad_lat", "quote_in_text"]


def coerce_int_fields(rows: DataFrame, cols=("id", "elevation")) -> DataFrame:
    """file_name, line_no and ``cols`` as 32-bit integers (0 where not plain integers)."""
    return rows.select("file_name", "line_no", *[coerce_int(F.col(c)).alias(c) for c in cols])


def coerce_double_fields(rows: DataFrame, cols=("lon", "lat")) -> DataFrame:
    """file_name, line_no and ``cols`` as doubles (0.0 where not number literals)."""
    return rows.select("file_name", "line_no", *[coerce_double(F.col(c)).alias(c) for c in cols])


def _problem_flags() -> list:
    any_null = F.lit(False)
    for c in STATION_FIELDS:
        any_null = any_null | F.col(c).isNull()
    header_id = F.lower(F.rtrim(F.ltrim(F.col("id"), F.lit(_HEADER_PADDING)), F.lit(_HEADER_PADDING)))
    header = F.coalesce(header_id.isin(*HEADER_IDS), F.lit(False))

    def bad(c, check):
        return F.col(c).isNotNull() & ~check(F.col(c))

    quote = F.coalesce(F.col("name").contains('"'), F.lit(False)) | F.coalesce(
        F.col("address").contains('"'), F.lit(False)
    )
    return [
        any_null,
        header,
        bad("id", is_int_literal),
        bad("elevation", is_int_literal),
        bad("lon", is_double_literal),
        bad("lat", is_double_literal),
        quote,
    ]


def validate_seed_records(rows: DataFrame) -> DataFrame:
    """Every seed record with its list of problems (empty when clean)."""
    problems = F.array_compact(
        F.array(*[F.when(flag, F.lit(name)) for flag, name in zip(_problem_flags(), PROBLEMS)])
    )
    return seed_records(rows).select("*", problems.alias("problems"))


def faulty_seed_records(rows: DataFrame) -> DataFrame:
    """Records with at least one problem: file_name, line_no, problems."""
    return validate_seed_records(rows).where(F.size("problems") > 0).select("file_name", "line_no", "problems")


def seed_station_table(rows: DataFrame) -> DataFrame:
    """Seed records (no header line, no null field) typed with the feed's number rules."""
    complete = seed_records(rows).dropna(subset=STATION_FIELDS)
    return complete.select(
        "file_name",
        "line_no",
        coerce_int(F.col("id")).alias("id"),
        "name",
        "address",
        coerce_double(F.col("lon")).alias("lon"),
        coerce_double(F.col("lat")).alias("lat"),
        coerce_int(F.col("elevation")).alias("elevation"),
    )


def seed_station_versions(table: DataFrame) -> DataFrame:
    """Per id: records, distinct files, distinct (name, address, lon, lat, elevation) versions."""
    return table.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct(F.struct("name", "address", "lon", "lat", "elevation")).alias("versions"),
    )


def seed_duplicate_records(rows: DataFrame) -> DataFrame:
    """Six-field text combinations occurring in two or more seed records (null equals null)."""
    return (
        seed_records(rows)
        .groupBy(*STATION_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def station_coverage(listed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per station id of either table: seed records, deliveries, first and last arrival.

    Id 0 stands for unreadable ids and is left out. Counts are 0 on the side that lacks a station.
    """
    records = listed.where("id <> 0").groupBy("id").agg(F.count("*").alias("seed_records"))
    reports = delivered.where("id <> 0").groupBy("id").agg(
        F.count("*").alias("deliveries"), F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival")
    )
    return records.join(reports, "id", "full").na.fill(0, ["seed_records", "deliveries"]).select(
        "id", "seed_records", "deliveries", "first_arrival", "last_arrival"
    )
