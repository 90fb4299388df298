"""Jobs on the seed CSV files and the publisher side of the feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import feed, seed
from stationflow.plans.common import archive, messages, parsed, seed_rows
from stationflow.session import new_run_dir, stage_table
from stationflow.sinks.message_log import append_messages
from stationflow.sources.seed_csv import scan_station_csv


def coerce_int_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed id and elevation texts as 32-bit integers, 0 where not plain integers."""
    return seed.coerce_int_fields(seed_rows(spark, tables_dir))


def coerce_double_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed lon and lat texts as doubles, 0.0 where not number literals."""
    return seed.coerce_double_fields(seed_rows(spark, tables_dir))


def validate_station_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faulty seed records with their problems; faulty and clean records are written apart."""
    checked = seed.validate_seed_records(seed_rows(spark, tables_dir))
    out = new_run_dir(spark, "seed-validation")
    faulty = checked.where(F.size("problems") > 0)
    faulty.write.parquet(os.path.join(out, "quarantine"))
    checked.where(F.size("problems") == 0).drop("problems").write.parquet(os.path.join(out, "clean"))
    return spark.read.parquet(os.path.join(out, "quarantine")).select("file_name", "line_no", "problems")


def seed_station_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed records (headers and records with nulls left out) typed into the station schema."""
    return seed.seed_station_table(seed_rows(spark, tables_dir))


def seed_station_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station id in the seed files: records, files and distinct versions of its values."""
    return seed.seed_station_versions(seed.seed_station_table(seed_rows(spark, tables_dir)))


def seed_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-field seed records occurring more than once across the files."""
    return seed.seed_duplicate_records(seed_rows(spark, tables_dir))


def encode_station_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed records as wire payloads: name and address quoted without escaping."""
    return feed.encode_station_payloads(seed_rows(spark, tables_dir))


def escape_quote_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed records as wire payloads with inner double quotes doubled."""
    return feed.encode_station_payloads(seed_rows(spark, tables_dir), escape_quotes=True)


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations of the seed files and the feed, with how often each lists or delivers them."""
    return seed.station_coverage(seed_station_table(spark, tables_dir), parsed(spark, tables_dir))


def replay_table_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seed rows twice, numbered by pass, as the publisher replays its files."""
    return feed.replay_passes(seed_rows(spark, tables_dir), 2)


def publish_seed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two passes of seed payloads, appended to a message log; returns the published rows."""
    published = feed.publish_payloads(seed_rows(spark, tables_dir), 2)
    out = new_run_dir(spark, "publish")
    published.write.parquet(os.path.join(out, "published"))
    rows = spark.read.parquet(os.path.join(out, "published")).select("file_name", "line_no", "pass_no", "value")
    append_messages(rows.select("value"), os.path.join(out, "message_log"))
    return rows


def publish_csv_folder(spark: SparkSession, folder: str, log_dir: str, passes: int = 2) -> DataFrame:
    """Read every station CSV file below ``folder`` and append its records to a message log.

    Each record is published once per pass.  Returns what was appended, as
    file_path, value and pass_no.
    """
    records = scan_station_csv(spark, folder, multiline=True)
    payloads = records.select("file_path", feed.record_payload().alias("value"))
    published = stage_table(feed.replay_passes(payloads, passes), "published")
    append_messages(published.select("value"), log_dir)
    return published


def write_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed payloads appended to a log after the existing one; returns the appended rows.

    New ids start above every id of the existing log, which is read but never
    rewritten; the new rows go to a separate folder of the same log.
    """
    payloads = feed.encode_station_payloads(seed_rows(spark, tables_dir)).select("value")
    log_dir = os.path.join(new_run_dir(spark, "message-log"), "appended")
    return append_messages(payloads, log_dir, messages(spark, tables_dir))


def replay_archive_to_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows as payloads (stamp carried), also appended to a replay log."""
    payloads = feed.archive_payloads(archive(spark, tables_dir))
    out = new_run_dir(spark, "replay")
    payloads.write.parquet(os.path.join(out, "payloads"))
    staged = spark.read.parquet(os.path.join(out, "payloads"))
    append_messages(staged.select("value"), os.path.join(out, "message_log"))
    return staged


# DuckDB statements of the seed jobs, over a view named ``station_csv_rows``.
COERCE_INT_FIELDS_SQL = """
SELECT file_name, line_no,
       COALESCE(CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END, 0) AS id,
       COALESCE(CASE WHEN regexp_full_match(elevation, '[+-]?[0-9]+') THEN TRY_CAST(elevation AS INTEGER) END, 0)
         AS elevation
FROM station_csv_rows
"""

SEED_DUPLICATE_RECORDS_SQL = """
SELECT id, name, address, lon, lat, elevation, count(*) AS copies
FROM station_csv_rows WHERE line_no <> 1
GROUP BY ALL HAVING count(*) >= 2
"""

REPLAY_TABLE_PASSES_SQL = """
SELECT s.*, CAST(p AS INTEGER) AS pass_no FROM station_csv_rows s, range(1, 3) AS r(p)
"""

ENCODE_STATION_PAYLOADS_SQL = """
SELECT file_name, line_no,
       encode(concat_ws(',', coalesce(id, ''), '"' || coalesce(name, '') || '"',
                        '"' || coalesce(address, '') || '"', coalesce(lon, ''), coalesce(lat, ''),
                        coalesce(elevation, ''))) AS value
FROM station_csv_rows WHERE line_no <> 1
"""

ESCAPE_QUOTE_PAYLOADS_SQL = """
SELECT file_name, line_no,
       encode(concat_ws(',', coalesce(id, ''), '"' || replace(coalesce(name, ''), '"', '""') || '"',
                        '"' || replace(coalesce(address, ''), '"', '""') || '"', coalesce(lon, ''),
                        coalesce(lat, ''), coalesce(elevation, ''))) AS value
FROM station_csv_rows WHERE line_no <> 1
"""
