"""Jobs on the message log: reading, decoding, parsing, quality and delivery reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.stamps import utc_wall_clock, write_stamp
from stationflow.functions.text import strip_wire_quotes
from stationflow.operators import deliveries, history, reports
from stationflow.operators import ingest as ing
from stationflow.plans.common import messages, messages_path, parsed
from stationflow.session import new_run_dir, tune_session
from stationflow.sinks.files import overwrite_partitions, read_back
from stationflow.sinks.snapshots import upsert
from stationflow.sources.message_log import read_envelopes


def read_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log as envelopes (message_id, value, arrival_ts) with the declared schema."""
    tune_session(spark)
    return read_envelopes(spark, messages_path(tables_dir))


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period during which a station's record stayed the same, with its deliveries."""
    return history.station_history(ing.parse_stations(messages(spark, tables_dir), ("message_id", "arrival_ts", "publish_ts")))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload bytes to text lines, invalid UTF-8 replaced; every delivery kept."""
    return ing.decode_messages(messages(spark, tables_dir))


def drop_empty_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded lines without null and zero-length payloads."""
    return ing.drop_empty(ing.decode_messages(messages(spark, tables_dir)))


def split_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty line split into its fields, quotes kept."""
    return ing.split_log(messages(spark, tables_dir)).select("message_id", "arrival_ts", "fields")


def parse_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed station table: one row per parsable delivery."""
    return parsed(spark, tables_dir)


def reject_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot form a station record, written to a quarantine and returned.

    The quarantine is partitioned by arrival date and written with partition
    overwrite, so running the job again does not duplicate it.
    """
    rejects = ing.reject_messages(messages(spark, tables_dir))
    path = os.path.join(new_run_dir(spark, "quarantine"), "rejected_lines")
    day = F.to_date(utc_wall_clock(F.col("arrival_ts")))
    dated = rejects.withColumn("arrival_date", day)
    overwrite_partitions(dated, path, ["arrival_date"])
    return read_back(spark, path, dated.schema).select("message_id", "arrival_ts", "line", "field_count", "reason")


def strip_quote_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed stations with the wire quotes removed from name and address."""
    return parsed(spark, tables_dir).withColumn("name", strip_wire_quotes(F.col("name"))).withColumn(
        "address", strip_wire_quotes(F.col("address"))
    )


def stamp_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery with the feed's text write stamp of its arrival time."""
    return messages(spark, tables_dir).select(
        "message_id", "arrival_ts", write_stamp(F.col("arrival_ts")).alias("timestamp")
    )


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of deliveries, dropped, rejected and parsed lines, and of zero-filled fields."""
    return reports.ingest_quality_report(messages(spark, tables_dir))


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message id: its first delivery, every column unchanged."""
    return deliveries.dedupe_redeliveries(messages(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that arrived more than five minutes after publishing, with the delay in seconds."""
    return deliveries.late_deliveries(messages(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids logged more than once: rows, distinct deliveries, first and last arrival."""
    return deliveries.redelivery_report(messages(spark, tables_dir))


def message_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and distinct messages per minute of arrival time."""
    return deliveries.message_rate_per_minute(messages(spark, tables_dir))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 delivery lag per hour of publishing."""
    return deliveries.arrival_lag_quantiles(messages(spark, tables_dir))


LATEST_SCHEMA_COLUMNS = ["id", "name", "address", "lon", "lat", "elevation", "arrival_ts", "message_id"]


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge rule of the station table: per id keep the newer row (arrival, then message id)."""
    both = current.unionByName(updates)
    return reports.latest_station_record(both)


def latest_station_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station table holding each station's most recently received record.

    The parsed feed is reduced to one row per id and merged into a versioned
    station table, replacing a row only with a newer one.
    """
    latest = reports.latest_station_record(parsed(spark, tables_dir))
    table_dir = new_run_dir(spark, "latest-station")
    return upsert(spark, table_dir, latest, merge_latest)


# DuckDB statements of the delivery jobs, over a view named ``station_messages``.
DEDUPE_REDELIVERIES_SQL = """
SELECT message_id, publish_ts, arrival_ts, delivery_attempt, value FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY arrival_ts) AS rn FROM station_messages
) WHERE rn = 1
"""

LATE_DELIVERIES_SQL = """
SELECT message_id, publish_ts, arrival_ts,
       (epoch_us(arrival_ts) - epoch_us(publish_ts)) / 1e6 AS delay_seconds, delivery_attempt
FROM station_messages WHERE epoch_us(arrival_ts) - epoch_us(publish_ts) > 300000000
"""

REDELIVERY_REPORT_SQL = """
SELECT message_id, count(*) AS log_rows, count(DISTINCT arrival_ts) AS deliveries,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM station_messages GROUP BY message_id HAVING count(*) > 1
"""

MESSAGE_RATE_PER_MINUTE_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(arrival_ts) / 60000000) * 60000000 AS BIGINT)) AS minute_start,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages
FROM station_messages GROUP BY 1
"""

STAMP_ROWS_SQL = """
SELECT message_id, arrival_ts,
       strftime(CAST(timezone('UTC', arrival_ts) AS TIMESTAMP), '%Y-%m-%d_%I:%M') AS timestamp
FROM station_messages
"""
