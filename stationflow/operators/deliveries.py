"""Delivery-level jobs on the message log: redeliveries, lateness, rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.stamps import epoch_floor
from stationflow.operators.ingest import ingest_status

LOG_COLUMNS = ["message_id", "publish_ts", "arrival_ts", "delivery_attempt", "value"]


def dedupe_redeliveries(log: DataFrame) -> DataFrame:
    """One row per message_id: its first delivery (smallest arrival_ts).

    Rows alike in message_id and arrival_ts are copies, so any of them will
    do.  ``min`` over a struct led by arrival_ts picks the first delivery with
    a partial aggregate on each task before the shuffle.
    """
    first = F.min(F.struct("arrival_ts", "publish_ts", "delivery_attempt", "value")).alias("_first")
    return log.groupBy("message_id").agg(first).select(
        "message_id", "_first.publish_ts", "_first.arrival_ts", "_first.delivery_attempt", "_first.value"
    )


def first_delivered_levels(log: DataFrame) -> DataFrame:
    """Station id and elevation of each message's first delivery, where that one parses.

    Every delivery is parsed before the first is chosen, so the shuffle carries a
    few numbers per message and no payload.  One that does not parse still counts
    as the first delivery; its null id drops it afterwards.
    """
    parsed = ingest_status(log, ("message_id", "publish_ts", "arrival_ts", "delivery_attempt"))
    first = F.min(F.struct("arrival_ts", "publish_ts", "delivery_attempt", "id", "elevation")).alias("_first")
    rows = parsed.groupBy("message_id").agg(first).where(F.col("_first.id").isNotNull())
    return rows.select("message_id", "_first.publish_ts", "_first.arrival_ts", "_first.id", "_first.elevation")


def delay_seconds(arrival: str = "arrival_ts", publish: str = "publish_ts"):
    """arrival minus publish in seconds, microsecond precision."""
    return (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(publish))) / F.lit(1_000_000.0)


def late_deliveries(log: DataFrame, threshold_s: int = 300) -> DataFrame:
    """Deliveries that arrived more than ``threshold_s`` seconds after publishing."""
    delay = delay_seconds()
    return log.where(
        F.unix_micros("arrival_ts") - F.unix_micros("publish_ts") > threshold_s * 1_000_000
    ).select("message_id", "publish_ts", "arrival_ts", delay.alias("delay_seconds"), "delivery_attempt")


def redelivery_report(log: DataFrame) -> DataFrame:
    """Message ids logged more than once: rows, distinct deliveries, first and last arrival."""
    return (
        log.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("log_rows"),
            F.count_distinct("arrival_ts").alias("deliveries"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("log_rows") > 1)
    )


def message_rate_per_minute(log: DataFrame) -> DataFrame:
    """Deliveries and distinct message ids per UTC minute of arrival."""
    return log.groupBy(epoch_floor(F.col("arrival_ts"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
    )


def arrival_lag_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 delivery lag per UTC hour of publishing.

    ``percentile_approx`` keeps a mergeable summary per hour whose rank error
    is at most deliveries / accuracy, and returns values that occur in the input.
    """
    q = F.percentile_approx(delay_seconds(), [0.5, 0.95, 0.99], accuracy)
    return log.groupBy(epoch_floor(F.col("publish_ts"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("deliveries"), q.alias("_q")
    ).select(
        "hour_start", "deliveries",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )
