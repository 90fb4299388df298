"""Appending new messages to the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.sinks.files import read_back


def append_messages(payloads: DataFrame, log_dir: str, elsewhere: DataFrame | None = None) -> DataFrame:
    """Append one new log row per payload to ``log_dir``; returns these rows only, read back.

    New message ids lie above the largest id already in the log, including
    ``elsewhere``, messages of the same log kept in other folders; they are made unique with
    ``monotonically_increasing_id``.  Publish and arrival times are the write
    time and the attempt is 1.  Earlier files of the log are never touched.
    """
    spark = payloads.sparkSession
    held = read_back(spark, log_dir, schemas.MESSAGE_LOG).select("message_id")
    if elsewhere is not None:
        held = held.union(elsewhere.select("message_id"))
    base = held.agg(F.max("message_id")).first()[0] or 0
    now = F.current_timestamp()
    rows = payloads.select(
        (F.lit(base + 1).cast("long") + F.monotonically_increasing_id()).alias("message_id"),
        now.alias("publish_ts"),
        now.alias("arrival_ts"),
        F.lit(1).alias("delivery_attempt"),
        F.col("value").cast("binary").alias("value"),
    )
    rows.write.mode("append").parquet(log_dir)
    return spark.read.schema(schemas.MESSAGE_LOG).parquet(log_dir).where(F.col("message_id") > base)
