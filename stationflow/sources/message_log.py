"""The message log: one row per delivery, read as a batch or as a stream.

The log is Parquet with a fixed schema (``schemas.MESSAGE_LOG``); the schema is
declared, never inferred, so a stream can start on an empty folder.  The
consumer only needs the *envelope*: message id, payload bytes, arrival time.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_message_log(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The whole log as a batch, every column, rows and repeats kept."""
    return spark.read.schema(schemas.MESSAGE_LOG).parquet(*_paths(paths))


def to_envelope(log: DataFrame) -> DataFrame:
    """Project deliveries to ``message_id, value, arrival_ts``."""
    return log.select("message_id", "value", "arrival_ts")


def read_envelopes(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Batch read of the log projected to the envelope; only three columns are scanned."""
    return to_envelope(read_message_log(spark, paths))


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The stream source watches folders; a table stored as a single file is
    given as an exact-name glob of its folder instead.
    """
    from stationflow.sinks.files import is_file

    if is_file(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return os.path.join(parent, "{" + name + "}")
    return path


def stream_message_log(
    spark: SparkSession, path: str, max_bytes_per_trigger: int = 16 << 30, schema=schemas.ENVELOPE
) -> DataFrame:
    """The log folder as a streaming source with a declared schema (the envelope by default).

    New Parquet files are picked up in the order they appear; the source offsets
    live in the query's checkpoint, so a restart neither skips nor repeats files.
    A micro-batch takes files of ``max_bytes_per_trigger`` in all (one file at
    least), so a backlog is read in bounded steps and the watermark moves along.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(streamable_path(spark, path))


def read_queue_stream(
    spark: SparkSession,
    fmt: str,
    options: dict[str, str] | None = None,
    value_col: str = "value",
    time_col: str = "timestamp",
    id_col: str | None = None,
    schema=None,
) -> DataFrame:
    """Any streaming connector (a queue subscription, Kafka, files) as envelopes.

    The connector is chosen by ``fmt`` and ``options``; its payload column and
    receive-time column are mapped to ``value`` and ``arrival_ts``.  Messages
    are acknowledged by the connector once the micro-batch that read them has
    been committed to the query's checkpoint.  Kafka's ``value`` and
    ``timestamp`` columns fit the defaults.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.load()
    message_id = F.col(id_col).cast("long") if id_col else F.lit(None).cast("long")
    return raw.select(
        message_id.alias("message_id"),
        F.col(value_col).cast("binary").alias("value"),
        F.col(time_col).cast("timestamp").alias("arrival_ts"),
    )
