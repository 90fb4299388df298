"""Stateless streaming ingest: every delivery parsed into a table, rejects quarantined."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.stamps import utc_wall_clock, write_stamp
from stationflow.operators.ingest import parse_stations, reject_messages
from stationflow.sinks.files import read_back, read_matching
from stationflow.streaming.sinks import write_batch

KEEP = ("message_id", "arrival_ts")


def start_ingest(
    log_stream: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    stamp: bool = False,
    trigger: dict | None = None,
    then: Callable[[DataFrame, int, int | None], None] | None = None,
) -> StreamingQuery:
    """Parse each micro-batch of the log into the station table and the quarantine.

    Both outputs are partitioned by arrival date and batch id and written with
    partition overwrite, so a retried or replayed batch leaves one copy of each
    row per copy in the log.  With ``stamp`` the table rows also get the
    feed's write stamp of their arrival time (the archive form).

    ``then`` goes on with each batch before it counts as done: it gets the rows
    just written to the table, the batch id, and the newest arrival among all the
    batch's deliveries, readable or not, in microseconds (None without any).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table = parse_stations(batch, KEEP)
        if stamp:
            table = table.withColumn("timestamp", write_stamp(F.col("arrival_ts")))
        day = F.to_date(utc_wall_clock(F.col("arrival_ts")))
        write_batch(table.withColumn("arrival_date", day), batch_id, table_path, ("arrival_date",))
        rejects = reject_messages(batch, KEEP).withColumn("arrival_date", day)
        write_batch(rejects, batch_id, quarantine_path, ("arrival_date",))
        if then:
            newest = batch.agg(F.unix_micros(F.max("arrival_ts"))).first()[0]
            then(read_matching(batch.sparkSession, f"{table_path}/arrival_date=*/batch_id={batch_id}", table.schema), batch_id, newest)

    return (
        log_stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


_TAGS = [T.StructField("arrival_date", T.DateType()), T.StructField("batch_id", T.LongType())]


def read_table(spark, path: str, stamp: bool = False) -> DataFrame:
    """Station rows written by ``start_ingest`` (partition tags dropped)."""
    fields = [
        T.StructField("message_id", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()), T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()), T.StructField("elevation", T.IntegerType()),
    ]
    if stamp:
        fields.append(T.StructField("timestamp", T.StringType()))
    return read_back(spark, path, T.StructType([*fields, *_TAGS])).drop("batch_id", "arrival_date")


def read_quarantine(spark, path: str) -> DataFrame:
    """Rejected lines written by ``start_ingest`` (partition tags dropped)."""
    fields = [
        T.StructField("message_id", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("line", T.StringType()), T.StructField("field_count", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
    return read_back(spark, path, T.StructType([*fields, *_TAGS])).drop("batch_id", "arrival_date")
