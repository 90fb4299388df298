"""Micro-batch writes that are safe to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.sinks.files import overwrite_partitions


def write_batch(df: DataFrame, batch_id: int, path: str, partition_cols: tuple[str, ...] = ()) -> None:
    """Write one micro-batch into partitions tagged with its batch id.

    ``foreachBatch`` may run a batch again after a failure or restart; the
    dynamic partition overwrite then replaces that batch's files instead of
    adding a second copy.  Batch ids restart with a new checkpoint, so an
    output folder belongs to one checkpoint.
    """
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    overwrite_partitions(tagged, path, [*partition_cols, "batch_id"])
