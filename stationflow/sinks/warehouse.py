"""Appending stamped rows to a warehouse table, staged through object storage.

The rows are first written as Parquet to a staging folder (on a cluster, a
bucket the warehouse can load from), then loaded into the target with any
Spark connector chosen by ``fmt`` and ``options``.  A connector that loads from
a bucket itself (such as a BigQuery connector with a temporary bucket option)
can be given that option instead; the staging copy then serves as the record
of what was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.stamps import write_stamp


def stamp_rows(df: DataFrame, at=None, pattern: str | None = None) -> DataFrame:
    """Add ``timestamp``: ``at`` (default: the current time) as the feed's text stamp."""
    when = F.current_timestamp() if at is None else at
    return df.withColumn("timestamp", write_stamp(when) if pattern is None else write_stamp(when, pattern))


def append_table(
    df: DataFrame,
    staging_path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Stage ``df`` and append it to the target; returns the staged rows."""
    df.write.mode("overwrite").parquet(staging_path)
    staged = df.sparkSession.read.parquet(staging_path)
    writer = staged.write.mode("append").format(fmt).options(**(options or {}))
    if table_name is not None:
        writer.saveAsTable(table_name)
    else:
        writer.save()
    return staged


def load_once(rows: DataFrame, table_dir: str, load_id: str) -> None:
    """Add the rows of a load to a Parquet warehouse table; the same load again takes their place.

    Each load is a folder of the table, so neither a retry nor equal rows of other
    loads change what the table holds.
    """
    rows.write.mode("overwrite").parquet(f"{table_dir}/load={load_id}")
