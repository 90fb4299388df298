"""A live view of the feed: the first rows of each window, shown once as it closes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.commits import LOG_COLUMNS, commit_frontiers
from stationflow.operators.ingest import parse_stations
from stationflow.operators.windows import assign_windows
from stationflow.schemas import STATION
from stationflow.session import new_run_dir, stage_table
from stationflow.sinks.files import read_back, remove_own_folder
from stationflow.sinks.snapshots import committed_versions
from stationflow.streaming.sinks import write_batch

ORDER = ["id", "elevation", "message_id", "arrival_ts", "commit_ts"]
COMMITS = "commit_ts timestamp, arrival_ts timestamp"
HELD = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("position", T.IntegerType()), T.StructField("message_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()), T.StructField("commit_ts", T.TimestampType()), *STATION.fields,
])


def start_window_previews(
    log: DataFrame, out_path: str, checkpoint_path: str, length_s: int, slide_s: int, delay_s: int,
    limit: int = 500, trigger: dict | None = None,
) -> StreamingQuery:
    """Start the query that shows up to ``limit`` rows of each window as it closes.

    A window closes once the log holds an arrival ``delay_s`` after its end; rows of later commits
    are not shown. ``log`` brings whole commits in order of ``commit_ts``, one or several at a time:
    how many does not matter.

    Between micro-batches the query keeps the first rows of each open window, never more than
    ``limit``, and the last commits' newest arrivals. They lie in a folder of the checkpoint, one
    version for each batch. A batch that is run again reads the version before it, so it shows the
    same rows.
    """
    state, made = os.path.join(checkpoint_path, "previews"), []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, delay = batch.sparkSession, F.make_dt_interval(secs=F.lit(delay_s))
        earlier = [v for v in committed_versions(spark, f"{state}/rows") if v < batch_id]
        name = f"version={earlier[-1]}" if earlier else "none"
        known = read_back(spark, f"{state}/commits/{name}", COMMITS)
        commits = known.unionByName(batch.select(*known.columns))
        frontiers = stage_table(commit_frontiers(commits), "commit-frontiers")
        newest, last = commits.agg(F.max("arrival_ts"), F.max("commit_ts")).first()
        if newest is None:
            return
        rows = parse_stations(batch.join(frontiers, "commit_ts"), (*LOG_COLUMNS, "frontier"))
        rows = assign_windows(rows, "arrival_ts", length_s, slide_s)
        timely = rows.where(F.col("frontier").isNull() | (F.col("window_end") > F.col("frontier") - delay))
        held = read_back(spark, f"{state}/rows/{name}", HELD)
        first = F.row_number().over(Window.partitionBy("window_start").orderBy(*ORDER))
        rows = held.drop("position").unionByName(timely.drop("frontier")).withColumn("position", first)
        scratch = new_run_dir(spark, "first-rows")
        rows.where(F.col("position") <= limit).select(*HELD.names).write.parquet(scratch)
        rows = spark.read.schema(HELD).parquet(scratch)
        closed = F.col("window_end") <= F.lit(newest) - delay
        write_batch(rows.where(closed), batch_id, out_path)
        # Of the commits before the last one, their newest arrival is all that later ones need.
        older = F.when(F.col("commit_ts") == F.lit(last), F.col("commit_ts")).otherwise(F.lit(last) - F.expr("interval 1 microsecond"))
        commits = commits.groupBy(older.alias("commit_ts")).agg(F.max("arrival_ts").alias("arrival_ts"))
        for kind, table in (("commits", commits), ("rows", rows.where(~closed))):
            table.write.mode("overwrite").parquet(f"{state}/{kind}/version={batch_id}")
        remove_own_folder(spark, scratch)
        made.append(batch_id)
        if len(made) > 2:
            gone = made.pop(0)
            for kind in ("commits", "rows"):
                remove_own_folder(spark, f"{state}/{kind}/version={gone}")

    writer = log.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_previews(spark, out_path: str) -> DataFrame:
    """The rows shown so far, in each window numbered from 1."""
    shown = read_back(spark, out_path, T.StructType([*HELD, T.StructField("batch_id", T.LongType())]))
    return shown.drop("batch_id", "commit_ts")
