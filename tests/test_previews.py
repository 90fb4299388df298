"""Window previews equal the batch preview without late rows, however the log is cut."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from stationflow.operators.ingest import parse_stations
from stationflow.operators.windows import assign_windows
from stationflow.plans.commits import stream_late_rows
from stationflow.plans.streams import stream_window_preview
from stationflow.schemas import COMMITTED_LOG
from stationflow.sources.message_log import stream_message_log
from stationflow.streaming.previews import read_previews, start_window_previews
from stationflow.streaming.runner import run_for

KEYS = ["window_start", "window_end", "message_id", "arrival_ts", "commit_ts", "id", "name", "address", "elevation"]


def test_previews_equal_batch(spark, small_dir, scratch):
    log = spark.read.schema(COMMITTED_LOG).parquet(os.path.join(small_dir, "station_log.parquet"))
    rows = assign_windows(parse_stations(log, ("message_id", "arrival_ts", "commit_ts")), "arrival_ts", 600, 300).select(*KEYS)
    horizon = F.lit(log.agg(F.max("arrival_ts")).first()[0]) - F.expr("interval 4 hours")
    rows = rows.exceptAll(stream_late_rows(spark, small_dir).select(*KEYS)).where(F.col("window_end") <= horizon)
    order = Window.partitionBy("window_start").orderBy("id", "elevation", "message_id", "arrival_ts", "commit_ts")
    want = rows.withColumn("position", F.row_number().over(order)).drop("commit_ts").cache()

    whole = stream_window_preview(spark, small_dir).select(*want.columns)
    assert whole.count() == want.where("position <= 500").count() > 0
    assert whole.exceptAll(want).count() == 0

    # Whole commits in several files, the stream stopped between them, and five rows for each window.
    cuts = ["2026-03-01", "2026-03-07 09:00:00", "2026-03-07 21:00:00", "2026-03-08 12:00:00", "2026-04-01"]
    for start, end in zip(cuts, cuts[1:]):
        part = log.where((F.col("commit_ts") >= start) & (F.col("commit_ts") < end))
        part.coalesce(1).write.mode("append").parquet(scratch + "/log")
        stream = stream_message_log(spark, scratch + "/log", 1, COMMITTED_LOG)
        run_for([start_window_previews(stream, scratch + "/out", scratch + "/ckpt", 600, 300, 4 * 3600, limit=5)], 0)
    cut = read_previews(spark, scratch + "/out").select(*want.columns)
    assert cut.count() == want.where("position <= 5").count()
    assert cut.exceptAll(want.where("position <= 5")).count() == 0
