"""Elevations that could not be read, or are marked as missing, taken from the station's last good one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.numbers import is_int_literal
from stationflow.functions.stamps import epoch_floor
from stationflow.operators.ingest import parse_split, split_log
from stationflow.session import stage_table

MISSING = -9999
CHUNK_S = 300


def repair_elevations(log: DataFrame, chunk_s: int = CHUNK_S) -> DataFrame:
    """Parsed rows with ``parsed_elevation``, ``elevation`` after the repair and ``is_bad``.

    An elevation is bad if its text is no 32-bit integer or if it is -9999. It is replaced by that of
    the station's nearest earlier row (by arrival, then message id) with a good one, or by null. Id 0
    stands for no station, so bad elevations there become null.

    A station's rows are put in order within five minutes at a time. What earlier chunks leave is
    carried over through one row per station and chunk, so no task sorts all rows of a busy station.
    """
    keep = ("message_id", "arrival_ts")
    unreadable = ~is_int_literal(F.get("fields", F.lit(5)))
    rows = parse_split(split_log(log, keep).withColumn("unreadable", unreadable), (*keep, "unreadable"))
    bad = F.col("unreadable") | (F.col("elevation") == MISSING)
    rows = rows.select(*keep, "id", F.col("elevation").alias("parsed_elevation"), bad.alias("is_bad"))
    rows = stage_table(rows.withColumn("good", F.when(~F.col("is_bad"), F.col("parsed_elevation"))), "readings")

    known = rows.where("id <> 0").withColumn("chunk", epoch_floor(F.col("arrival_ts"), chunk_s))
    ends = known.where("not is_bad").groupBy("id", "chunk").agg(F.max_by("good", F.struct("arrival_ts", "message_id")).alias("end"))
    chunks = known.where("is_bad").select("id", "chunk").distinct().join(ends, ["id", "chunk"], "full")
    before = Window.partitionBy("id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("id", "chunk", F.last("end", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("id", "chunk").orderBy("arrival_ts", "message_id").rowsBetween(Window.unboundedPreceding, 0)
    filled = known.withColumn("last", F.last("good", ignorenulls=True).over(so_far)).join(carried, ["id", "chunk"])
    columns = [*keep, "id", "parsed_elevation"]
    filled = filled.select(*columns, F.coalesce("last", "carried").alias("elevation"), "is_bad")
    return filled.unionByName(rows.where("id = 0").select(*columns, F.col("good").alias("elevation"), "is_bad"))
