"""Station histories: the periods during which a station's record stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import stage_table

RECORD = ("name", "address", "lon", "lat", "elevation")


def station_history(stations: DataFrame) -> DataFrame:
    """One row per version of each station, numbered from 1 in order of publishing.

    ``stations`` has the station columns, publish_ts, message_id and arrival_ts, which order a
    station's deliveries. A version is a run of deliveries with an equal record; it is valid until
    the next one begins. Id 0, which stands for bad text, is no station.

    Deliveries are put in order within each station and hour, and the hours are then chained
    through one row each, so that a station with very many messages is spread over many tasks.
    """
    hour = F.coalesce(F.floor(F.unix_seconds("publish_ts") / 3600), F.lit(-(2**40)))
    rows = stations.where("id <> 0").select(
        "id", hour.alias("hour"), "publish_ts", "message_id", "arrival_ts", F.struct(*RECORD).alias("record")
    )
    in_order = Window.partitionBy("id", "hour").orderBy("publish_ts", "message_id", "arrival_ts")
    new = (~F.lag("record").over(in_order).eqNullSafe(F.col("record"))).cast("int")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = rows.withColumn("new", new).withColumn("run", F.sum("new").over(so_far))
    runs = runs.groupBy("id", "hour", "run").agg(
        F.first("record").alias("record"), F.min("publish_ts").alias("valid_from"), F.count("*").alias("deliveries")
    )
    runs = stage_table(runs, "station-runs")

    hours = runs.groupBy("id", "hour").agg(
        F.min_by("record", "run").alias("first"), F.max_by("record", "run").alias("last"), F.max("run").alias("runs")
    )
    by_hour = Window.partitionBy("id").orderBy("hour")
    goes_on = F.lag("last").over(by_hour).eqNullSafe(F.col("first")).cast("int")
    hours = hours.withColumn("versions", F.col("runs") - goes_on)
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = hours.select("id", "hour", (F.sum("versions").over(so_far) - F.col("runs")).alias("before"))

    versions = runs.join(hours, ["id", "hour"]).groupBy("id", (F.col("before") + F.col("run")).alias("version_no")).agg(
        F.min_by("record", "hour").alias("record"), F.min("valid_from").alias("valid_from"), F.sum("deliveries").alias("deliveries")
    )
    versions = stage_table(versions, "station-versions")
    ends = versions.select("id", (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"))
    return versions.join(ends, ["id", "version_no"], "left").select(
        "id", "version_no", "record.*", "valid_from", "valid_to", "deliveries"
    )
