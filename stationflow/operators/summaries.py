"""Elevation quantiles of any period from small stored summaries, one per hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.stamps import epoch_floor

HOUR_S, DAY_S, WEEK_S = 3600, 86_400, 604_800
# From the epoch, a Thursday, back to the Monday before it.
MONDAY_S = 3 * DAY_S
# KLL sketches of this size place a value within about 0.2 % of its rank, merged or not.
SKETCH_SIZE = 1600


def hour_summaries(stations: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per hour of arrival (UTC): its row count and a mergeable sketch of its elevations."""
    return stations.groupBy(epoch_floor(F.col("arrival_ts"), HOUR_S).alias("hour_start")).agg(
        F.count("elevation").alias("row_count"), F.kll_sketch_agg_bigint(F.col("elevation").cast("long"), size).alias("sketch")
    )


def period_quantiles(summaries: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Quantiles per hour, day and week (from Monday), merged from the summaries of their hours."""
    hour = F.col("hour_start")
    monday = F.timestamp_micros(F.unix_micros(hour) + MONDAY_S * 1_000_000)
    week = F.timestamp_micros(F.unix_micros(epoch_floor(monday, WEEK_S)) - MONDAY_S * 1_000_000)
    periods = F.inline(F.array(
        F.struct(F.lit("hour").alias("period"), hour.alias("period_start")),
        F.struct(F.lit("day").alias("period"), epoch_floor(hour, DAY_S).alias("period_start")),
        F.struct(F.lit("week").alias("period"), week.alias("period_start")),
    ))
    merged = summaries.where("row_count > 0").select("row_count", "sketch", periods).groupBy("period", "period_start").agg(
        F.sum("row_count").alias("row_count"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    wanted = F.array(*map(F.lit, quantiles))
    found = F.arrays_zip(wanted.alias("p"), F.kll_sketch_get_quantile_bigint("sketch", wanted).alias("elevation"))
    each = merged.select("period", "period_start", "row_count", F.inline(found).alias("p", "elevation"))
    return each.select("period", "period_start", "p", "row_count", F.col("elevation").cast("int").alias("elevation"))
