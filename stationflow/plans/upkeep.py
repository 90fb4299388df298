"""Jobs that mend and condense what the feed delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import repair, summaries
from stationflow.plans.common import messages, parsed
from stationflow.session import stage_table

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def repair_elevations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable and missing elevations replaced by the station's last good one."""
    return repair.repair_elevations(messages(spark, tables_dir))


def period_elevation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elevation quantiles per hour, day and week, answered from a stored table of hourly summaries."""
    stored = stage_table(summaries.hour_summaries(parsed(spark, tables_dir)), "hour-summaries")
    return summaries.period_quantiles(stored, QUANTILES)
