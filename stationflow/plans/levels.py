"""Checks and roll-ups of the three warehouse metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import levels
from stationflow.plans.common import LEVEL_TABLES, archive, level_table


def _tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [level_table(spark, tables_dir, name) for name in LEVEL_TABLES]


def reconcile_level_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamps whose min/max, mean and median appends are missing or repeated, with per-table counts."""
    return levels.reconcile_level_tables(*_tables(spark, tables_dir))


def combined_level_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per stamp held exactly once in each of the three metric tables."""
    return levels.combined_level_view(*_tables(spark, tables_dir))


def level_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: appends per metric table, lowest and highest elevation, mean of window means and medians."""
    return levels.level_daily_summary(*_tables(spark, tables_dir))


def audit_levels_with_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamps whose minimum and maximum in the warehouse disagree with the rows archived under them."""
    return levels.audit_levels(level_table(spark, tables_dir, LEVEL_TABLES[0]), archive(spark, tables_dir))


_TAGGED_SQL = """
WITH t AS (
  SELECT timestamp, 'minmax' AS tag, min_elevation, max_elevation,
         NULL::DOUBLE AS avg_elevation, NULL::DOUBLE AS median
  FROM minmax_levels
  UNION ALL SELECT timestamp, 'average', NULL, NULL, avg_elevation, NULL FROM average_levels
  UNION ALL SELECT timestamp, 'median', NULL, NULL, NULL, median FROM median_levels
)
"""

# DuckDB statements of the level-table jobs.
RECONCILE_LEVEL_TABLES_SQL = _TAGGED_SQL + """
SELECT timestamp,
       count(*) FILTER (WHERE tag = 'minmax') AS minmax_rows,
       count(*) FILTER (WHERE tag = 'average') AS average_rows,
       count(*) FILTER (WHERE tag = 'median') AS median_rows
FROM t GROUP BY timestamp
HAVING NOT (minmax_rows = 1 AND average_rows = 1 AND median_rows = 1)
"""

COMBINED_LEVEL_VIEW_SQL = """
SELECT m.timestamp, m.min_elevation, m.max_elevation, a.avg_elevation, d.median
FROM minmax_levels m JOIN average_levels a USING (timestamp) JOIN median_levels d USING (timestamp)
WHERE m.timestamp IN (SELECT timestamp FROM minmax_levels GROUP BY 1 HAVING count(*) = 1)
  AND m.timestamp IN (SELECT timestamp FROM average_levels GROUP BY 1 HAVING count(*) = 1)
  AND m.timestamp IN (SELECT timestamp FROM median_levels GROUP BY 1 HAVING count(*) = 1)
"""

LEVEL_DAILY_SUMMARY_SQL = _TAGGED_SQL + """
SELECT substr(timestamp, 1, 10) AS day,
       count(*) FILTER (WHERE tag = 'minmax') AS minmax_rows,
       count(*) FILTER (WHERE tag = 'average') AS average_rows,
       count(*) FILTER (WHERE tag = 'median') AS median_rows,
       min(min_elevation) AS lowest_elevation, max(max_elevation) AS highest_elevation,
       avg(avg_elevation) AS mean_avg_elevation, avg(median) AS mean_median
FROM t GROUP BY 1
"""
