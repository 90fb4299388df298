"""The three warehouse metric tables, checked against each other.

The feed appends min/max, mean and median rows independently, keyed only by a
12-hour text stamp, so appends can be missing or repeated.  All three jobs
union the tables with a tag and aggregate once by stamp (one shuffle) rather
than joining them pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_levels(minmax: DataFrame, average: DataFrame, median: DataFrame) -> DataFrame:
    """The three tables as one: timestamp, tag and the metric columns (null elsewhere)."""
    null_int = F.lit(None).cast("int")
    null_double = F.lit(None).cast("double")
    a = minmax.select("timestamp", F.lit("minmax").alias("_t"), "min_elevation", "max_elevation",
                      null_double.alias("avg_elevation"), null_double.alias("median"))
    b = average.select("timestamp", F.lit("average").alias("_t"), null_int.alias("min_elevation"),
                       null_int.alias("max_elevation"), "avg_elevation", null_double.alias("median"))
    c = median.select("timestamp", F.lit("median").alias("_t"), null_int.alias("min_elevation"),
                      null_int.alias("max_elevation"), null_double.alias("avg_elevation"), "median")
    return a.unionByName(b).unionByName(c)


def _counts():
    def n(tag):
        return F.count(F.when(F.col("_t") == tag, 1))

    return [n("minmax").alias("minmax_rows"), n("average").alias("average_rows"), n("median").alias("median_rows")]


def _complete():
    return (F.col("minmax_rows") == 1) & (F.col("average_rows") == 1) & (F.col("median_rows") == 1)


def reconcile_level_tables(minmax: DataFrame, average: DataFrame, median: DataFrame) -> DataFrame:
    """Stamps whose three appends are not exactly one row each, with the counts."""
    per_stamp = tagged_levels(minmax, average, median).groupBy("timestamp").agg(*_counts())
    return per_stamp.where(~_complete())


def combined_level_view(minmax: DataFrame, average: DataFrame, median: DataFrame) -> DataFrame:
    """One wide row per stamp that has exactly one row in each table."""
    per_stamp = tagged_levels(minmax, average, median).groupBy("timestamp").agg(
        *_counts(),
        F.max("min_elevation").alias("min_elevation"),
        F.max("max_elevation").alias("max_elevation"),
        F.max("avg_elevation").alias("avg_elevation"),
        F.max("median").alias("median"),
    )
    return per_stamp.where(_complete()).select(
        "timestamp", "min_elevation", "max_elevation", "avg_elevation", "median"
    )


def level_daily_summary(minmax: DataFrame, average: DataFrame, median: DataFrame) -> DataFrame:
    """Per day (first ten characters of the stamp): append counts and metric roll-ups."""
    tagged = tagged_levels(minmax, average, median).withColumn("day", F.substring("timestamp", 1, 10))
    return tagged.groupBy("day").agg(
        *_counts(),
        F.min("min_elevation").alias("lowest_elevation"),
        F.max("max_elevation").alias("highest_elevation"),
        F.avg("avg_elevation").alias("mean_avg_elevation"),
        F.avg("median").alias("mean_median"),
    )


def audit_levels(minmax: DataFrame, archive: DataFrame) -> DataFrame:
    """Write stamps where the extremes in the warehouse differ from those of the archived rows.

    Repeated appends of a stamp are pooled on both sides, and nulls skipped. A stamp that one side
    lacks, or has only nulls for, differs unless the other side has no value either.
    """
    appended = minmax.groupBy("timestamp").agg(F.min("min_elevation").alias("level_min"), F.max("max_elevation").alias("level_max"))
    kept = archive.groupBy("timestamp").agg(
        F.min("elevation").alias("archive_min"), F.max("elevation").alias("archive_max"), F.count("*").alias("archive_rows")
    )
    both = appended.join(kept, "timestamp", "full").withColumn("archive_rows", F.coalesce("archive_rows", F.lit(0).cast("long")))
    same = F.col("level_min").eqNullSafe(F.col("archive_min")) & F.col("level_max").eqNullSafe(F.col("archive_max"))
    return both.where(~same).select("timestamp", "level_min", "level_max", "archive_min", "archive_max", "archive_rows")
