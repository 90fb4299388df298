"""What the order of commits tells about windows: rows that came too late, and metrics as once known.

Rows enter the log in commits. ``commit_ts`` orders them, whatever the order of the table's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.operators.ingest import parse_stations
from stationflow.operators.metrics import pane_counts
from stationflow.operators.ranking import N, median_of
from stationflow.operators.windows import assign_windows
from stationflow.session import stage_table
from stationflow.sinks.files import overwrite_partitions, read_back

LOG_COLUMNS = ("message_id", "arrival_ts", "commit_ts")
CHANGES = "pane timestamp, id int, elevation int, _n long, commit_ts timestamp"
VERSIONS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("row_count", T.LongType()), T.StructField("min_elevation", T.IntegerType()),
    T.StructField("max_elevation", T.IntegerType()), T.StructField("avg_elevation", T.DoubleType()),
    T.StructField("median", T.DoubleType()), T.StructField("true_median", T.DoubleType()),
    T.StructField("commit_ts", T.TimestampType()),
])
# Stands for all commits before those that are being added.
EARLIER = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
# Buckets of about as many counts each, among which a version's middle rows are looked up. Each
# version takes one row per bucket and reads one or two of them whole.
BUCKETS = 128


def commit_frontiers(log: DataFrame) -> DataFrame:
    """Per commit, the newest arrival among all rows of earlier commits (null for the first).

    The running maximum goes over one row per commit, not over the log.
    """
    commits = log.groupBy("commit_ts").agg(F.max("arrival_ts").alias("newest"))
    earlier = Window.orderBy("commit_ts").rowsBetween(Window.unboundedPreceding, -1)
    return commits.select("commit_ts", F.max("newest").over(earlier).alias("frontier"))


def late_rows(log: DataFrame, length_s: int, slide_s: int, delay_s: int) -> DataFrame:
    """Parsed rows with each of their windows that had closed when they were committed.

    A window is closed for a commit once earlier commits hold an arrival at least ``delay_s`` after
    its end. Only rows that are behind by more than that are parsed.
    """
    frontiers = stage_table(commit_frontiers(log), "commit-frontiers")
    closed = F.col("frontier") - F.make_dt_interval(secs=F.lit(delay_s))
    behind = log.join(frontiers, "commit_ts").where(F.col("arrival_ts") < closed)
    stations = parse_stations(behind, (*LOG_COLUMNS, "frontier"))
    return assign_windows(stations, "arrival_ts", length_s, slide_s).where(F.col("window_end") <= closed).drop("frontier")


def even_buckets(counts: DataFrame, column: str) -> Column:
    """The bucket of a value, in the order of values; buckets hold about as many rows of ``counts`` each."""
    shares = [k / BUCKETS for k in range(1, BUCKETS)]
    cuts = sorted(set(counts.agg(F.percentile_approx(column, shares)).first()[0] or []))

    def among(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(F.col(column) < cuts[middle], among(first, middle)).otherwise(among(middle + 1, last))

    return among(0, len(cuts))


def versioned_median(changes: DataFrame, totals: DataFrame, order: list[str], odd_rank: str) -> DataFrame:
    """A median of every version of every window, as (window_start, version, value).

    ``changes`` has the counts that each commit added, ``totals`` the row count of each version.
    The bucket that holds a version's middle rows is found from running totals per bucket; only
    that bucket's counts are then summed up to the version.
    """
    tuples = changes.withColumn("bucket", even_buckets(changes, order[0]))
    sizes = tuples.groupBy("window_start", "bucket", F.col("commit_ts").alias("version")).agg(F.sum(N).alias("size"))
    grid = totals.select("window_start", "version", "row_count").join(sizes.select("window_start", "bucket").distinct(), "window_start")
    grid = grid.join(sizes, ["window_start", "bucket", "version"], "left")
    by_version = Window.partitionBy("window_start", "bucket").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    by_bucket = Window.partitionBy("window_start", "version").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("held", F.coalesce(F.sum("size").over(by_version), F.lit(0))).withColumn("upto", F.sum("held").over(by_bucket))
    h = F.floor(F.col("row_count") / 2)

    def within(rank, end, size):
        return (rank > end - size) & (rank <= end)

    middle = grid.where(within(h, F.col("upto"), F.col("held")) | within(h + 1, F.col("upto"), F.col("held")))
    middle = middle.select("window_start", "bucket", "version", "row_count", (F.col("upto") - F.col("held")).alias("before"))
    inside = tuples.join(middle, ["window_start", "bucket"]).where("commit_ts <= version")
    running = Window.partitionBy("window_start", "version", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("end", F.col("before") + F.sum(N).over(running))
    low, high = (F.max(F.when(within(rank, F.col("end"), F.col(N)), F.col("elevation"))).cast("double") for rank in (h, h + 1))
    found = inside.groupBy("window_start", "version", "row_count").agg(low.alias("low"), high.alias("high"))
    return found.select("window_start", "version", median_of(F.col("row_count"), F.col("low"), F.col("high"), odd_rank).alias("value"))


def version_metrics(changes: DataFrame) -> DataFrame:
    """Metrics of each window after each commit that brought rows of it, over all its rows until then."""
    each = changes.groupBy("window_start", "window_end", F.col("commit_ts").alias("version")).agg(
        F.sum(N).alias("n"), F.min("elevation").alias("low"), F.max("elevation").alias("high"),
        F.sum(F.col("elevation").cast("long") * F.col(N)).alias("total"),
    )
    until = Window.partitionBy("window_start").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    totals = each.select(
        "window_start", "window_end", "version", F.sum("n").over(until).alias("row_count"),
        F.min("low").over(until).alias("min_elevation"), F.max("high").over(until).alias("max_elevation"),
        (F.sum("total").over(until).cast("double") / F.sum("n").over(until)).alias("avg_elevation"),
    )
    totals = stage_table(totals, "version-totals")
    median = versioned_median(changes, totals, ["id", "elevation"], "before_middle").withColumnRenamed("value", "median")
    heights = changes.groupBy("window_start", "commit_ts", "elevation").agg(F.sum(N).alias(N))
    true_median = versioned_median(heights, totals, ["elevation"], "middle").withColumnRenamed("value", "true_median")
    keys = ["window_start", "version"]
    return totals.join(median, keys).join(true_median, keys).withColumnRenamed("version", "commit_ts").select(*VERSIONS.names)


def write_by_commit(rows: DataFrame, path: str) -> None:
    """Put rows in place of those of their commits, the folders of many commits written side by side."""
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    overwrite_partitions(rows.repartition(tasks, "commit_ts"), path, ["commit_ts"])


def add_commits(log: DataFrame, table_dir: str, length_s: int, slide_s: int) -> None:
    """Add the commits of ``log``, whole ones, to a table of window versions.

    The table keeps the counts that each commit added per pane, id and elevation, and the versions
    of each commit, in partitions of their own. Versions are computed for the windows that the new
    commits touch, from the stored counts. Commits added again, or later than their successors, take
    their place: versions from the earliest added commit on are computed anew.
    """
    spark = log.sparkSession
    first = log.agg(F.min("commit_ts")).first()[0]
    if first is None:
        return
    counts = pane_counts(parse_stations(log, LOG_COLUMNS), slide_s, keys=["commit_ts"])
    write_by_commit(counts, f"{table_dir}/changes")
    stored = read_back(spark, f"{table_dir}/changes", CHANGES)
    added = assign_windows(stored.where(F.col("commit_ts") >= F.lit(first)), "pane", length_s, slide_s)
    touched = stage_table(added.select("window_start").distinct(), "touched-windows")
    # The oldest pane that any of them holds keeps most of the stored counts from being read.
    oldest = touched.agg(F.min("window_start")).first()[0]
    if oldest is None:
        return
    earlier = stored.where((F.col("commit_ts") < F.lit(first)) & (F.col("pane") >= F.lit(oldest)))
    earlier = assign_windows(earlier, "pane", length_s, slide_s).join(touched, "window_start", "left_semi")
    keys = ["window_start", "window_end", "id", "elevation"]
    known = earlier.groupBy(*keys).agg(F.sum(N).alias(N)).withColumn("commit_ts", F.lit(EARLIER))
    changes = stage_table(added.select(*known.columns).unionByName(known), "window-changes")
    versions = version_metrics(changes).where(F.col("commit_ts") > F.lit(EARLIER))
    write_by_commit(versions, f"{table_dir}/versions")


def read_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """All versions of all windows. ``superseded_ts`` is the commit of the next version, null for the last."""
    versions = read_back(spark, f"{table_dir}/versions", VERSIONS)
    following = F.lead("commit_ts").over(Window.partitionBy("window_start").orderBy("commit_ts"))
    return versions.withColumn("superseded_ts", following)
