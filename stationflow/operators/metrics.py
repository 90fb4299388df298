"""Elevation metrics per group: count, min, max, mean, positional and true median.

All metrics are computed from tuple counts ``(keys, id, elevation, _n)``, one
shuffle with map-side combine, so repeated records and hot stations are
collapsed before any row crosses the network:

* ``row_count``, ``min``, ``max`` - plain aggregates over the tuples.
* ``avg_elevation`` - exact 64-bit sum of elevation * count over the row count
  (ANSI arithmetic raises on overflow instead of wrapping).
* ``true_median`` - per group ``percentile(elevation, 0.5, count)``: exact,
  buffered as a map of distinct values per group, mergeable across tasks; over
  a whole table the bucketed rank lookup ordered by elevation (``exact_median``).
* ``median`` - the feed's positional median (``ranking.summary_with_median``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.ranking import N, positional_median, summary_with_median, tuple_counts
from stationflow.operators.windows import assign_windows, check_window, pane_of
from stationflow.session import stage_table

METRIC_COLUMNS = [
    "row_count", "min_elevation", "max_elevation", "avg_elevation", "median", "true_median",
]


def summary_aggregates(value_col: str = "elevation", count_col: str = N) -> list:
    """Count, min, max and exact mean aggregates over tuple counts."""
    v = F.col(value_col)
    n = F.col(count_col)
    exact_sum = F.sum(v.cast("long") * n)
    return [
        F.sum(n).alias("row_count"),
        F.min(v).alias("min_elevation"),
        F.max(v).alias("max_elevation"),
        (exact_sum.cast("double") / F.sum(n)).alias("avg_elevation"),
    ]


def metrics_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = ("id", "elevation"),
    value_col: str = "elevation",
) -> DataFrame:
    """Metric row per group from tuple counts ``(keys, order_cols, _n)``.

    Count, min, max, mean and the positional median come from one bucket-table
    pass (``ranking.summary_with_median``); the true median is an exact
    ``percentile`` with the counts as frequencies, joined on the group keys.
    """
    if not keys:
        raise ValueError("use whole_table_metrics for a single group")
    positional = summary_with_median(counts, keys, order_cols, value_col)
    true_median = counts.groupBy(*keys).agg(
        F.percentile(F.col(value_col), F.lit(0.5), F.col(N)).alias("true_median")
    )
    return positional.join(true_median, list(keys)).select(*keys, *METRIC_COLUMNS)


def group_metrics(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = ("id", "elevation"),
    value_col: str = "elevation",
    stage: bool = True,
) -> DataFrame:
    """Metric row per group of ``rows``; rows with a null value are left out.

    The tuple counts feed three branches (summary, bucket offsets, in-bucket
    ranks); with ``stage`` they are written once and read back rather than
    recomputed from the input by each branch.
    """
    kept = rows.where(F.col(value_col).isNotNull())
    counts = tuple_counts(kept, keys, list(dict.fromkeys([*order_cols, value_col])))
    if stage:
        counts = stage_table(counts, "tuple-counts")
    return metrics_from_counts(counts, keys, order_cols, value_col)


def exact_median(counts: DataFrame, value_col: str = "elevation") -> DataFrame:
    """The ordinary median of all rows, from tuple counts, as at most one row.

    Ranked with the bucketed rank lookup ordered by the value, so no task has
    to hold every distinct value of the table.
    """
    by_value = counts.groupBy(value_col).agg(F.sum(N).alias(N))
    return summary_with_median(by_value, [], [value_col], value_col, odd_rank="middle").select(
        F.col("median").alias("true_median")
    )


def whole_table_metrics(rows: DataFrame, value_col: str = "elevation") -> DataFrame:
    """Exactly one metric row over all rows (nulls when there are none).

    Count, min, max and mean are one aggregate over the tuple counts; the
    positional and the ordinary median come from the bucketed rank lookup
    and are attached as scalar subqueries.
    """
    kept = rows.where(F.col(value_col).isNotNull())
    counts = stage_table(tuple_counts(kept, [], ["id", value_col]), "tuple-counts")
    stats = counts.agg(*summary_aggregates(value_col)).withColumn(
        "row_count", F.coalesce(F.col("row_count"), F.lit(0).cast("long"))
    )
    median = positional_median(counts, [], ["id", value_col], value_col)
    return stats.select(
        "row_count", "min_elevation", "max_elevation", "avg_elevation",
        median.select("median").scalar().alias("median"),
        exact_median(counts, value_col).scalar().alias("true_median"),
    )


def window_metrics(
    rows: DataFrame,
    length_s: int,
    slide_s: int,
    ts_col: str = "arrival_ts",
) -> DataFrame:
    """Metric row per non-empty window of ``rows`` on ``ts_col``.

    Rows are counted once, per slide-long pane. Windows are then put together
    from the counts of their panes, so it is counts and not rows that are
    repeated for each window they lie in.
    """
    check_window(length_s, slide_s)
    counts = stage_table(pane_counts(rows, slide_s, ts_col), "pane-counts")
    return metrics_from_counts(assign_windows(counts, "pane", length_s, slide_s), ["window_start", "window_end"])


def pane_counts(rows: DataFrame, slide_s: int, ts_col: str = "arrival_ts", keys: Sequence[str] = ()) -> DataFrame:
    """Rows with an elevation counted per (keys, pane, id, elevation)."""
    panes = rows.where(F.col("elevation").isNotNull()).select(*keys, pane_of(ts_col, slide_s).alias("pane"), "id", "elevation")
    return tuple_counts(panes, [*keys, "pane"], ["id", "elevation"])
