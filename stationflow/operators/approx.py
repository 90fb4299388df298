"""Approximate aggregates for dashboards and very large windows.

All are mergeable sketches computed with a partial aggregate on each task:
HyperLogLog (DataSketches) for distinct ids, and Greenwald-Khanna style
summaries (``percentile_approx``) for medians per window.  Heavy hitters and the
quantiles of the whole feed use exact counts per id or elevation, which the
partial aggregate already keeps small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.ranking import RANK, TOTAL, tuple_counts, values_at_ranks
from stationflow.operators.windows import assign_windows
from stationflow.session import stage_table

# DataSketches HLL with 2**16 buckets: about 0.4% relative standard error,
# and exact below its list-mode capacity.
DISTINCT_LG_K = 16
WINDOW_DISTINCT_LG_K = 14
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_distinct_stations(rows: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated number of distinct station ids (0 counts as one id)."""
    return rows.agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("long").alias("approx_stations"))


def approx_window_station_count(
    rows: DataFrame, length_s: int, slide_s: int, lg_k: int = WINDOW_DISTINCT_LG_K
) -> DataFrame:
    """Exact rows and estimated distinct station ids per window."""
    windowed = assign_windows(rows.select("arrival_ts", "id"), "arrival_ts", length_s, slide_s)
    return windowed.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("long").alias("approx_stations"),
    )


def elevation_quantiles(rows: DataFrame) -> DataFrame:
    """Elevation at each quantile in ``QUANTILES``: the value at position ceil(p * n).

    Rows are counted per elevation first and the positions looked up in those
    counts, so no task merges summaries of the whole feed.
    """
    counts = stage_table(tuple_counts(rows.where("elevation is not null"), [], ["elevation"]), "elevation-counts")

    def position(p, total):
        return F.greatest(F.ceil(p * total), F.lit(1).cast("long"))

    hits = values_at_ranks(counts, [], ["elevation"], "elevation", lambda n: [position(F.lit(p), n) for p in QUANTILES])
    # On few rows, several quantiles share a position.
    here = F.filter(F.array(*map(F.lit, QUANTILES)), lambda p: position(p, F.col(TOTAL)) == F.col(RANK))
    return hits.select(F.explode(here).alias("p"), "elevation")


def approx_window_median(rows: DataFrame, length_s: int, slide_s: int, accuracy: int = 1_000) -> DataFrame:
    """Approximate ordinary median per window; rank error at most n / accuracy."""
    windowed = assign_windows(rows.select("arrival_ts", "elevation"), "arrival_ts", length_s, slide_s)
    return windowed.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("elevation", 0.5, accuracy).cast("double").alias("approx_median"),
    )


def heavy_stations(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Station ids holding at least ``share`` of all rows, with their row counts.

    The per-id counts are combined on each task first, so the hot station
    costs one row per task; the total is a scalar subquery over those counts,
    which Spark computes from the same aggregate rather than a second scan.
    """
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(share))
