"""Exact ranks in a sort order, without sorting all rows in one task.

The feed's "median" is positional: the elevation of the row(s) near the middle
when rows are ordered by (id, elevation).  A plain ``row_number()`` over an
unpartitioned window moves every row into one task.  Here ranks are computed
from *tuple counts* instead:

1. ``tuple_counts``: rows grouped by (keys, order columns) with a count ``_n``.
   The map-side partial aggregate collapses repeated records, so a station that
   holds a third of all rows becomes a handful of tuples.
2. Tuples are put into order-preserving buckets (first order column shifted
   right by ``bucket_bits``).  Bucket sizes are summed, and a running sum over
   the small bucket table gives each bucket's offset.  With 32-bit ids and the
   default 12 bits, a group has at most 2**20 buckets, so that window stays
   bounded whatever the data volume.
3. Inside a bucket (at most 2**12 distinct first-column values) a running sum
   of ``_n`` gives each tuple's position.  Selecting a rank only touches the one
   bucket that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12
# Largest block of indexes generated as one array when numbering repeated tuples.
INDEX_CHUNK = 1 << 20

N = "_n"
_B = "_bucket"
_BN = "_bucket_n"
_BSTART = "_bucket_start"
TOTAL = "_total"
_END = "_end"
RANK = "_rank"
START = "_start"


def tuple_counts(rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Rows grouped by keys and order columns, with their multiplicity ``_n``."""
    return rows.groupBy(*keys, *order_cols).agg(F.count(F.lit(1)).alias(N))


def _bucketed(counts: DataFrame, order_cols: Sequence[str], bits: int) -> DataFrame:
    return counts.withColumn(_B, F.shiftright(F.col(order_cols[0]), bits))


def _bucket_offsets(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (keys, bucket): its size, rows in earlier buckets, and the group total."""
    sizes = bucketed.groupBy(*keys, _B).agg(F.sum(N).alias(_BN))
    ordered = Window.partitionBy(*keys).orderBy(_B)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return sizes.select(
        *keys,
        _B,
        _BN,
        (F.sum(_BN).over(running) - F.col(_BN)).alias(_BSTART),
        F.sum(_BN).over(whole).alias(TOTAL),
    )


def values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    ranks: Callable[[Column], list[Column]],
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """For each group, ``value_col`` of the row at each requested 1-based rank.

    ``counts`` comes from ``tuple_counts``.  ``ranks`` maps the group's row count
    to the wanted ranks; ranks outside 1..count are skipped and a rank asked
    for twice appears once.  Returns ``keys, _total, _rank, value_col``.
    """
    bucketed = _bucketed(counts, order_cols, bucket_bits)
    offsets = _bucket_offsets(bucketed, keys)
    return rank_hits(bucketed, offsets, keys, order_cols, value_col, ranks).select(*keys, TOTAL, RANK, value_col)


def rank_hits(
    bucketed: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    ranks: Callable[[Column], list[Column]],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Locate the wanted ranks: first the bucket (from ``offsets``), then the tuple inside it.

    ``offsets`` has one row per (keys, bucket) with ``_bucket_n``,
    ``_bucket_start`` and ``_total``; ``carry`` names further per-group columns
    of ``offsets`` to keep on the result.
    """
    wanted = offsets.select(
        *keys, _B, _BSTART, _BN, TOTAL, *carry,
        F.explode(F.array_distinct(F.array(*ranks(F.col(TOTAL))))).alias(RANK),
    ).where((F.col(RANK) > F.col(_BSTART)) & (F.col(RANK) <= F.col(_BSTART) + F.col(_BN)))
    chosen = wanted.groupBy(*keys, _B).agg(F.min(_BSTART).alias(_BSTART))
    inside = bucketed.join(chosen, [*keys, _B])
    running = Window.partitionBy(*keys, _B).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = inside.withColumn(_END, F.col(_BSTART) + F.sum(N).over(running))
    hits = inside.join(wanted.select(*keys, _B, TOTAL, RANK, *carry), [*keys, _B]).where(
        (F.col(RANK) > F.col(_END) - F.col(N)) & (F.col(RANK) <= F.col(_END))
    )
    return hits.select(*keys, TOTAL, RANK, value_col, *carry)


def summary_with_median(
    counts: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    bucket_bits: int = BUCKET_BITS,
    odd_rank: str = "before_middle",
) -> DataFrame:
    """Per group: row count, min, max, exact sum and a median, in one pass.

    One aggregate over the tuple counts produces the bucket table; window
    frames over it give both the bucket offsets and the group's count, min,
    max and sum, which ride along to the rank lookup.  Groups need at least
    one row.  For an even count the median is the mean of ranks h and h + 1
    (h = floor(n/2)); for an odd count it is rank h (``odd_rank="before_middle"``,
    the feed's positional median, null for one row) or rank h + 1
    (``odd_rank="middle"``, the ordinary median when ordered by the value).
    """
    v = F.col(value_col)
    n = F.col(N)
    bucketed = _bucketed(counts, order_cols, bucket_bits)
    table = bucketed.groupBy(*keys, _B).agg(
        F.sum(n).alias(_BN),
        F.min(v).alias("_bmin"),
        F.max(v).alias("_bmax"),
        F.sum(v.cast("long") * n).alias("_bsum"),
    )
    ordered = Window.partitionBy(*keys).orderBy(_B)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = table.select(
        *keys, _B, _BN,
        (F.sum(_BN).over(running) - F.col(_BN)).alias(_BSTART),
        F.sum(_BN).over(whole).alias(TOTAL),
        F.min("_bmin").over(whole).alias("min_elevation"),
        F.max("_bmax").over(whole).alias("max_elevation"),
        F.sum("_bsum").over(whole).alias("_sum"),
    )
    # Keep only the (at most two) buckets holding ranks h and h + 1, carrying
    # the group's figures; inside them a running count finds the two tuples.
    h = F.floor(F.col(TOTAL) / 2)

    def holds(rank, start, size):
        return (rank > start) & (rank <= start + size)

    chosen = offsets.where(holds(h, F.col(_BSTART), F.col(_BN)) | holds(h + 1, F.col(_BSTART), F.col(_BN))).drop(_BN)
    running = Window.partitionBy(*keys, _B).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = bucketed.join(chosen, [*keys, _B]).withColumn(_END, F.col(_BSTART) + F.sum(N).over(running))
    first_row = F.col(_END) - F.col(N)
    lo_hit = holds(h, first_row, F.col(N))
    hi_hit = holds(h + 1, first_row, F.col(N))
    per_group = inside.where(lo_hit | hi_hit).groupBy(*keys).agg(
        F.first(TOTAL).alias(TOTAL),
        F.first("min_elevation").alias("min_elevation"),
        F.first("max_elevation").alias("max_elevation"),
        F.first("_sum").alias("_sum"),
        F.max(F.when(lo_hit, v)).cast("double").alias("_lo"),
        F.max(F.when(hi_hit, v)).cast("double").alias("_hi"),
    )
    return per_group.select(
        *keys,
        F.col(TOTAL).alias("row_count"),
        "min_elevation",
        "max_elevation",
        (F.col("_sum").cast("double") / F.col(TOTAL)).alias("avg_elevation"),
        median_of(F.col(TOTAL), F.col("_lo"), F.col("_hi"), odd_rank).alias("median"),
    )


def median_of(total: Column, lo: Column, hi: Column, odd_rank: str = "before_middle") -> Column:
    if odd_rank == "middle":
        return F.when(total % 2 == 0, (lo + hi) / 2).otherwise(hi)
    return (
        F.when(total < 2, F.lit(None).cast("double"))
        .when(total % 2 == 0, (lo + hi) / 2)
        .otherwise(lo)
    )


def positional_median(
    counts: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    out_col: str = "median",
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """The feed's positional median per group.

    With the group's rows in ``order_cols`` order, n rows, h = floor(n/2) and
    e[k] the k-th value: (e[h] + e[h+1]) / 2 in double arithmetic for even n,
    e[h] (the row *before* the middle) for odd n >= 3, null for n = 1.
    """
    summary = summary_with_median(counts, keys, order_cols, value_col, bucket_bits)
    return summary.select(*keys, F.col("median").alias(out_col))


def tuple_starts(
    counts: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Every tuple with ``_start``: the number of rows before it in its group."""
    bucketed = _bucketed(counts, order_cols, bucket_bits)
    offsets = _bucket_offsets(bucketed, keys).select(*keys, _B, _BSTART, TOTAL)
    joined = bucketed.join(offsets, [*keys, _B])
    running = Window.partitionBy(*keys, _B).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.withColumn(START, F.col(_BSTART) + F.sum(N).over(running) - F.col(N)).drop(_B, _BSTART)


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    index_col: str = "row_index",
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Number rows 1..n per group in ``order_cols`` order.

    Rows equal in keys and order columns are interchangeable, so the output is
    the tuples with one distinct index per copy.  The copies of a tuple are cut
    into chunks of ``INDEX_CHUNK``, spread over tasks before their indexes are
    generated.
    """
    starts = tuple_starts(tuple_counts(rows, keys, order_cols), keys, order_cols, bucket_bits)
    cols = [*keys, *order_cols]
    first = F.col(START) + 1
    last = F.col(START) + F.col(N)
    chunk = F.col("_chunk")
    chunks = starts.select(
        *cols, START, N, F.explode(F.sequence(F.lit(0), F.floor((F.col(N) - 1) / INDEX_CHUNK))).alias("_chunk")
    )
    indexes = F.sequence(first + chunk * INDEX_CHUNK, F.least(last, F.col(START) + (chunk + 1) * INDEX_CHUNK))
    return chunks.repartition(F.col(START), chunk).select(*cols, F.explode(indexes).alias(index_col))
