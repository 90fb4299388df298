"""Write stamps and epoch-aligned time buckets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's write stamp: date, underscore, hour on a 12-hour clock without an
# AM/PM marker, colon, minutes.  00:05 and 12:05 therefore look alike.
DEFAULT_STAMP_PATTERN = "yyyy-MM-dd_hh:mm"


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP instant as the UTC wall-clock time (TIMESTAMP_NTZ)."""
    seconds = (F.unix_micros(ts).cast("decimal(20, 0)") / 1_000_000).cast("decimal(18, 6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def write_stamp(ts: Column, pattern: str = DEFAULT_STAMP_PATTERN) -> Column:
    """Format an instant as the feed's text stamp in UTC; seconds are dropped."""
    return F.date_format(utc_wall_clock(ts), pattern)


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket (aligned to the epoch) holding ``ts``."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
