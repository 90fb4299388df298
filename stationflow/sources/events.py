"""A station table derived from the shared ``events`` table.

Stand-in input for the metric jobs: every events row becomes one station row
with an arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def events_station_view(events: DataFrame) -> DataFrame:
    """``events`` to ``id, name, address, lon, lat, elevation, arrival_ts``.

    id is event_id as a 32-bit integer (rows whose event_id does not fit are
    left out); address is ``Unit <user_id>, Zone <user_id mod 7>``; lon and lat
    are exact quarter-degree values; elevation is floor(value); arrival_ts is
    ts read as a UTC wall-clock time.  Nulls propagate.
    """
    eid = F.col("event_id")
    uid = F.col("user_id")
    fits = eid.isNull() | eid.between(INT_MIN, INT_MAX)
    local_ts = F.col("ts").cast("timestamp_ntz")
    return events.where(fits).select(
        eid.cast("int").alias("id"),
        F.col("event_type").alias("name"),
        F.concat(F.lit("Unit "), uid.cast("string"), F.lit(", Zone "), (uid % 7).cast("string")).alias("address"),
        ((uid % 1440).cast("double") / 4 - 180).alias("lon"),
        ((eid % 720).cast("double") / 4 - 90).alias("lat"),
        F.floor(F.col("value")).try_cast("int").alias("elevation"),
        F.convert_timezone(F.lit("UTC"), F.current_timezone(), local_ts).cast("timestamp").alias("arrival_ts"),
    )
