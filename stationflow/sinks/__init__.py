"""Retry-safe writers.

File outputs are partitioned by a date (or batch) column and written with
dynamic partition overwrite: re-running a unit of work replaces exactly the
partitions it produces, so a retry after a failure never duplicates rows.
Keyed tables (upserts) are written as immutable versioned snapshots.
"""
