"""Keyed tables kept as immutable versioned snapshots: ``<table>/version=<n>``.

An upsert reads the newest committed version, merges the updates with
DataFrame operations (anti-join plus union, or a keyed aggregate), and writes
the result as the next version.  A version counts once its ``_SUCCESS`` marker
exists, so a failed write is simply ignored and the load can be retried.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationflow.sinks.files import child_names, exists

_PREFIX = "version="


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Versions of the table whose write completed, oldest first."""
    found = []
    for name in child_names(spark, table_dir):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if exists(spark, os.path.join(table_dir, name, "_SUCCESS")):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def read_latest(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The newest committed snapshot, or an empty table with ``schema``."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(table_dir, f"{_PREFIX}{versions[-1]}"))


def upsert(
    spark: SparkSession,
    table_dir: str,
    updates: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``updates`` into the table with ``merge(current, updates)``; returns the new snapshot."""
    versions = committed_versions(spark, table_dir)
    current = read_latest(spark, table_dir, updates.schema)
    merged = merge(current, updates).select(*updates.columns)
    target = os.path.join(table_dir, f"{_PREFIX}{(versions[-1] + 1) if versions else 1}")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(updates.schema).parquet(target)


def replace_by_key(key_cols: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: rows of ``updates`` replace every column of rows with the same key."""
    def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
        kept = current.join(updates.select(*key_cols), list(key_cols), "left_anti")
        return kept.unionByName(updates)

    return merge
