"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))
