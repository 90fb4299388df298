"""Seed CSV files: the station lists the publisher replays into the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.schemas import STATION_FIELDS


def scan_station_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Records of standard CSV files as file_path and the six fields as text, taken by position.

    The first record of each file is its header and is skipped, whatever its
    names.  Quoted fields may hold commas and doubled quotes.  ``multiline`` allows
    line breaks inside quotes but makes each file a single split.
    """
    reader = spark.read.schema(", ".join(f"{name} string" for name in STATION_FIELDS)).option("header", "true")
    df = reader.option("escape", '"').option("multiLine", str(multiline).lower()).csv(path)
    return df.select(F.col("_metadata.file_path").alias("file_path"), *STATION_FIELDS)


def seed_records(rows: DataFrame) -> DataFrame:
    """Seed rows without line 1 of each file, which is that file's header.

    Header lines repeated further down a file are data.
    """
    return rows.where(F.col("line_no") != 1)
