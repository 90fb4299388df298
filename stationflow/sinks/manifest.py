"""Several tables published as one: readers follow a manifest that names the folders of all of them.

A run writes its rows to new folders, which nobody reads yet, and then publishes a manifest: one
small file that lists, for each table, the folders that make it up. It appears under its final name
in one step, so readers see all tables of a run or none. A run that breaks off leaves folders that
no manifest names. Manifests are numbered and stay, so earlier states remain readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationflow.sinks.files import child_names, publish_text, read_text

MANIFESTS = "_manifests"


class PublishConflict(RuntimeError):
    """Another run published first."""


def published(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the manifests below ``root``, oldest first."""
    names = child_names(spark, f"{root}/{MANIFESTS}")
    return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())


def folders(spark: SparkSession, root: str, number: int | None = None) -> dict[str, list[str]]:
    """The folders of each table in a manifest (the newest by default; empty before the first)."""
    numbers = published(spark, root)
    if not numbers:
        return {}
    return json.loads(read_text(spark, f"{root}/{MANIFESTS}/{numbers[-1] if number is None else number:012d}.json"))


def write_folder(rows: DataFrame, root: str, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write rows to a new folder for a table, seen by no reader yet; returns its name."""
    name = f"{table}/run-{uuid.uuid4().hex}"
    rows.write.parquet(f"{root}/{name}", partitionBy=list(partition_by) or None)
    return name


def publish(spark: SparkSession, root: str, change: Callable[[dict[str, list[str]]], Mapping[str, list[str]]]) -> int:
    """Publish the tables as ``change`` makes them of the newest manifest; returns the new number.

    If another run publishes meanwhile, ``change`` is applied to what that one left, so neither is lost.
    """
    for _ in range(100):
        number = (published(spark, root) or [0])[-1]
        text = json.dumps(change(folders(spark, root, number) if number else {}), indent=1)
        if publish_text(spark, f"{root}/{MANIFESTS}/{number + 1:012d}.json", text):
            return number + 1
    raise PublishConflict(root)


def publish_run(tables: Mapping[str, DataFrame], root: str) -> int:
    """Add the rows of all ``tables`` to those published, at one moment."""
    spark = next(iter(tables.values())).sparkSession
    added = {name: write_folder(rows, root, name) for name, rows in tables.items()}
    return publish(spark, root, lambda now: {name: [*now.get(name, []), *([added[name]] if name in added else [])] for name in now | added})


def read_published(spark: SparkSession, root: str, table: str, schema, number: int | None = None) -> DataFrame:
    """A table as one manifest (by default the newest) has it; empty if it names no folder of it."""
    found = folders(spark, root, number).get(table, [])
    if not found:
        return spark.createDataFrame([], schema)
    # Folders inside are part of the layout and add no columns.
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    return reader.parquet(*(f"{root}/{name}" for name in found))
