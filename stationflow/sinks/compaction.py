"""Many small archive files merged into fewer, laid out by day and station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sinks.manifest import folders, publish, read_published, write_folder

ROWS_PER_FILE = 5_000_000
ID_RANGES = 8


def clustered(rows: DataFrame, rows_per_file: int = ROWS_PER_FILE, id_ranges: int = ID_RANGES) -> DataFrame:
    """Archive rows in the order in which they are to lie in files, with their ``cell`` of the layout.

    A cell is a day and one of ``id_ranges`` ranges of ids that hold about equally many rows. Tasks
    take equal shares in the order of cells, then ids and stamps: a busy station's rows are spread.
    """
    cuts = rows.agg(F.percentile_approx("id", [k / id_ranges for k in range(1, id_ranges)]), F.count("*")).first()
    ranges = sorted(set(cuts[0] or []))
    # The number of cuts below the id; a station that fills several ranges gets one of its own.
    band = F.size(F.filter(F.array(*map(F.lit, ranges)).cast("array<int>"), lambda cut: cut < F.col("id")))
    placed = rows.withColumn("cell", F.concat_ws("-", F.substring("timestamp", 1, 10), band.cast("string")))
    tasks = max(1, -(-cuts[1] // rows_per_file))
    return placed.repartitionByRange(tasks, "cell", "id", "timestamp").sortWithinPartitions("cell", "id", "timestamp")


def compact(spark: SparkSession, root: str, table: str, schema, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Replace the folders of a published table by one with few, well laid out files; returns the manifest's number.

    Readers see the old files until the new ones are published, in one step. Folders that were
    published meanwhile stay as they are. A run that fails changes nothing.
    """
    old = folders(spark, root).get(table, [])
    rows = clustered(read_published(spark, root, table, schema), rows_per_file)
    new = write_folder(rows, root, table, partition_by=["cell"])
    return publish(spark, root, lambda now: now | {table: [new, *(name for name in now.get(table, []) if name not in old)]})
