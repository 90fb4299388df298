"""Helpers shared by the corpus operators: staged tables, part offsets, table sizes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.session import new_run_dir

# White space that separates words everywhere in this package: space and \t \n \v \f \r.
# It is also what bytes.split() splits at.
SPACE_CHARS = " \t\n\x0b\f\r"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage with files that outlive any executor. The shuffle files of the job
    that wrote them are dropped at once, so a chain of stages needs the disk of one.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def total_chars(docs: DataFrame, column: str = "text") -> int:
    """Characters in a whole text column: the measure that partition counts follow."""
    return docs.agg(F.sum(F.length(column))).first()[0] or 0


def partitions_for(amount: int, per_task: int) -> int:
    """How many tasks share ``amount`` units of work at ``per_task`` each; at least one."""
    return max(1, -(-amount // per_task))


def part_offsets(table: DataFrame, size: str, keys: list[str]) -> DataFrame:
    """Running total of ``size`` over the parts before each one, per key.

    ``table`` holds rows with a ``part`` number. Only one row per part and key is sorted,
    never the table's rows.
    """
    sums = table.groupBy(*keys, "part").agg(F.sum(size).alias("in_part"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*keys, "part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before_part"))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples, one batch in memory at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batched(rows: Iterator[tuple], schema: pa.Schema, per_batch: int = 5000, weight=None) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of at most ``per_batch`` rows, or 16 MB by ``weight`` of a row."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weight(row) if weight else 0
        if len(held) >= per_batch or size >= 1 << 24:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of a folder, with the columns as they are."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used.

    A column of an inner select would do as well, until a filter on the result makes the optimiser
    put the column's expression in place of each use.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
