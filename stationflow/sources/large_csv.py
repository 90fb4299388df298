"""One very large CSV file, with line breaks inside quotes, read by many tasks.

Spark's reader gives such a file to one task, as a line alone does not tell whether it begins a
record. Here every task reads its split of the file line by line and counts quotes. An odd number
of quotes before a line means that it goes on with a record. The counts of the splits, one row for
each, are summed in file order, which tells where records begin and what their numbers are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.text import FIELD, strip_wire_quotes
from stationflow.session import stage_table

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def lines_with_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines: their split, their place in it, and what their split tells about quotes and records.

    ``open`` is the parity of the quotes before the line in its split, ``odd`` that of its own.
    ``begun`` and ``begun_inside`` count the lines before it that begin a record, if the split
    begins outside of quotes or inside.
    """
    schema = pa.schema(
        [("split", pa.int64()), ("place", pa.int64()), ("line", pa.string()), ("open", pa.bool_()), ("odd", pa.bool_())]
        + [("begun", pa.int64()), ("begun_inside", pa.int64())]
    )

    def count(batches) -> Iterator[pa.RecordBatch]:
        split, place, quotes, begun = None, 0, 0, 0
        for batch in batches:
            splits = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(splits)) + 1), len(splits)]
            for start, end in zip(edges, edges[1:]):
                if end == start:
                    continue
                if splits[start] != split:
                    split, place, quotes, begun = splits[start], 0, 0, 0
                lines = batch.column(1).slice(start, end - start)
                own = pc.count_substring(lines, '"').to_numpy().astype("i8")
                before = (quotes + np.cumsum(own) - own) % 2
                outside = np.cumsum(before == 0) - (before == 0) + begun
                places = place + np.arange(len(own))
                columns = (np.full(len(own), split), places, lines, before == 1, own % 2 == 1, outside, places - outside)
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
                place, quotes, begun = place + len(own), quotes + int(own.sum()), begun + int((before == 0).sum())

    text = spark.read.option("lineSep", "\n").text(path).select("_metadata.file_block_start", "value")
    return text.mapInArrow(count, "split long, place long, line string, open boolean, odd boolean, begun long, begun_inside long")


def split_starts(lines: DataFrame) -> DataFrame:
    """For each split, whether it begins inside quotes and how many records begin before it."""
    odd, open_ = F.col("odd").cast("int"), F.col("open").cast("int")
    totals = lines.groupBy("split").agg(
        F.sum(odd).alias("quotes"), F.sum(1 - open_).alias("outside"), F.sum(open_).alias("inside")
    )
    earlier = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("within", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    begun = F.when(F.col("within"), F.col("inside")).otherwise(F.col("outside"))
    return totals.select("split", "within", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("records_before"))


def read_large_csv(spark: SparkSession, path: str, columns: Sequence[str], split_bytes: int | None = None) -> DataFrame:
    """The records after the first, which is the header, with ``record_no`` from 1 and text columns.

    The file is standard CSV in UTF-8: fields with commas, quotes or line feeds are quoted, inner
    quotes doubled, records end with a line feed. Values are taken to the letter. Missing fields
    are empty, fields beyond ``columns`` are left out. ``split_bytes`` is the size of a task's share
    of the file (default: the session's). Only records of several lines are put together from lines.
    """
    before = spark.conf.get(SPLIT_BYTES)
    try:
        if split_bytes:
            spark.conf.set(SPLIT_BYTES, str(split_bytes))
        lines = stage_table(lines_with_quotes(spark, path), "csv-lines")
    finally:
        spark.conf.set(SPLIT_BYTES, before)
    placed = lines.join(stage_table(split_starts(lines), "csv-splits"), "split")
    inside = F.col("open") != F.col("within")
    begun = F.when(F.col("within"), F.col("begun_inside")).otherwise(F.col("begun")) + F.col("records_before")
    # A line that goes on with a record belongs to the last one begun.
    placed = placed.select(F.when(inside, begun - 1).otherwise(begun).alias("record_no"), "split", "place", "line", inside.alias("inside"), "odd")
    whole = ~F.col("inside") & ~F.col("odd")
    parts = F.sort_array(F.collect_list(F.struct("split", "place", "line")))
    joined = placed.where(~whole).groupBy("record_no").agg(F.array_join(parts["line"], "\n").alias("record"))
    records = placed.where(whole).select("record_no", F.col("line").alias("record")).unionByName(joined).where("record_no > 0")
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(FIELD), F.lit(1))
    split = records.select("record_no", fields.alias("fields"))
    return split.select("record_no", *(strip_wire_quotes(F.coalesce(F.get("fields", F.lit(k)), F.lit(""))).alias(c) for k, c in enumerate(columns)))
