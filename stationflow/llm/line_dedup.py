"""Removal of lines that an earlier document has already, kept up to date as documents come and go.

An index folder holds, for each version, which document has which line, so that the documents
holding a line can be counted exactly. Sharded cuckoo filters over the known lines spare most new
lines the look-up in these tables. Texts are never changed: lines go when a document is read
through the index, and come back when the document that kept them is removed from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_128_digest

from stationflow.llm.common import SPACE_CHARS, batched, partitions_for, rows_of, staged
from stationflow.sinks.snapshots import committed_versions

LEAST_CHARS = 10
SHARD_LINES = 1_500_000
REFS = "doc_id long, line long, more long, change int"
FILTERS = "shard int, of int, filter binary, apart binary"
WHITE = SPACE_CHARS.encode()


class CuckooFilter:
    """A set of 64-bit values that can forget: 16-bit marks in buckets of four, each with two homes.

    It may claim to hold a value that it does not (once in 8,000 times), never the reverse. Marks
    that find no place are kept apart.
    """

    def __init__(self, values: int = SHARD_LINES, table: bytes | None = None, apart: bytes = b""):
        buckets = 1 << max(4, (values // 3).bit_length())
        self.table = np.zeros((buckets, 4), "<u2") if table is None else np.frombuffer(table, "<u2").reshape(-1, 4).copy()
        self.apart = np.frombuffer(apart, "<u8").copy()

    def marks(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = values.view("u8")
        mark = np.maximum(values & np.uint64(0xFFFF), 1).astype("i8")
        return mark, (values >> np.uint64(16)).astype("i8") % len(self.table)

    def other(self, mark: np.ndarray, home: np.ndarray) -> np.ndarray:
        return home ^ (mark * 0x5BD1E995 % len(self.table))

    def key(self, mark: np.ndarray, home: np.ndarray) -> np.ndarray:
        """A mark with the smaller of its homes."""
        return (np.minimum(home, self.other(mark, home)) << 16 | mark).astype("u8")

    def fill(self, mark: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put marks into free places of their buckets; returns those left over."""
        for slot in range(4):
            free = np.flatnonzero(self.table[home, slot] == 0)
            free = free[np.unique(home[free], return_index=True)[1]]
            self.table[home[free], slot] = mark[free]
            mark, home = np.delete(mark, free), np.delete(home, free)
        return mark, home

    def insert(self, values: np.ndarray) -> None:
        mark, home = self.fill(*self.marks(values))
        mark, home = self.fill(mark, self.other(mark, home))
        for turn in range(100):
            if not len(mark):
                return
            # Each bucket gives up one mark for a new one; what it gave up moves to its other home.
            one = np.unique(home, return_index=True)[1]
            moved = self.table[home[one], turn % 4].astype("i8")
            self.table[home[one], turn % 4] = mark[one]
            mark[one] = moved
            home[one] = self.other(moved, home[one])
            mark, home = self.fill(mark, home)
        self.apart = np.concatenate([self.apart, self.key(mark, home)])

    def contains(self, values: np.ndarray) -> np.ndarray:
        mark, home = self.marks(values)
        there = [(self.table[at] == mark[:, None]).any(1) for at in (home, self.other(mark, home))]
        return there[0] | there[1] | np.isin(self.key(mark, home), self.apart)

    def remove(self, values: np.ndarray) -> None:
        """Forget values that were inserted, one mark for each."""
        mark, home = self.marks(values)
        while len(mark):
            one = np.unique(self.key(mark, home), return_index=True)[1]
            rest, left = one, []
            for at in (home, self.other(mark, home)):
                held = self.table[at[rest]] == mark[rest, None]
                found = held.any(1)
                self.table[at[rest[found]], held[found].argmax(1)] = 0
                rest = rest[~found]
            for key in self.key(mark[rest], home[rest]):
                self.apart = np.delete(self.apart, np.flatnonzero(self.apart == key)[:1])
            mark, home = np.delete(mark, one), np.delete(home, one)


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line without outer white space, in lower case (A-Z); None if it is too short to count."""
    line = line.strip(WHITE).lower()
    if len(line) < LEAST_CHARS or len(line) < 4 * LEAST_CHARS and len(line.decode()) < LEAST_CHARS:
        return None
    return xxh3_128_digest(line)


def line_refs(docs: DataFrame, change: int) -> DataFrame:
    """Which document has which line, each once per row of ``docs``; rows without an id have none."""
    schema = pa.schema([("doc_id", pa.int64()), ("line", pa.int64()), ("more", pa.int64()), ("change", pa.int32())])

    def refs(batches) -> Iterator[tuple]:
        for doc_id, text in rows_of(batches):
            keys = {line_key(line) for line in (text or "").encode().split(b"\n")} - {None}
            for line, more in np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2).tolist():
                yield doc_id, line, more, change

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(lambda b: batched(refs(b), schema, 50_000), REFS)


def stored(spark: SparkSession, index_dir: str) -> tuple[int, DataFrame]:
    """Number of the index's newest whole version (0: none), and the changes up to it."""
    versions = committed_versions(spark, f"{index_dir}/filters")
    if not versions:
        return 0, spark.createDataFrame([], REFS)
    return versions[-1], spark.read.schema(REFS).parquet(*(f"{index_dir}/refs/version={v}" for v in versions))


def by_shard(filters: DataFrame, lines: DataFrame, shards: int, work: Callable, schema: pa.Schema, types: str) -> DataFrame:
    """Run ``work(filter, lines)`` on the lines of each shard, as they come in batches.

    A shard's filter is sent ahead of its lines. ``work`` returns the rows for a batch; at the end
    of a shard it is called with None for the lines.
    """
    none = F.lit(None)
    heads = filters.select("shard", none.cast("long").alias("line"), none.cast("long").alias("more"), "filter", "apart")
    rows = lines.select(F.pmod("more", F.lit(shards)).cast("int").alias("shard"), "line", "more", none.alias("filter"), none.alias("apart"))
    placed = heads.unionByName(rows).repartition(shards, "shard").sortWithinPartitions("shard", F.col("filter").isNull())

    def run(batches) -> Iterator[pa.RecordBatch]:
        shard, held = None, None
        for batch in batches:
            shard_of = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(shard_of)) + 1), len(shard_of)]
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                if end > start and shard_of[start] != shard:
                    if shard is not None:
                        yield from work(shard, held, None)
                    shard = int(shard_of[start])
                    held = CuckooFilter(table=part.column(3)[0].as_py(), apart=part.column(4)[0].as_py())
                    part = part.slice(1)
                if len(part):
                    yield from work(shard, held, part)
        if shard is not None:
            yield from work(shard, held, None)

    return placed.mapInArrow(run, types)


def update_filters(filters: DataFrame, lines: DataFrame, shards: int, change: Callable) -> DataFrame:
    """The filters after ``change(filter, values)`` with distinct lines."""
    schema = pa.schema([("shard", pa.int32()), ("of", pa.int32()), ("filter", pa.binary()), ("apart", pa.binary())])

    def work(shard: int, held: CuckooFilter, part: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
        if part is not None:
            change(held, part.column(1).to_numpy())
            return
        row = shard, shards, held.table.tobytes(), held.apart.tobytes()
        yield pa.record_batch([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

    return by_shard(filters, lines, shards, work, schema, FILTERS)


def maybe_known(filters: DataFrame, lines: DataFrame, shards: int) -> DataFrame:
    """The lines that the filters seem to hold."""
    schema = pa.schema([("line", pa.int64()), ("more", pa.int64())])

    def work(shard: int, held: CuckooFilter, part: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
        if part is not None:
            hits = pa.array(held.contains(part.column(1).to_numpy()))
            yield pa.record_batch([part.column(1), part.column(2)], schema=schema).filter(hits)

    return by_shard(filters, lines, shards, work, schema, "line long, more long")


def holders(refs: DataFrame) -> DataFrame:
    """The exact table: lines with the documents that have them now."""
    return refs.groupBy("line", "more", "doc_id").agg(F.sum("change").alias("n")).where("n > 0")


def add_documents(docs: DataFrame, index_dir: str, shard_lines: int = SHARD_LINES) -> None:
    """Enter the lines of documents (doc_id, text) as a new version of the index.

    New lines go through the filters. Only those that seem known are looked up in the tables; the
    rest, and false alarms, enter the filters. When these get full, they are built anew from the
    tables with more shards. A load that failed leaves the version before it, and can run again.
    """
    spark = docs.sparkSession
    version, before = stored(spark, index_dir)
    path = f"{index_dir}/refs/version={version + 1}"
    line_refs(docs, 1).write.mode("overwrite").parquet(path)
    lines = spark.read.schema(REFS).parquet(path).select("line", "more").distinct()
    held = spark.read.schema(FILTERS).parquet(f"{index_dir}/filters/version={version}") if version else None
    shards = held.first()["of"] if version else 0
    total = holders(before).select("line", "more").distinct().count() if version else 0
    total += lines.count()
    if not version or total > shards * shard_lines:
        shards = partitions_for(2 * total if version else total, shard_lines)
        empty = CuckooFilter(shard_lines)
        held = spark.range(shards).select(
            F.col("id").cast("int").alias("shard"), F.lit(shards).alias("of"), F.lit(empty.table.tobytes()).alias("filter"), F.lit(b"").alias("apart")
        )
        lines = lines.union(holders(before).select("line", "more")).distinct() if version else lines
    else:
        seen = staged(maybe_known(held, lines, shards), "seen-lines")
        known = holders(before.join(seen, ["line", "more"], "left_semi"))
        lines = lines.join(known, ["line", "more"], "left_anti")
    update_filters(held, lines, shards, CuckooFilter.insert).write.mode("overwrite").parquet(f"{index_dir}/filters/version={version + 1}")


def remove_documents(docs: DataFrame, index_dir: str) -> None:
    """Take documents out of the index, by doc_id. Lines that nothing else holds leave the filters."""
    spark = docs.sparkSession
    version, before = stored(spark, index_dir)
    if not version:
        return
    gone = holders(before.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"))
    path = f"{index_dir}/refs/version={version + 1}"
    gone.select("doc_id", "line", "more", (-F.col("n")).cast("int").alias("change")).write.mode("overwrite").parquet(path)
    gone = spark.read.schema(REFS).parquet(path)
    left = holders(before.unionByName(gone).join(gone, ["line", "more"], "left_semi"))
    lines = gone.select("line", "more").distinct().join(left, ["line", "more"], "left_anti")
    held = spark.read.schema(FILTERS).parquet(f"{index_dir}/filters/version={version}")
    changed = update_filters(held, lines, held.first()["of"], CuckooFilter.remove)
    changed.write.mode("overwrite").parquet(f"{index_dir}/filters/version={version + 1}")


def drop_repeated_lines(docs: DataFrame, index_dir: str) -> DataFrame:
    """Documents without the lines that one of smaller doc_id in the index has.

    Lines are compared without outer white space and in lower case (A-Z), and count from 10
    characters on. Returns all rows and columns with the text cut, n_lines (before) and n_dropped;
    columns of these two names are replaced. Null and empty texts have one empty line and come back
    as they are. Rows without an id lose nothing; rows that share an id are one document.
    """
    docs = docs.drop("n_lines", "n_dropped")
    # Written down, so that the join can split the rows of a line that very many documents have.
    held = staged(holders(stored(docs.sparkSession, index_dir)[1]), "line-holders")
    first = held.groupBy("line", "more").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    lost = held.join(first.where("first < last"), ["line", "more"]).where("doc_id > first")
    lost = lost.groupBy("doc_id").agg(F.collect_list(F.struct("line", "more")).alias("lost"))
    lost = lost.select("doc_id", F.col("lost.line").alias("__line"), F.col("lost.more").alias("__more"))
    schema = StructType([*docs.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    at = docs.columns.index("text")

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, first, second = batch.columns
            texts, counts, dropped = columns[at].to_pylist(), [], []
            for k, text in enumerate(texts):
                lines = (text or "").split("\n")
                counts.append(len(lines))
                if first[k].is_valid:
                    keys = np.stack([first[k].values.to_numpy(), second[k].values.to_numpy()], axis=1).astype("<i8").tobytes()
                    gone = {keys[i : i + 16] for i in range(0, len(keys), 16)}
                    lines = [line for line in lines if line_key(line.encode()) not in gone]
                    texts[k] = "\n".join(lines)
                dropped.append(counts[-1] - len(lines))
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], schema.names)

    return docs.join(lost, "doc_id", "left").select(*docs.columns, "__line", "__more").mapInArrow(cut, schema)
