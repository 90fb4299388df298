"""Near-duplicate documents: SimHash fingerprints linked through covering hash tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stationflow.llm.common import batched, rows_of, staged
from stationflow.llm.components import connected_components

BITS, SEED = 64, 42
CELL = 4096


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words than a
    shingle is one shingle; one without words has fingerprint 0. A bit is set when it is set in
    more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    ones = np.zeros(BITS, "i8")
    for k in range(0, len(ends), 1 << 16):
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[k : k + (1 << 16)], ends[k : k + (1 << 16)])]
        ones += np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, "i8")
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` bits agree under at least one.

    Each bit position gets a non-zero vector of ``radius + 1`` binary digits, and mask v keeps
    the positions whose vector has an odd overlap with v. At most ``radius`` differing positions
    cannot span all digits, so some v has an even overlap with each of them and keeps none.
    """
    size = 2 ** (radius + 1)
    return [sum(1 << bit for bit in range(BITS) if ((1 + bit % (size - 1)) & v).bit_count() % 2) for v in range(1, size)]


def signed(value: int) -> int:
    """An unsigned 64-bit value as the long that holds the same bits."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def stars(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints connected by steps of at most ``radius`` bits.

    One link per fingerprint, to the first of its component, however many pairs are close.
    """
    rest = np.unique(prints)
    while len(rest) > 1:
        first, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            near = np.bitwise_count((rest ^ reached.pop()).view("u8")) <= radius
            found, rest = rest[near], rest[~near]
            reached.extend(found)
            yield from ((int(first), int(x)) for x in found)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``fp`` within ``radius`` bits.

    Fingerprints meet in one bucket per mask. A bucket of more than 4096 is dealt into chunks,
    and each pair of chunks is compared in a cell of its own: no task holds a large bucket, and
    no pair is missed.
    """
    masks = F.array(*(F.col("fp").bitwiseAND(F.lit(signed(m))) for m in covering_masks(radius)))
    slots = prints.select("fp", F.posexplode(masks).alias("mask", "key"))
    large = slots.groupBy("mask", "key").count().where(F.col("count") > CELL)
    large = staged(large.select("mask", "key", F.ceil(F.col("count") / (CELL // 2)).cast("int").alias("chunks")), "large-buckets")
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    cells = (
        slots.join(large, ["mask", "key"], "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("mask", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
    )
    place = ["mask", "key", "low", "high"]
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches) -> Iterator[tuple]:
        held = None
        for batch in batches:
            rows = np.stack([c.to_numpy().astype("i8") for c in batch.columns])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            edges = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(0)) + 1
            starts = np.concatenate([[0], edges])
            for k in np.flatnonzero(np.diff(starts) > 1):
                yield from stars(rows[4, starts[k] : starts[k + 1]], radius)
            held = rows[:, starts[-1] :]
        if held is not None:
            yield from stars(held[4], radius)

    grouped = cells.repartition(*place).sortWithinPartitions(*place)
    return grouped.mapInArrow(lambda b: batched(link(b), schema), "a long, b long").distinct()


def with_roots(prints: DataFrame, radius: int) -> DataFrame:
    """Adds ``root``, equal for all linked fingerprints, to rows of distinct fingerprints ``fp``."""
    prints = staged(prints, "distinct-fingerprints")
    roots = connected_components(near_links(prints.select("fp"), radius)).withColumnRenamed("node", "fp")
    return staged(prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "rooted")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Every document with its fingerprint and group, as (doc_id, fp, component_id).

    Documents are linked when their fingerprints differ in at most ``radius`` bits; the group is
    the smallest doc_id reachable by links. Only distinct fingerprints are compared, so copies cost
    nothing. Null and empty texts share fingerprint 0. One row comes back per input row; a null id
    gets the group of its fingerprint, null if no member has an id.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("fp", pa.int64())])
    marked = staged(
        docs.select("doc_id", "text").mapInArrow(
            lambda b: batched(((d, signed(simhash(t, shingle))) for d, t in rows_of(b)), schema), "doc_id long, fp long"
        ),
        "fingerprints",
    )
    rooted = with_roots(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), radius)
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Exactly one row of each group of near-duplicates, with all its columns.

    The smallest doc_id stays, a null id only where no member has one. Among rows of that id the
    smallest hash of the text decides, and among equal texts the smallest values of all columns.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.int64()), ("fp", pa.int64())])
    marked = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(
        lambda b: batched(((d, h, signed(simhash(t, shingle))) for d, h, t in rows_of(b)), schema), "doc_id long, digest long, fp long"
    )
    counted = marked.groupBy("fp", "doc_id", "digest").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("first_id"), "digest", "copies")
    rooted = with_roots(counted.groupBy("fp").agg(F.min(order).alias("first")), radius)
    first = staged(rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.*"), "first-of-group")

    def chosen(which: Column) -> DataFrame:
        same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("digest"))
        return docs.join(first.where(which), same, "left_semi")

    repeated = chosen(F.col("copies") > 1).groupBy("doc_id", F.xxhash64("text")).agg(F.min(F.struct(*docs.columns)).alias("row"))
    return chosen(F.col("copies") == 1).unionByName(repeated.select("row.*"))
