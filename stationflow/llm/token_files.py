"""Token ids in files of directly addressable codes.

An id is split into 8-bit chunks, lowest first. Level 0 holds the first chunk of every id,
level 1 the second chunk of those ids that have one, and so on. A bitmap per level says which
ids go on; a directory of ranks, one per 512 bits, tells where in the next level they do. Any
id is thus read with a few look-ups, without decoding its neighbours.

The codes are stored in Parquet, one row per segment of consecutive documents, because
Spark then writes and reads them in any store and commits a task's files once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from stationflow.llm.common import batched, part_offsets, partitions_for, rows_of, staged, total_chars
from stationflow.llm.tokens import encoder

RANK_STEP = 512
# Tokens in a stretch: at most so many positions are looked up in one go.
STRETCH = 1 << 18
SEGMENT_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "chunks array<binary>, goes_on array<binary>, ranks array<binary>"
)
_ARROW = pa.schema(
    [("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "lengths")]
    + [(name, pa.list_(pa.binary())) for name in ("chunks", "goes_on", "ranks")]
)


class AddressableIds:
    """A sequence of unsigned 32-bit ids, held as levels of (chunks, bitmap, ranks)."""

    def __init__(self, levels: list[tuple[bytes, bytes, bytes]]):
        self.levels = [(np.frombuffer(c, "u1"), np.frombuffer(b, "u1"), np.frombuffer(r, "<u4")) for c, b, r in levels]

    @staticmethod
    def pack(ids: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
        """The levels of an array of ids; none for an empty array."""
        levels = []
        while len(ids):
            more = ids > 255
            marks = np.add.reduceat(more, np.arange(0, len(ids), RANK_STEP), dtype="<u4")
            ranks = np.concatenate([[0], np.cumsum(marks)[:-1]]).astype("<u4")
            levels.append(((ids & 255).astype("u1").tobytes(), np.packbits(more).tobytes(), ranks.tobytes()))
            ids = ids[more] >> 8
        return levels

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, at: int) -> int:
        """The id at a position, from one chunk, bit and rank per level."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[at]) << (8 * k)
            if not bits[at >> 3] >> (7 - (at & 7)) & 1:
                break
            first = at // RANK_STEP * RANK_STEP
            at = int(ranks[at // RANK_STEP]) + int(np.unpackbits(bits[first >> 3 :], count=at - first).sum())
        return value

    def all(self) -> np.ndarray:
        """Every id, level by level from the top."""
        higher = np.zeros(0, "<u4")
        for chunks, bits, _ in reversed(self.levels):
            ids = chunks.astype("<u4")
            ids[np.unpackbits(bits, count=len(ids)).view(bool)] |= higher << np.uint32(8)
            higher = ids
        return higher


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, segment_tokens: int = 500_000) -> DataFrame:
    """Encode every whole text, in ascending doc_id order, and return the table of segments written.

    Each document is followed by ``end_id``; a null text is an empty one. A segment ends with
    the document that takes it over ``segment_tokens``. Rows without an id come first; rows
    with equal ids stand side by side. An empty table writes no segment.
    """
    parts = partitions_for(total_chars(docs), 12_000_000)
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches) -> Iterator[tuple]:
        encode, part, start = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        held, doc_ids, size = [], [], 0

        def segment():
            levels = AddressableIds.pack(np.frombuffer(b"".join(held), "<u4"))
            return (part, start, size, doc_ids, [len(x) // 4 for x in held], *(list(x) for x in zip(*levels)))

        for doc_id, text in rows_of(batches):
            held.append(encode(text) + end)
            doc_ids.append(doc_id)
            size += len(held[-1]) // 4
            if size >= segment_tokens:
                yield segment()
                start, held, doc_ids, size = start + size, [], [], 0
        if held:
            yield segment()

    return staged(ordered.mapInArrow(lambda b: batched(segments(b), _ARROW, 1), SEGMENT_SCHEMA), "token-files")


def read_documents(segments: DataFrame) -> DataFrame:
    """Each document of the files as (doc_id, start, ids): ``start`` ids stand before it in all files."""
    offsets = staged(part_offsets(segments.select("part", "n_tokens"), "n_tokens", []), "token-offsets")
    placed = segments.join(offsets, "part").select(
        (F.col("before_part") + F.col("start_in_part")).alias("start"), "doc_ids", "lengths", "chunks", "goes_on", "ranks"
    )
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def documents(batches) -> Iterator[tuple]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, doc_ids, lengths, *levels = (c[k].as_py() for c in batch.columns)
                ids, at = AddressableIds(list(zip(*levels))).all(), 0
                for doc_id, length in zip(doc_ids, lengths):
                    yield doc_id, start + at, ids[at : at + length].tobytes()
                    at += length

    return placed.mapInArrow(
        lambda b: batched(documents(b), schema, weight=lambda row: len(row[2])), "doc_id long, start long, ids binary"
    )


def read_tokens(segments: DataFrame, positions: DataFrame) -> DataFrame:
    """The ids at given positions among those of all files, as (position, token_id).

    ``positions`` has a column ``position``, counted as ``start`` in ``read_documents``. Each id is
    looked up through the ranks of its segment, and only segments that are asked for are opened.
    A repeated position comes back once; null ones and those outside the files give no row.
    """
    offsets = staged(part_offsets(segments.select("part", "n_tokens"), "n_tokens", []), "token-offsets")
    first = F.col("before_part") + F.col("start_in_part")
    places = segments.select("part", "start_in_part", "n_tokens").join(offsets, "part").withColumn("first", first)
    places = places.withColumn("end", F.col("first") + F.col("n_tokens"))
    # Positions meet the few segments that share a stretch of tokens with them.
    stretch = F.explode(F.sequence(F.expr(f"first div {STRETCH}"), F.expr(f"(end - 1) div {STRETCH}"))).alias("stretch")
    places = places.select("part", "start_in_part", "first", "end", stretch)
    asked = positions.select(F.col("position").cast("long").alias("position")).distinct()
    asked = asked.withColumn("stretch", F.expr(f"position div {STRETCH}")).join(places, "stretch")
    asked = asked.where("position >= first and position < end")
    asked = asked.groupBy("part", "start_in_part", "first", "stretch").agg(F.collect_list("position").alias("positions"))
    schema = pa.schema([("position", pa.int64()), ("token_id", pa.int64())])

    def look_up(batches) -> Iterator[tuple]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, wanted, *levels = (c[k].as_py() for c in batch.columns)
                ids = AddressableIds(list(zip(*levels)))
                yield from ((position, ids[position - start]) for position in wanted)

    found = segments.join(asked, ["part", "start_in_part"]).select("first", "positions", "chunks", "goes_on", "ranks")
    return found.mapInArrow(lambda b: batched(look_up(b), schema), "position long, token_id long")
