"""Packing of documents into training sequences that keep to a mixture of sources.

Each source is a queue of documents, served by deficit round-robin: a queue earns tokens at its share
and gives its next document once it has earned all of it. What a queue is owed at the end of a sequence
it gets in a later one. A document's turn thus follows from the tokens before it in its queue, and
sorting by turn serves all queues: deficits carry over from sequence to sequence and task to task.

Documents stay whole, except where a sequence ends. One longer than a sequence takes a turn for each
sequence's worth, so no source is ever further than that from its share.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from stationflow.llm.common import batched, part_offsets, rows_of, staged
from stationflow.llm.tokens import encoder

SEQUENCE_TOKENS = 4096
TURN = pa.schema(
    [("part", pa.int32()), ("source", pa.string()), ("end_in_part", pa.int64()), ("doc_id", pa.int64())]
    + [("doc_tokens", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)
PIECE = pa.schema(
    [("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
    + [("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def in_turn(tokens: DataFrame, shares: Mapping[str, float] | None) -> DataFrame:
    """Rows of ``TURN`` in the order in which deficit round-robin serves them, over all partitions."""
    totals = tokens.groupBy("source").agg(F.sum("length").alias("total"))
    share = F.col("total")
    if shares is not None:
        given = F.create_map(*map(F.lit, chain(*shares.items()))) if shares else F.lit(None).cast("map<string,double>")
        share = F.coalesce(F.element_at(given, F.col("source")), F.lit(1.0))
    before = part_offsets(tokens.select("source", "part", "length"), "length", ["source"])
    queues = staged(before.join(totals, "source").select("source", "part", "before_part", share.alias("share")), "queues")
    earned = (F.col("before_part") + F.col("end_in_part")) / F.col("share")
    turns = tokens.join(queues, ["source", "part"]).select("doc_id", "source", "doc_tokens", "start", "length", "ids", earned.alias("turn"))
    return turns.repartitionByRange("turn", "source", "start").sortWithinPartitions("turn", "source", "start").drop("turn")


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, shares: Mapping[str, float] | None = None, vocabulary: int = 65_536
) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, with each source at its share.

    Returns one row per piece: doc_id, source, start (the document's tokens before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in that sequence. Every
    token, ``end_id`` after each document included, is in exactly one piece; only the last sequence
    can be short. A document of up to 4096 tokens is cut only where a sequence ends.

    ``shares`` are the wanted proportions of tokens by source, 1 where a source is missing; by
    default those of the table, which then hold to the last sequence. Otherwise, the sources that
    remain go on when one runs dry. Between the passes, ids of a ``vocabulary`` up to 65,536 are stored
    in 16 bits. Null sources form a queue of their own; null and empty texts have the end id only;
    repeated ids are packed each.
    """
    kind = "<u2" if vocabulary <= 65_536 else "<u4"
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches) -> Iterator[tuple]:
        ids_of, part, queued = encoder(tokenizer).encode, TaskContext.get().partitionId(), {}
        for doc_id, source, text in rows_of(batches):
            ids = np.frombuffer(ids_of(text) + end, "<u4").astype(kind)
            at = queued.get(source, 0)
            queued[source] = at + len(ids)
            for k in range(0, len(ids), SEQUENCE_TOKENS):
                some = ids[k : k + SEQUENCE_TOKENS]
                yield part, source, at + k + len(some), doc_id, len(ids), k, len(some), some.tobytes()

    tokens = staged(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text").mapInArrow(
            lambda b: batched(encode(b), TURN, weight=lambda row: len(row[-1])),
            "part int, source string, end_in_part long, doc_id long, doc_tokens long, start long, length long, ids binary",
        ),
        "packed-ids",
    )

    def number(batches) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ends = at + np.cumsum(lengths)
            at = int(ends[-1]) if len(ends) else at
            columns = {"part": np.full(len(ends), part, "i4"), "start_in_part": ends - lengths}
            yield pa.record_batch([*map(pa.array, columns.values()), *batch.columns], [*columns, *batch.schema.names])

    served = in_turn(tokens, shares)
    columns = "part int, start_in_part long, doc_id long, source string, doc_tokens long, start long, length long, ids binary"
    served = staged(served.mapInArrow(number, columns), "served")
    offsets = staged(part_offsets(served.select("part", "length"), "length", []), "sequence-offsets")

    def cut(batches) -> Iterator[tuple]:
        for doc_id, source, doc_tokens, start, length, ids, position in rows_of(batches):
            ids, at = np.frombuffer(ids, kind).astype("<u4"), 0
            while at < length:
                sequence, offset = divmod(position + at, SEQUENCE_TOKENS)
                some = ids[at : at + SEQUENCE_TOKENS - offset]
                yield doc_id, source, start + at, len(some), some.tobytes(), doc_tokens, sequence, offset
                at += len(some)

    position = (F.col("before_part") + F.col("start_in_part")).alias("position")
    placed = served.join(offsets, "part").select("doc_id", "source", "doc_tokens", "start", "length", "ids", position)
    return placed.mapInArrow(
        lambda b: batched(cut(b), PIECE, 20_000, weight=lambda row: len(row[4])),
        "doc_id long, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
