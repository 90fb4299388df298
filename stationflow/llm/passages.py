"""Removal of passages that an earlier document has already.

Every window of 13 consecutive words gets a Rabin-Karp hash. Spark brings equal hashes
together; a window is repeated where a document with a smaller id has it too. In each document,
the repeated windows merge into maximal intervals of words, which are cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from stationflow.llm.common import batched, partitions_for, rows_of, total_chars

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier, 2^64 divided by the golden ratio
FLUSH_WINDOWS = 1_500_000


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Polynomial hash modulo 2^64 of each run of ``size`` words; none if there are fewer words."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, "u8")
    values = np.fromiter(map(xxh64_intdigest, words), "u8", len(words))
    hashes = values[:n].copy()
    for k in range(1, size):
        hashes *= BASE
        hashes += values[k : k + n]
    return hashes ^ (hashes >> np.uint64(31))


def planes(values: np.ndarray) -> bytes:
    """64-bit values with all first bytes first, then all second ones: what Spark compresses well."""
    return values.view("u1").reshape(-1, 8).T.tobytes()


def unplanes(data: bytes) -> np.ndarray:
    """The values that ``planes`` laid out."""
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(8, -1).T).view("u8").ravel()


def repeats(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ids sorted, and a mark for each: 0 for the smallest id of a hash, 1 for larger ones, 2 for repeats."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    first = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (ids[1:] == ids[:-1])])
    return hashes, ids, np.where(again, 2, np.where(ids > first, 1, 0))


def by_value(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each distinct value of a sorted array, with where it stands."""
    edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)] if len(values) else []
    for a, b in zip(edges, edges[1:]):
        yield int(values[a]), slice(a, b)


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Hashes of the windows of each document that a smaller doc_id has too, as (doc_id, hashes).

    A task first settles what repeats within its own documents, and sends on one document per
    hash only. A passage that very many documents share thus reaches the task that judges it a few
    times, not once per document. Hashes travel in blocks, one per batch and receiving task: first
    to where equal hashes meet, then to where those of a document do.
    """
    parts = partitions_for(total_chars(docs), 10_000_000)
    blocks = pa.schema([("slot", pa.int32()), ("settled", pa.bool_()), ("hashes", pa.binary()), ("ids", pa.binary())])

    def settle(held: list[tuple[np.ndarray, int]]) -> Iterator[tuple]:
        hashes = np.concatenate([h for h, _ in held])
        ids = np.repeat(np.array([d for _, d in held], "i8"), [len(h) for h, _ in held])
        hashes, ids, marks = repeats(hashes, ids)
        if (known := marks == 1).any():
            yield held[0][1] % parts, True, planes(hashes[known]), planes(ids[known])
        hashes, ids = hashes[marks == 0], ids[marks == 0]
        # They are sorted: each receiving task's share of the hash values is one slice.
        edges = np.searchsorted(hashes, np.arange(1, parts, dtype="u8") * np.uint64(2**64 // max(2, parts)))
        for slot, (a, b) in enumerate(zip([0, *edges], [*edges, len(hashes)])):
            if b > a:
                yield slot, False, planes(hashes[a:b]), planes(ids[a:b])

    def send(batches) -> Iterator[tuple]:
        held, windows = [], 0
        for doc_id, text in rows_of(batches):
            if text and doc_id is not None and len(hashes := window_hashes(text.encode().split(), size)):
                held.append((hashes, doc_id))
                windows += len(hashes)
            if windows >= FLUSH_WINDOWS:
                yield from settle(held)
                held, windows = [], 0
        if held:
            yield from settle(held)

    def judge(batches) -> Iterator[tuple]:
        known, open_ = [], []
        for _, settled, hashes, ids in rows_of(batches):
            (known if settled else open_).append((unplanes(hashes), unplanes(ids).view("i8")))
        if open_:
            hashes, ids, marks = repeats(*(np.concatenate(x) for x in zip(*open_)))
            known.append((hashes[marks == 1], ids[marks == 1]))
        if known:
            hashes, ids = (np.concatenate(x) for x in zip(*known))
            slots = ids % parts
            order = np.argsort(slots, kind="stable")
            for slot, at in by_value(slots[order]):
                yield slot, True, planes(hashes[order[at]]), planes(ids[order[at]])

    found = pa.schema([("doc_id", pa.int64()), ("hashes", pa.binary())])

    def gather(batches) -> Iterator[tuple]:
        known = [(unplanes(hashes), unplanes(ids).view("i8")) for _, _, hashes, ids in rows_of(batches)]
        if known:
            hashes, ids = (np.concatenate(x) for x in zip(*known))
            order = np.argsort(ids, kind="stable")
            for doc_id, at in by_value(ids[order]):
                yield doc_id, hashes[order[at]].tobytes()

    def step(rows: DataFrame, function, to: pa.Schema, types: str) -> DataFrame:
        return rows.mapInArrow(lambda b: batched(function(b), to, weight=lambda r: len(r[-1])), types)

    block = "slot int, settled boolean, hashes binary, ids binary"
    sent = step(docs.select("doc_id", "text"), send, blocks, block).repartitionById(parts, "slot")
    judged = step(sent, judge, blocks, block).repartitionById(parts, "slot")
    return step(judged, gather, found, "doc_id long, hashes binary")


def cut_windows(text: str, repeated: np.ndarray, size: int) -> tuple[str, int]:
    """The text without the words that repeated windows cover, and how many words went."""
    hit = np.isin(window_hashes(text.encode().split(), size), repeated)
    steps = np.zeros(len(hit) + size, "i8")
    steps[:-size] += hit
    steps[size:] -= hit
    gone = np.cumsum(steps)[:-1] > 0
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype("i1")))
    kept, at = [], 0
    for a, b in edges.reshape(-1, 2):
        kept.append(text[at : spans[a][0]])
        at = spans[b][0] if b < len(spans) else spans[-1][1]
    return "".join(kept) + text[at:], int(gone.sum())


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Cut every word that lies in a window of ``size`` words found in a document of smaller id.

    Returns all rows and columns with the text cut (white space around kept words as it was),
    n_words (before) and n_removed; columns of these two names are replaced. Windows are judged on
    the texts as given. Words end at ASCII white space and must be equal to the letter. Null texts
    come back null, with no words. Rows without an id neither lose words nor make others lose them;
    rows that share an id are one document to the comparison, so neither loses words to the other.
    """
    docs = docs.drop("n_words", "n_removed")
    repeated = repeated_windows(docs, size).withColumnRenamed("hashes", "__repeated")
    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    at = docs.columns.index("text")

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, repeated = batch.columns
            texts, words, removed = columns[at].to_pylist(), [], []
            for k, text in enumerate(texts):
                words.append(len((text or "").encode().split()))
                removed.append(0)
                if text and (hashes := repeated[k].as_py()):
                    texts[k], removed[k] = cut_windows(text, np.frombuffer(hashes, "u8"), size)
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.int64()), pa.array(removed, pa.int64())], schema.names)

    marked = docs.join(repeated, "doc_id", "left").select(*docs.columns, "__repeated")
    return marked.mapInArrow(cut, schema)
