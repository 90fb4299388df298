"""Alignment of the tokens that two tokenizers make of the same texts.

Both cut a text into tokens that end at certain bytes. Where an end is common to both, a group of
tokens closes; within it, tokens are linked whose bytes overlap. Both tokenizers end a token before
each space that follows a word. A word's tokens are thus the same in every text, and a batch of
texts needs the alignment of its distinct words only.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stationflow.llm.common import rows_of, staged
from stationflow.llm.tokens import BYTE_LETTERS, cuts_at_words

# A space that follows a word, white space after it, and the text up to the next such space.
WORD = re.compile(r" \s*+\S*+(?:[^\S ]\s*+\S*+)*+")
SPACE_MARK = "▁"
BATCH_CHARS = 4_000_000
LEARNT_AT_ONCE = 30_000
LANES = 16


def ends_below(driver: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of the ascending ends ``driver``, how many of the ends ``other`` are smaller.

    Both lists close with the same end. Each search gallops on from where the one before it ended:
    steps double until they pass the wanted end, and a binary search settles the last step. The
    list is cut into runs of 16 ends, whose searches advance side by side.
    """
    runs = -(-len(driver) // LANES)
    wanted = np.full(runs * LANES, driver[-1])
    wanted[: len(driver)] = driver
    wanted, found = wanted.reshape(runs, LANES).T, np.empty((LANES, runs), "i8")
    low = found[0] = np.searchsorted(other, wanted[0])
    for lane in range(1, LANES):
        low, high, want, step = low.copy(), low.copy(), wanted[lane], 1
        ahead = np.flatnonzero(other[high] < want)
        while len(ahead):
            low[ahead] = high[ahead] + 1
            high[ahead] = np.minimum(high[ahead] + step, len(other) - 1)
            ahead, step = ahead[other[high[ahead]] < want[ahead]], 2 * step
        unsettled = np.flatnonzero(low < high)
        while len(unsettled):
            middle = (low[unsettled] + high[unsettled]) // 2
            below = other[middle] < want[unsettled]
            low[unsettled[below]] = middle[below] + 1
            high[unsettled[~below]] = middle[~below]
            unsettled = unsettled[low[unsettled] < high[unsettled]]
        found[lane] = low
    return found.T.ravel()[: len(driver)]


def link_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and groups of two lists of token ends over the same bytes.

    Returns the positions of the linked tokens in both lists, then those of the tokens that close
    a group. The shorter list is the one whose ends are looked up.
    """
    if len(ends_b) < len(ends_a):
        b, a, close_b, close_a = link_tokens(ends_b, ends_a)
        return a, b, close_a, close_b
    if not len(ends_a):
        return (np.zeros(0, "i8"),) * 4
    last = ends_below(ends_a, ends_b)
    closes = ends_b[last] == ends_a
    first = np.concatenate([[0], (last + closes)[:-1]])
    links = last - first + 1
    starts = np.cumsum(links) - links
    a = np.repeat(np.arange(len(ends_a)), links)
    return a, np.arange(len(a)) - np.repeat(starts - first, links), np.flatnonzero(closes), last[closes]


def written(a: np.ndarray, b: np.ndarray, close_a: np.ndarray, close_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, each as ``a1,a2|b1;``, and where each ends."""
    if not len(close_a):
        return b"", np.zeros(0, "i8")
    ids = np.empty(len(a) + len(b), "i8")
    marks = np.full(len(ids), ord(","), "u1")
    sizes_a, sizes_b = np.diff(close_a, prepend=-1), np.diff(close_b, prepend=-1)
    ids[np.arange(len(a)) + np.repeat(close_b + 1 - sizes_b, sizes_a)] = a
    ids[np.arange(len(b)) + np.repeat(close_a + 1, sizes_b)] = b
    marks[close_a + close_b + 1 - sizes_b] = ord("|")
    marks[close_a + close_b + 1] = ord(";")
    width = len(str(ids.max()))
    digits = ids[:, None] // 10 ** np.arange(width - 1, -1, -1) % 10 + ord("0")
    shown = np.column_stack([ids[:, None] >= 10 ** np.arange(width - 1, 0, -1), np.ones((len(ids), 2), bool)])
    text = np.column_stack([digits.astype("u1"), marks])[shown].tobytes()
    return text, np.cumsum(shown.sum(1))[close_a + close_b + 1]


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordAligner:
    """Aligned tokens of words, remembered from text to text.

    ``words`` numbers the words of a text, and ``learn`` aligns those that are new. By number:
    ``counts`` has a word's tokens by A and B, groups and links, ``shown`` its groups as text, and
    ``links`` holds its links as ``A id << 32 | B id`` up to ``link_ends``. Words whose tokens do
    not spell them are ``broken``.
    """

    def __init__(self, byte_level: str, pieces: str, max_chars: int = 2_000_000):
        self.first, self.second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.first.encode_special_tokens = True
        letter = {chr(c): byte for byte, c in BYTE_LETTERS.items()}
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.bytes_a[k] = bytes(letter.get(c, ord(c) & 255) for c in token)
        model = self.second
        spelt = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace(SPACE_MARK, " ").encode() for k, p in enumerate(spelt)
        ]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in texts]) for texts in (self.bytes_a, self.bytes_b))
        with open(byte_level, encoding="utf-8") as file:
            cuts = cuts_at_words(json.load(file))
        keeps_space = b"".join(self.bytes_b[k] for k in model.encode(" x  y ")) == b"  x  y "
        self.by_word = cuts and keeps_space and not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in spelt)
        self.max_chars = max_chars
        self.forget()

    def forget(self) -> None:
        self.numbers, self.chars, self.broken, self.shown = Numbers(), 0, set(), []
        self.counts, self.links, self.link_ends = np.zeros((4, 0), "i8"), np.zeros(0, "i8"), np.zeros(0, "i8")

    def words(self, text: str | None) -> list[int]:
        """Numbers of the parts of a space and the text that can be encoded one by one."""
        if not text:
            return []
        return list(map(self.numbers.__getitem__, WORD.findall(" " + text) if self.by_word else [" " + text]))

    def tokens(self, runs: list[list[str]]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Ids of runs of words by both; a word that its tokens do not spell has none."""
        texts = ["".join(run) for run in runs]
        for run, text, b in zip(runs, texts, self.second.encode([t[1:] for t in texts], num_threads=1)):
            a = self.first.encode(text, add_special_tokens=False).ids
            # The model puts no space before an empty text: that is a space which ends its text.
            b = b or [self.second.piece_to_id(SPACE_MARK)]
            if b"".join(map(self.bytes_a.__getitem__, a)) == text.encode() == b"".join(map(self.bytes_b.__getitem__, b)):
                yield run, a, b
            elif len(run) > 1:
                yield from self.tokens([[word] for word in run])
            else:
                self.broken.add(self.numbers[run[0]])
                yield [""], [], []

    def learn(self) -> None:
        """Align the words numbered since the last call, a share at a time: the steps take many times its space."""
        fresh = islice(self.numbers, len(self.shown), None)
        while words := list(islice(fresh, LEARNT_AT_ONCE)):
            self.align(words)

    def align(self, words: list[str]) -> None:
        """Align the next words. They are encoded in runs, which saves calls."""
        runs, ended = [], True
        for word in words:
            if ended or len(runs[-1]) == 1000:
                runs.append([])
            runs[-1].append(word)
            self.chars += len(word)
            # White space at the end of a text would run on into the next word.
            ended = not self.by_word or word[-1].isspace()
        done = list(self.tokens(runs))
        a, b = (np.fromiter(chain.from_iterable(row[side] for row in done), "i8") for side in (1, 2))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        link_a, link_b, close_a, close_b = link_tokens(ends_a, ends_b)
        text, group_ends = written(a, b, close_a, close_b)
        word_ends = np.cumsum([len(word.encode()) for run, _, _ in done for word in run])
        upto_a, upto_b = (np.searchsorted(ends, word_ends, "right") for ends in (ends_a, ends_b))
        groups, links = np.searchsorted(close_a, upto_a), np.searchsorted(link_a, upto_a)
        cuts = np.concatenate([[0], group_ends])[groups].tolist()
        self.shown += [text[x : y - 1] for x, y in zip([0, *cuts], cuts)]
        fresh = np.stack([np.diff(upto, prepend=0) for upto in (upto_a, upto_b, groups, links)])
        self.counts = np.concatenate([self.counts, fresh], axis=1)
        self.link_ends = np.concatenate([self.link_ends, links + len(self.links)])
        self.links = np.concatenate([self.links, a[link_a] << 32 | b[link_b]])


@lru_cache(maxsize=1)
def word_aligner(byte_level: str, pieces: str) -> WordAligner:
    """The aligner of a pair of tokenizer files, kept for all tasks of a Python worker."""
    return WordAligner(byte_level, pieces)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values that end before the given positions."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, hash_groups: bool = False) -> DataFrame:
    """Align the tokens of every text by a byte-level tokenizer file (A) and a SentencePiece model (B).

    Both encode a space and the text, special strings as plain text. Returns doc_id, n_a and n_b
    (tokens), n_groups, n_links, n_best (links of an A id to the B id's most frequent partner, ties
    included), count_sum (over the text's links, how often their two ids are linked in all texts) and
    groups, as ``a1,a2|b1;a3|b2``. Groups take several times the space of the text; with
    ``hash_groups`` their SHA-256 comes in their place.

    One row comes back per input row, also for null and repeated ids. Null and empty texts, and
    texts that the tokens of A or B do not spell byte by byte, have zeros and no groups. Columns
    other than doc_id and text are not looked at.
    """
    i8, u4 = pa.list_(pa.int64()), pa.binary()
    fields = {"batch": pa.int64(), "ids": i8, "pairs": i8, "times": i8, "groups": pa.list_(pa.string())}
    fields |= {"counts": u4, "links": u4, "link_ends": u4, "words": u4, "word_ends": u4}
    schema = pa.schema(fields.items())
    types = "batch long, ids array<long>, pairs array<long>, times array<long>, groups array<string>, "
    types += "counts binary, links binary, link_ends binary, words binary, word_ends binary"

    def batch_row(number: int, rows: list[tuple]) -> tuple:
        known = word_aligner(byte_level, pieces)
        if known.chars > known.max_chars:
            known.forget()
        texts = [known.words(text) for _, text in rows]
        known.learn()
        texts = [words if not known.broken or known.broken.isdisjoint(words) else [] for words in texts]
        words, word_ends = np.fromiter(chain.from_iterable(texts), "i8"), np.cumsum([len(t) for t in texts])
        counts = np.stack([sums(n[words], word_ends) for n in known.counts])
        uses = np.bincount(words, minlength=len(known.shown))
        used = np.flatnonzero(uses)
        n_links = known.counts[3][used]
        link_ends = np.cumsum(n_links)
        links = known.links[np.arange(n_links.sum()) + np.repeat(known.link_ends[used] - link_ends, n_links)]
        found, links = np.unique(links, return_inverse=True)
        times = np.bincount(links, np.repeat(uses[used], n_links), len(found)).astype("i8")
        place = np.cumsum(uses > 0) - 1
        joined = (b";".join(map(known.shown.__getitem__, t)) for t in texts)
        shown = [(sha256(g).hexdigest() if hash_groups else g.decode()) if g else "" for g in joined]
        blobs = (counts.astype("<i8"), links.astype("<u4"), link_ends.astype("<u4"), place[words].astype("<u4"), word_ends.astype("<i8"))
        return number, [r[0] for r in rows], found, times, shown, *(x.tobytes() for x in blobs)

    def encode(batches) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def flush() -> pa.RecordBatch:
            return pa.record_batch([pa.array([x], f.type) for x, f in zip(batch_row(number, held), schema)], schema=schema)

        for row in rows_of(batches):
            held.append(row)
            size += len(row[1] or "")
            if size >= BATCH_CHARS or len(held) >= 50_000:
                yield flush()
                number, held, size = number + 1, [], 0
        if held:
            yield flush()
        # The worker lives on and may next run tasks that need the memory and not the words.
        word_aligner(byte_level, pieces).forget()

    aligned = staged(docs.select("doc_id", "text").mapInArrow(encode, types), "aligned-batches")
    each = aligned.select("batch", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "of"))
    each = each.select("batch", "at", F.col("of.pairs").alias("pair"), F.col("of.times").alias("times"))
    totals = each.groupBy("pair").agg(F.sum("times").alias("total"))
    totals = staged(totals.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), "pair-totals")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    valued = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    values = each.select("batch", "at", "pair").join(valued, "pair").select(F.col("batch").alias("of"), "at", "total", "best")

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    result = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in names), ("groups", pa.string())])

    def finish(batch: pa.Table, values: pa.Table) -> pa.Table:
        # A batch is one large row. It is read in place: as Python lists its cells take several times the space.
        ids, groups, *blobs = (batch[name][0] for name in ("ids", "groups", "counts", "links", "link_ends", "words", "word_ends"))
        counts, links, link_ends, words, word_ends = (
            np.frombuffer(x.as_buffer(), kind) for x, kind in zip(blobs, ("<i8", "<u4", "<u4", "<u4", "<i8"))
        )
        columns, order = list(counts.reshape(4, -1)), np.argsort(values["at"].to_numpy())
        for name in ("best", "total"):
            of_word = sums(values[name].to_numpy()[order].astype("i8")[links], link_ends)
            columns.append(sums(of_word[words], word_ends))
        return pa.table([ids.values, *columns, groups.values], schema=result)

    # Groups reach Python one by one. Rows of a join would come in Arrow batches that hold all rows of a task.
    return aligned.drop("pairs", "times").groupBy("batch").cogroup(values.groupBy("of")).applyInArrow(
        finish, "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", groups string"
    )
