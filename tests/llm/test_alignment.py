"""Token alignment against a statement over all pairs of tokens."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stationflow.llm.alignment import WordAligner, align_tokens, ends_below

# Made-up texts: white space of all kinds, marks that tokenizers treat as their own, long words.
TEXTS = [
    "", None, " ", "a\n  b", "a  b \n c", "x▁y z", "<|endoftext|> <s> x</s>", "don't e.g.,no", "\x1c a\x1f b", "a　 b\xa0 c",
    "\U0001f600\U0001f600 é́", "x" * 300, "\r\n\r\n y", "  lead  trail  ", "\t", "the cat and the cat", "the cat",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, spelt):
    ends = np.cumsum([len(spelt[k]) for k in ids]).tolist()
    return list(zip(ids, [0, *ends], ends))


def all_pairs(texts, files):
    """What ``align_tokens`` returns, from whole encodings and every pair of tokens."""
    first, second, known = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), WordAligner(*files)
    first.encode_special_tokens = True
    times, found = Counter(), []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if b"".join(known.bytes_b[k] for k in b) != (" " + (text or "")).encode():
            found.append(None)
            continue
        a, b = spans(a, known.bytes_a), spans(b, known.bytes_b)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {f for *_, f in b}):
            groups.append("|".join(",".join(str(k) for k, _, e in side if start < e <= end) for side in (a, b)))
            start = end
        times.update(links)
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    for k, row in enumerate(found):
        if row:
            links = row[3]
            found[k] = (*row[:3], len(links), sum(times[x] == most[x[1]] for x in links), sum(times[x] for x in links), row[4])
    return [row or (0, 0, 0, 0, 0, 0, "") for row in found]


def test_equals_all_pairs_of_tokens(spark, files):
    rows = [(k, text, 1.5) for k, text in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_links double").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *files).collect()}
    assert [got[k] for k in range(len(rows))] == all_pairs(TEXTS * 2, files)


def test_empty_table(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_aligned_batches_reach_python_one_by_one(spark, files):
    """Aligned batches are large: an Arrow batch with all those of a task would take the memory of the sum."""
    aligned = align_tokens(spark.createDataFrame([(1, "the cat")], "doc_id long, text string"), *files)
    plan = aligned._jdf.queryExecution().sparkPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan.replace("FlatMapCoGroupsInArrow", "")


def test_memory_for_new_words_is_bounded(files):
    """Words are learnt in shares, whose intermediate arrays are what takes the memory."""
    known = WordAligner(*files)
    made_up = " ".join(np.char.add("word", np.arange(150_000).astype(str)))
    numbers = known.words(made_up)
    tracemalloc.start()
    known.learn()
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(known.shown) == len(set(numbers)) == 150_000
    assert peak < 4 * kept


def test_galloping_equals_counting():
    random = np.random.default_rng(3)
    for size in (1, 5, 16, 17, 400):
        other = np.unique(random.integers(1, 3000, 500))
        driver = np.unique(np.append(random.integers(1, other[-1] + 1, size), other[-1]))
        assert ends_below(driver, other).tolist() == [(other < end).sum() for end in driver]
