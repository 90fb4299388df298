"""Line removal against a plain statement, while documents come and go."""

from collections import defaultdict

import numpy as np

from stationflow.llm.line_dedup import CuckooFilter, add_documents, drop_repeated_lines, remove_documents

WHITE = " \t\n\x0b\x0c\r"
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
# Made-up documents: shared lines in other case and spacing, short lines, odd white space, copies.
ROWS = [
    (4, "A line that many share\nonly here, in the fourth\n\nshort"), (2, "  a LINE that many share\t\r\nshort\nshort"),
    (9, "a line that many share\na line that many share\n"), (1, None), (3, ""), (5, "ÀÉ line of its own\nàé line of its own"),
    (6, "ÀÉ line of its own"), (7, "éééééééééé"), (8, "éééééééééé\nééééééééé"), (10, "ééééééééé"), (11, "x" * 100_000 + "\nshort"),
    (12, "x" * 100_000), (13, "\xa0a line that many share"), (14, "only here, in the fourth"),
]


def expected(rows):
    def key(line):
        return line.strip(WHITE).translate(LOWER)

    having = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            having[key(line)].add(doc_id)
    result = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(having[key(x)]) == doc_id]
        result[doc_id] = text and "\n".join(kept), len(lines), len(lines) - len(kept)
    return result


def test_lines_go_and_come_back(spark, scratch):
    index = scratch + "/index"
    table = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, n_lines string")

    def found(docs):
        return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, index).collect()}

    early = table.where("doc_id % 3 = 0")
    add_documents(early, index, shard_lines=20)
    assert found(early) == expected([r for r in ROWS if r[0] % 3 == 0])
    add_documents(table.where("doc_id % 3 = 1"), index, shard_lines=20)
    add_documents(table.where("doc_id % 3 = 2"), index, shard_lines=3)
    assert found(table) == expected(ROWS)
    remove_documents(table.where("doc_id in (2, 4)"), index)
    assert found(table.where("doc_id not in (2, 4)")) == expected([r for r in ROWS if r[0] not in (2, 4)])
    add_documents(table.where("doc_id in (2, 4)"), index, shard_lines=20)
    assert found(table) == expected(ROWS)


def test_rows_without_id_and_empty_tables(spark, scratch):
    rows = [(None, "a line that many share"), (1, "a line that many share"), (None, "a line that many share"), (1, "a line that many share")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    add_documents(table, scratch + "/a")
    assert sorted(tuple(r)[1:] for r in drop_repeated_lines(table, scratch + "/a").collect()) == [(rows[0][1], 1, 0)] * 4
    add_documents(table.limit(0), scratch + "/b")
    assert drop_repeated_lines(table, scratch + "/b").where("n_dropped = 0").count() == 4


def test_filter_holds_what_it_was_given():
    values = np.random.default_rng(1).integers(0, 2**63, 20_000)
    for size in (20_000, 100):
        held = CuckooFilter(size)
        held.insert(values)
        assert held.contains(values).all()
        held.remove(values[:15_000])
        assert held.contains(values[15_000:]).all()
        assert held.contains(values[:15_000]).mean() < 0.01
        held.remove(values[15_000:])
        assert not held.table.any() and not len(held.apart)
