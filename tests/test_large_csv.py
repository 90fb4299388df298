"""One CSV file read in many splits equals Python's CSV reader, wherever it is cut."""

import csv
import io
import random

from stationflow.sources.large_csv import lines_with_quotes, read_large_csv


def test_any_cut_gives_the_same_records(spark, scratch):
    rng = random.Random(2)
    parts = ["a", ",", "\n", '"', " ", "é", "\r\n", "long text ", "﻿", ""]
    rows = [["id", "name", "note"]] + [["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(3)] for _ in range(300)]
    rows += [["", "", ""], ["1", "x\n" * 200, "end"], ["", "", ""]]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows(rows)
    path = scratch + "/one.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text.getvalue())
    for size in (64, 999, 1 << 20):
        found = read_large_csv(spark, path, ["a", "b", "c", "none"], split_bytes=size).orderBy("record_no").collect()
        assert [r.record_no for r in found] == list(range(1, len(rows)))
        assert [list(r)[1:4] for r in found] == rows[1:] and {r.none for r in found} == {""}


def test_many_tasks_read_one_file(spark, scratch):
    path = scratch + "/one.csv"
    with open(path, "w") as file:
        file.write('id,"na\nme"\n' * 20_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert lines_with_quotes(spark, path).rdd.getNumPartitions() >= 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert read_large_csv(spark, path, ["id", "name"], 20_000).where("id = 'id' and name = 'na\\nme'").count() == 19_999
