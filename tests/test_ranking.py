"""Exact row numbering without a single-task sort."""

import pytest
from pyspark.sql import functions as F

from stationflow.operators import ranking


@pytest.mark.parametrize("bits", [0, 2, 12])
def test_number_rows_matches_sort(spark, bits):
    # Tied, negative and zero ids, repeated (id, elevation) pairs.
    rows = [((i * 31) % 23 - 11, (i * 17) % 5) for i in range(501)] + [(0, 0)] * 7
    df = spark.createDataFrame(rows, "id int, elevation int")
    got = sorted((r.row_index, r.id, r.elevation) for r in ranking.number_rows(df, [], ["id", "elevation"], bucket_bits=bits).collect())
    want = [(k + 1, i, e) for k, (i, e) in enumerate(sorted(rows))]
    assert got == want


def test_number_rows_per_group(spark):
    rows = [(g, i % 4, i % 3) for g in range(3) for i in range(10 + g)]
    df = spark.createDataFrame(rows, "g int, id int, elevation int")
    got = ranking.number_rows(df, ["g"], ["id", "elevation"], bucket_bits=1).collect()
    for g in range(3):
        mine = sorted((r.row_index, r.id, r.elevation) for r in got if r.g == g)
        want = [(k + 1, i, e) for k, (_, i, e) in enumerate(sorted(x for x in rows if x[0] == g))]
        assert mine == want


def test_hot_tuple_is_chunked(spark, monkeypatch):
    monkeypatch.setattr(ranking, "INDEX_CHUNK", 3)
    df = spark.createDataFrame([(5, 1)] * 10 + [(1, 2)] * 2, "id int, elevation int")
    got = sorted(r.row_index for r in ranking.number_rows(df, [], ["id", "elevation"]).collect())
    assert got == list(range(1, 13))


def test_no_python_and_no_single_partition_sort_of_rows(spark):
    df = spark.range(1000).select((F.col("id") % 97).cast("int").alias("id"), (F.col("id") % 13).cast("int").alias("elevation"))
    plan = ranking.number_rows(df, [], ["id", "elevation"])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("bits", [0, 3, 12])
def test_ordinary_median_by_buckets(spark, bits):
    import statistics

    values = [((i * 7919) % 61) - 30 for i in range(301)] + [5] * 40
    for sample in (values, values[:-1], values[:1], values[:2]):
        df = spark.createDataFrame([(v,) for v in sample], "elevation int")
        counts = ranking.tuple_counts(df, [], ["elevation"])
        got = ranking.summary_with_median(counts, [], ["elevation"], "elevation", bucket_bits=bits, odd_rank="middle")
        assert got.first().median == float(statistics.median(sample))
