"""Outputs published through a manifest appear together, survive failures and are never lost."""

import pytest
from pyspark.sql import functions as F

from stationflow.plans.common import parsed
from stationflow.plans.metrics import window_level_metrics
from stationflow.plans.outputs import publish_outputs_together
from stationflow.sinks.files import publish_text, read_text
from stationflow.sinks.manifest import folders, publish, publish_run, published, read_published


def test_tables_appear_together_or_not_at_all(spark, scratch):
    numbers = spark.range(3).toDF("n")
    assert publish_run({"a": numbers, "b": numbers}, scratch) == 1
    # The second table cannot be written: division by zero in its rows.
    broken = numbers.select((F.lit(1) / F.col("n")).cast("long").alias("n"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_run({"a": numbers, "b": broken}, scratch)
    assert published(spark, scratch) == [1]
    assert [read_published(spark, scratch, t, "n long").count() for t in "abc"] == [3, 3, 0]
    publish_run({"a": numbers, "b": numbers}, scratch)
    assert [read_published(spark, scratch, "a", "n long", k).count() for k in (1, 2)] == [3, 6]


def test_a_run_published_meanwhile_is_kept(spark, scratch):
    """Another run publishes while this one works out its manifest."""
    def change(now):
        if not now:
            publish(spark, scratch, lambda _: {"a": ["theirs"]})
        return {"a": [*now.get("a", []), "ours"]}

    assert publish(spark, scratch, change) == 2
    assert folders(spark, scratch) == {"a": ["theirs", "ours"]}
    assert folders(spark, scratch, 1) == {"a": ["theirs"]}
    assert publish_text(spark, scratch + "/x.json", "one") and not publish_text(spark, scratch + "/x.json", "two")
    assert read_text(spark, scratch + "/x.json") == "one"


def test_attempts_show_whole_runs(spark, small_dir):
    found = publish_outputs_together(spark, small_dir).cache()
    values = ["window_start", "window_end", "min_elevation", "max_elevation", "avg_elevation", "median", "timestamp"]
    whole = window_level_metrics(spark, small_dir).select(*values, F.col("row_count").alias("archived_rows"))
    early = whole.where("window_end <= '2026-03-05 00:00:00'")
    for attempt, want in ((1, early), (2, early), (3, whole)):
        got = found.where(F.col("attempt") == attempt).select(*want.columns)
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    assert found.where("attempt = 3").agg(F.sum("archived_rows")).first()[0] == 2 * parsed(spark, small_dir).count()
