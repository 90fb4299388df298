"""Plan shape: JVM-only expressions, pruned scans, no single-task sort of raw rows."""

import pytest

from stationflow.plans import approx, events, ingest, metrics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        metrics.window_level_metrics,
        metrics.station_window_metrics,
        metrics.preview_window_rows,
        ingest.ingest_quality_report,
        ingest.dedupe_redeliveries,
        approx.approx_window_station_count,
        events.events_window_metrics,
    ],
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    extremes = _plan(metrics.min_max_elevation(spark, small_dir))
    assert "ReadSchema: struct<value:binary>" in extremes
    late = _plan(ingest.late_deliveries(spark, small_dir))
    assert "ReadSchema: struct<message_id:bigint,publish_ts:timestamp,arrival_ts:timestamp,delivery_attempt:int>" in late


def test_windowed_metrics_never_gather_rows_in_one_partition(spark, small_dir):
    for job in (metrics.window_level_metrics, metrics.station_window_metrics, metrics.window_station_counts):
        assert "SinglePartition" not in _plan(job(spark, small_dir))
