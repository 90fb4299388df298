"""DuckDB SQL stating what some jobs return, over the same tables registered as views.

Each statement sits beside its job; this module only collects them by job name.
Jobs that parse payloads have no entry: DuckDB cannot repair invalid UTF-8 the
way the feed does, so those are checked against plain-Python rules instead.
"""

from stationflow.plans import events, ingest, levels, metrics, seed

ORACLE_SQL: dict[str, str] = {
    "events_station_view": events.EVENTS_STATION_VIEW_SQL,
    "events_window_metrics": events.EVENTS_WINDOW_METRICS_SQL,
    "events_tumbling_metrics": events.EVENTS_TUMBLING_METRICS_SQL,
    "events_positional_median": events.EVENTS_POSITIONAL_MEDIAN_SQL,
    "reconcile_level_tables": levels.RECONCILE_LEVEL_TABLES_SQL,
    "combined_level_view": levels.COMBINED_LEVEL_VIEW_SQL,
    "level_daily_summary": levels.LEVEL_DAILY_SUMMARY_SQL,
    "dedupe_redeliveries": ingest.DEDUPE_REDELIVERIES_SQL,
    "late_deliveries": ingest.LATE_DELIVERIES_SQL,
    "redelivery_report": ingest.REDELIVERY_REPORT_SQL,
    "message_rate_per_minute": ingest.MESSAGE_RATE_PER_MINUTE_SQL,
    "stamp_rows": ingest.STAMP_ROWS_SQL,
    "coerce_int_fields": seed.COERCE_INT_FIELDS_SQL,
    "seed_duplicate_records": seed.SEED_DUPLICATE_RECORDS_SQL,
    "replay_table_passes": seed.REPLAY_TABLE_PASSES_SQL,
    "encode_station_payloads": seed.ENCODE_STATION_PAYLOADS_SQL,
    "escape_quote_payloads": seed.ESCAPE_QUOTE_PAYLOADS_SQL,
    "archive_stamp_metrics": metrics.ARCHIVE_STAMP_METRICS_SQL,
}
