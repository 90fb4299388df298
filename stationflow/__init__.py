"""stationflow: station-feed analytics on Spark DataFrames.

A publisher sends station records as comma-separated text messages; a consumer
windows them by arrival time, computes elevation metrics, appends the metrics to
warehouse tables and archives the rows as Parquet.  This package rebuilds that
feed as lazy DataFrame transforms (batch and Structured Streaming) plus the
reports a data team runs around it.

Layout:

* ``functions`` - column expressions: payload decoding and splitting, number
  coercion, write stamps, payload encoding.
* ``sources``   - readers for the message log, seed CSV rows, archive, level
  tables and the events-derived stand-in station table.
* ``operators`` - DataFrame-to-DataFrame jobs: ingest, ranking, window metrics,
  approximations, reports, seed checks.
* ``sinks``     - retry-safe writers: archive, level tables, quarantine, upserts.
* ``streaming`` - the continuous versions of ingest, archive and window metrics.
* ``plans``     - ready-made jobs taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
