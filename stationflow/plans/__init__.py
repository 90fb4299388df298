"""Ready-made jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the feed's tables as ``<name>.parquet``
(``station_messages``, ``station_csv_rows``, ``station_archive``, the three
level tables and ``events``).  Jobs that write take their output location from
the session's checkpoint folder (see ``stationflow.session``).
"""
