"""Structured Streaming versions of the feed.

* ``window_metrics``: closed-window metrics.  Spark's stateful aggregate
  keeps ``(window, id, elevation) -> count`` under a watermark on arrival time
  and emits each closed window once; ``foreachBatch`` turns those counts into
  the metric rows with the batch code and writes them idempotently.
* ``ingest``: the stateless parse of every delivery into the station table or
  archive, with rejects in a quarantine.
* ``previews``: the first rows of each window, shown as it closes.
* ``runner``: run a set of queries for a given time (or until they finish)
  and always stop them.
"""
