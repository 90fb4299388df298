"""Running a set of streaming queries for a bounded time."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery


def run_for(queries: Sequence[StreamingQuery], minutes: float) -> None:
    """Wait until every query ends, one fails, or ``minutes`` have passed (0: no limit); then stop all.

    The error of a failed query is raised once the others are stopped.
    """
    deadline = time.monotonic() + minutes * 60 if minutes > 0 else float("inf")
    try:
        while any(q.isActive for q in queries) and time.monotonic() < deadline:
            if any(not q.isActive and q.exception() for q in queries):
                break
            time.sleep(min(0.2, max(0.0, deadline - time.monotonic())))
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        error = q.exception()
        if error is not None:
            raise error
