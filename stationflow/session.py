"""Session settings and scratch locations.

The library never assumes a particular cluster.  ``tune_session`` applies the
runtime SQL settings the jobs are designed for (UTC, adaptive execution, skew
handling).  ``scratch_root`` finds the shared folder the cluster names in its
checkpoint directory; outputs of ad-hoc runs go below it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Every stamp and truncation in the feed is defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones,
    # and switch to broadcast only when a side is measured small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on; returns the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


# Rows that one task groups or sorts at a time.
ROWS_PER_TASK = 1_000_000


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within it, jobs over ``rows`` narrow rows get as many tasks as these need, so a task's memory does not grow.

    Scans are cut finer as well: of wide files, few columns are read, so a usual share of bytes holds many rows.
    Adaptive execution joins shuffle partitions that turn out small.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    wanted = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.files.maxPartitionBytes": "32m"}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder configured on the session, or None."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    Uses the session's checkpoint folder.  Only a local-mode session without one
    gets a fresh temporary folder (and has it set as its checkpoint folder);
    a cluster session without one is an error, since a machine-local folder is
    not visible to executors.
    """
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    made = tempfile.mkdtemp(prefix="stationflow-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the scratch root for one run of a job."""
    return os.path.join(scratch_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def stage_table(df, label: str):
    """Write ``df`` as Parquet below the scratch root and read it back.

    Cuts the lineage so that several branches of one job read a small,
    already-computed intermediate instead of each recomputing it from the raw
    log; the written copy also survives the loss of executors.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    # The schema is known: reading it back needs no schema-discovery job.
    return spark.read.schema(df.schema).parquet(path)
