"""Parquet outputs with idempotent partition overwrite, plus filesystem helpers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
# Partitions that a task writes side by side. Only the rows of further ones are sorted first.
OPEN_FILES = 32


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Writing the same input again leaves the same rows: the retry-safe append. Rows are written as
    they come, so a task need not hold its share of the input to sort it by partition.
    """
    conf = df.sparkSession.conf
    before = conf.get(_WRITERS, "0")
    conf.set(_WRITERS, str(OPEN_FILES))
    try:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )
    finally:
        conf.set(_WRITERS, before)


def replace_partitions(df: DataFrame, path: str, column: str, values: Sequence | None) -> None:
    """Write ``df`` partitioned by ``column``, in one pass, in place of its partitions ``values``.

    One of these that gets no rows any more is left empty. Without ``values`` only partitions that
    get rows are replaced. All others stay as they are.
    """
    if values is None:
        overwrite_partitions(df, path, [column])
        return
    if not values:
        return
    filled = Observation()
    has = (F.coalesce(F.max(F.col(column) == F.lit(v)), F.lit(False)).alias(f"v{k}") for k, v in enumerate(values))
    overwrite_partitions(df.where(F.col(column).isin(list(values))).observe(filled, *has), path, [column])
    nothing = df.sparkSession.createDataFrame([], T.StructType([f for f in df.schema if f.name != column]))
    for k, value in enumerate(values):
        if not filled.get[f"v{k}"] and exists(df.sparkSession, f"{path}/{column}={value}"):
            nothing.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def append_parquet(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Plain append (for outputs whose rows carry a unique id)."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing file (not a folder)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an output written by these jobs with its known schema.

    An output written from no rows holds no data files, and a stream that
    received nothing has not created its folder; both read as an empty table
    with ``schema`` instead of failing on schema discovery.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_matching(spark: SparkSession, pattern: str, schema) -> DataFrame:
    """Read the folders of an output that match ``pattern``, without listing its others; empty if none does."""
    fs, jpattern = _fs(spark, pattern)
    if not fs.globStatus(jpattern):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(pattern)


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, whole."""
    return spark.read.text(path, wholetext=True).first()[0]


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file that appears whole, or return False if ``path`` exists.

    It is written under another name and then renamed, which never replaces a file: of several
    writers, one succeeds.
    """
    fs, target = _fs(spark, path)
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    draft = hadoop.Path(f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    plain_rename = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, plain_rename)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise error
    return True


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run.

    Only for folders made by ``session.new_run_dir`` inside the same call, once
    nothing reads them any more; never for a path that came from an argument,
    a setting or the data.
    """
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
