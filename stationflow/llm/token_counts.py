"""Token counts through a digest cache: every distinct text is encoded once per tokenizer version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import batched, rows_of, staged
from stationflow.llm.tokens import encoder, file_digest

CACHE_SCHEMA = "version string, digest binary, n_tokens long"
# Copies of one text are dealt into so many shares.
SHARES = 64


def count_tokens(docs: DataFrame, tokenizer: str, cache_dir: str) -> DataFrame:
    """Tokens of every whole text, as (doc_id, n_bytes, n_tokens).

    Texts are normalised by taking null as empty, nothing else, so that a stored count is
    the count. Their SHA-256 is joined to the counts stored in ``cache_dir`` under the
    SHA-256 of the tokenizer file; of the digests not found, one row each is encoded and its
    count appended. Appending a count twice, as a repeated run may, changes nothing.

    One row comes back per input row, also for repeated ids and null ids. An empty text has
    no tokens. An empty table gives an empty result. Columns other than doc_id and text are
    not looked at.
    """
    spark = docs.sparkSession
    version = file_digest(tokenizer)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    n_bytes, share = F.octet_length("text").cast("long"), F.monotonically_increasing_id() % SHARES
    digests = staged(keyed.select("doc_id", "digest", n_bytes.alias("n_bytes"), share.alias("share")), "digests")
    # Creates the folder of a new cache; adds no row to an old one.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("version") == version)
    # Copies are merged before the look-up, so that those of one text do not meet in one task.
    misses = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id")).join(known, "digest", "left_anti")
    # Joined by id as well, so that copies of one text do not meet in one task.
    texts = keyed.join(
        misses.withColumnRenamed("digest", "missed"),
        F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("missed")),
        "left_semi",
    )

    def encode(batches):
        import pyarrow as pa

        schema = pa.schema([("version", pa.string()), ("digest", pa.binary()), ("n_tokens", pa.int64())])
        ids = encoder(tokenizer)
        yield from batched(((version, d, len(ids.encode(t)) // 4) for t, d in rows_of(batches)), schema)

    texts.select("text", "digest").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("version") == version)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    # Each share of copies looks its count up once, then its documents meet the count share by share.
    counts = digests.select("digest", "share").distinct().join(counts, "digest")
    return digests.join(counts, ["digest", "share"]).select("doc_id", "n_bytes", "n_tokens")
