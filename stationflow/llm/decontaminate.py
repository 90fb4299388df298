"""Documents that hold benchmark items, in Spark SQL functions only.

Windows as long as an item get a SimHash of their words. Fingerprints are cut into 8 blocks of
8 bits. Of two fingerprints within 39 bits of each other, one block at least differs in four bits
at most, so looking up every item's blocks with up to four bits flipped finds all pairs within that
radius. What is found is verified on the words themselves.

The radius is this wide because a copy cut at one end, with other text around it, can be far from
its item. A copy beyond the radius is missed, which is possible but rare.

Only windows that can pass the verification are fingerprinted: those with enough five-word
shingles of an item of their length. This leaves out no match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import let, staged

SHINGLE = 5
RADIUS = 39
BLOCKS, BLOCK_BITS = 8, 8
FLIPS = [bits for bits in range(1 << BLOCK_BITS) if bits.bit_count() <= RADIUS // BLOCKS]


def with_shingles(rows: DataFrame) -> DataFrame:
    """Adds ``words`` (a hash per lower-cased word of letters and digits) and ``shingles`` to rows with a text.

    A text of one to four words has one shingle, all of it.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def joined(left: Column, right: Column, by: int) -> Column:
        later = F.slice(right, by + 1, F.greatest(F.size(right), F.lit(1)))
        return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))

    def hashed(own: Column) -> Column:
        five = let(joined(own, own, 1), lambda two: joined(joined(two, two, 2), own, 4))
        # The last four of these reach beyond the text.
        count = F.greatest(F.size(own) - (SHINGLE - 1), F.least(F.size(own), F.lit(1)))
        return F.struct(own.alias("words"), F.slice(five, 1, count).alias("shingles"))

    return rows.withColumn("__hashed", let(F.transform(words, lambda w: F.xxhash64(w)), hashed)).select(
        *rows.columns, "__hashed.words", "__hashed.shingles"
    )


def simhash_of(word: Column) -> Column:
    """Aggregate: the 64-bit SimHash of a group's word hashes."""
    bits = (
        F.when(2 * F.sum(F.shiftrightunsigned(word, k).bitwiseAND(F.lit(1))) > F.count(word), F.shiftleft(F.lit(1).cast("long"), k))
        .otherwise(F.lit(0).cast("long"))
        for k in range(64)
    )
    fingerprint = next(bits)
    for bit in bits:
        fingerprint = fingerprint.bitwiseOR(bit)
    return fingerprint


def block(fingerprint: str, k: int) -> Column:
    """The k-th 8-bit block of a fingerprint."""
    return F.shiftrightunsigned(fingerprint, k * BLOCK_BITS).bitwiseAND(F.lit(255)).cast("int")


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item or a near copy, as (doc_id, item_id, similarity).

    The similarity is the share of the item's five-word shingles, weighted by how often it has
    each, that a window of the item's length holds; the best window counts. Case, punctuation and
    white space do not matter. Rows without an id or words match nothing; an item of fewer than five words
    matches only a text of just these words. Equal items are each reported; repeated rows are
    reported once. A copy whose fingerprint is more than ``RADIUS`` bits from the item's would be
    missed, which is rare.
    """
    items = with_shingles(benchmark.select("item_id", "text")).where(F.size("words") > 0)
    items = items.groupBy("item_id").agg(F.first("words").alias("words"), F.first("shingles").alias("shingles"))
    items = staged(items.select("*", F.size("shingles").alias("length")), "benchmark-shingles")
    weights = items.select("item_id", "length", F.explode("shingles").alias("shingle"))
    weights = staged(weights.groupBy("item_id", "length", "shingle").agg(F.count("*").alias("weight")), "benchmark-weights")

    texts = docs.select("doc_id", "text").where("doc_id is not null")
    places = with_shingles(texts).select("doc_id", F.posexplode_outer("shingles").alias("at", "shingle"))
    hits = places.join(weights.select("item_id", "length", "shingle"), "shingle")
    needed = F.ceil(F.lit(similarity) * F.col("length")).cast("int")
    # A window starts at a hit and holds as many as the similarity needs.
    starts = hits.groupBy("doc_id", "item_id", "length").agg(F.sort_array(F.collect_set("at")).alias("hits"))
    starts = starts.withColumn("needed", needed).withColumn(
        "starts", F.filter("hits", lambda p, i: F.get("hits", i + F.col("needed") - 1) < p + F.col("length"))
    )
    windows = starts.select("doc_id", "length", F.explode("starts").alias("start")).distinct()
    windows = staged(windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("windows")), "windows")

    found = with_shingles(texts.join(windows, "doc_id")).select("doc_id", "words", "shingles", F.explode("windows").alias("w"))
    size = F.col("w.length") + F.when(F.size("words") < SHINGLE, F.size("words") - 1).otherwise(SHINGLE - 1)
    found = found.select(
        "doc_id",
        "w.*",
        F.slice("words", F.col("w.start") + 1, size).alias("words"),
        F.slice("shingles", F.col("w.start") + 1, F.col("w.length")).alias("shingles"),
    )
    # Equal windows of different documents are looked up once.
    found = staged(found.withColumn("window", F.xxhash64("length", "words", "shingles")), "window-words")
    distinct = found.groupBy("window", "length").agg(F.first("words").alias("words"), F.first("shingles").alias("shingles"))
    distinct = staged(distinct, "distinct-windows")

    def prints(rows: DataFrame, key: str) -> DataFrame:
        words = rows.select(key, "length", F.explode("words").alias("word"))
        return staged(words.groupBy(key, "length").agg(simhash_of(F.col("word")).alias("fp")), "window-prints")

    flips = F.array(*map(F.lit, FLIPS))
    index = prints(items, "item_id").select(
        "item_id",
        "length",
        F.col("fp").alias("item_fp"),
        F.posexplode(F.array(*(block("fp", k) for k in range(BLOCKS)))).alias("block", "bits"),
    )
    flipped = F.transform(flips, lambda f: f.bitwiseXOR(F.col("bits")))
    index = index.select("item_id", "length", "item_fp", "block", F.explode(flipped).alias("bits"))
    index = staged(index, "benchmark-index")
    blocks = prints(distinct, "window").select(
        "window", "length", "fp", F.posexplode(F.array(*(block("fp", k) for k in range(BLOCKS)))).alias("block", "bits")
    )
    near = blocks.join(index, ["length", "block", "bits"]).where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
    near = near.select("window", "item_id").distinct()

    counts = distinct.select("window", F.explode("shingles").alias("shingle")).groupBy("window", "shingle").agg(F.count("*").alias("n"))
    shared = near.join(counts, "window").join(weights, ["item_id", "shingle"])
    alike = shared.groupBy("window", "item_id").agg((F.sum(F.least("n", "weight")) / F.first("length")).alias("similarity"))
    alike = alike.where(F.col("similarity") >= similarity)
    return found.select("doc_id", "window").join(alike, "window").groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
