"""Logged conversations as training text, each once and at its full length.

Chat services log a conversation anew after every turn. Rolling hashes of the turns up to each
turn tell which conversations are the beginning of a longer one; these are dropped before the rest
are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.common import staged

CHUNK_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """128-bit hash of each conversation up to each turn, as (conv_id, turn, low, high).

    The hash of a prefix combines those of its turns, each hashed with its number. It rolls within
    chunks of 256 turns and over the chunks' totals, so no task sorts a long conversation whole.
    """
    hashes = (F.xxhash64("turn", "role", "text"), F.xxhash64(F.lit(1), "text", "role", "turn"))
    rows = turns.groupBy("conv_id", "chunk", "turn").agg(*(F.bit_xor(h).alias(n) for h, n in zip(hashes, ("low", "high"))))
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("conv_id", "chunk").agg(F.bit_xor("low").alias("l"), F.bit_xor("high").alias("h"))
    chunks = chunks.select("conv_id", "chunk", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in "lh"))
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("turn")
    rolled = rows.select("conv_id", "chunk", "turn", *(F.bit_xor(c).over(so_far).alias(c) for c in ("low", "high")))
    return rolled.join(chunks, ["conv_id", "chunk"]).select(
        "conv_id", "turn", F.col("low").bitwiseXOR(F.col("l")).alias("low"), F.col("high").bitwiseXOR(F.col("h")).alias("high")
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render the conversations that are not the beginning of another, as (conv_id, n_turns, text).

    Of equal conversations the smallest conv_id stays. Turns come in order of their number, each
    between start and end marks after its role; marks inside a text are broken up. Rows repeated exactly count once;
    different rows with one turn number are ordered by role and text. A null turn stands before turn 0,
    null roles and texts are empty, and rows without conv_id belong to no conversation.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.distinct().withColumn("chunk", F.floor(F.col("turn") / CHUNK_TURNS))
    prefixes = staged(prefix_hashes(turns), "prefix-hashes")
    last = prefixes.groupBy("conv_id").agg(F.max("turn").alias("turn"))
    whole = prefixes.join(last, ["conv_id", "turn"]).groupBy("low", "high").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.join(last, ["conv_id", "turn"], "left_anti").select("low", "high").distinct()
    longest = staged(whole.join(begun, ["low", "high"], "left_anti").select("conv_id"), "longest-conversations")

    safe = F.replace(F.replace("text", F.lit(START), F.lit("<| im_start |>")), F.lit(END), F.lit("<| im_end |>"))
    line = F.concat(F.lit(START), "role", F.lit("\n"), safe, F.lit(END + "\n"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", line.alias("line"))))
    segments = turns.join(longest, "conv_id").groupBy("conv_id", "chunk")
    segments = segments.agg(F.count("*").alias("n"), F.array_join(F.transform(ordered, lambda t: t["line"]), "").alias("lines"))
    # Long conversations are rendered in chunks by several tasks; only finished chunks are put together.
    chunks = F.sort_array(F.collect_list(F.struct("chunk", "lines")))
    whole = F.array_join(F.transform(chunks, lambda c: c["lines"]), "")
    return segments.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), whole.alias("text"))
