"""Quality rules as a short-circuit cascade, in Spark SQL functions only.

A sample tells what each rule costs and how much it rejects. The rules then run in the order of
rejection per cost, and a document that one rule rejects is not looked at by the next.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import SPACE_CHARS, let, staged

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜ"
SAMPLE_DOCS = 2000

Rule = Callable[[Column, Column], Column]


def count_of(characters: str, text: Column) -> Column:
    """How many of a text's characters are among these."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


#: What rejects a document, by name: each rule gets the text and its number of words.
RULES: dict[str, Rule] = {
    "symbols": lambda text, n_words: count_of(SYMBOLS, text) > 0.2 * n_words,
    "shouting": lambda text, n_words: count_of(CAPITALS, text) > 0.5 * F.length(text),
    "exclamations": lambda text, n_words: count_of("!?", text) > 0.5 * n_words,
    "long_words": lambda text, n_words: F.length(F.translate(text, SPACE_CHARS, "")) > 30 * n_words,
    "digits": lambda text, n_words: count_of("0123456789", text) > 0.5 * F.length(text),
}


def words_of(text: Column) -> Column:
    """The words of a text, which end at ASCII white space."""
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")


def repeat_words(hashes: Column) -> Column:
    """Words in runs of 8 that occur more than once, from the hashes of a text's words."""

    def joined(h: Column, step: int) -> Column:
        """Hashes of runs twice as long, each from the run at a place and the one ``step`` later."""
        return F.zip_with(h, F.slice(h, step + 1, F.greatest(F.size(h), F.lit(1))), lambda a, b: F.xxhash64(a, b))

    def covered(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(pairs, lambda p: let(F.sort_array(F.transform(F.filter(p, twice(p)), lambda x: x["i"])), spread))

    def twice(pairs: Column) -> Callable[[Column, Column], Column]:
        return lambda x, at: (x["h"].eqNullSafe(F.get(pairs, at - 1)["h"])) | (x["h"].eqNullSafe(F.get(pairs, at + 1)["h"]))

    def spread(starts: Column) -> Column:
        """A run adds 8 words, or as many as lie before the next one."""
        later = F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1)))
        adds = F.zip_with(starts, later, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(adds, F.lit(0), lambda a, x: a + x)

    def count(h: Column) -> Column:
        runs = F.slice(h, 1, F.greatest(F.size(h) - (WINDOW_WORDS - 1), F.lit(0)))
        return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))

    return let(joined(hashes, 1), lambda two: let(joined(two, 2), lambda four: let(joined(four, 4), count)))


def verdict(text: Column, rules: dict[str, Rule], order: list[str]) -> Column:
    """Counts of a text, whether it fails the base rule, and the first rule in order that rejects it."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACE_CHARS, "") != "")

    def judge(c: Column) -> Column:
        base = (c["n_words"] < 20) | (100 * c["n_repeat_words"] > 30 * c["n_words"])
        cascade = F.when(base, F.lit("base"))
        for name in order:
            cascade = cascade.when(rules[name](text, c["n_words"]), F.lit(name))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*(c[n].alias(n) for n in names), base.alias("base_failed"), cascade.alias("rejected_by"))

    def counts(hashes: Column) -> Column:
        return F.struct(
            F.size(hashes).cast("long").alias("n_words"),
            F.length(F.translate(text, SPACE_CHARS, "")).cast("long").alias("word_chars"),
            count_of(SYMBOLS, text).alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeat_words(hashes).cast("long").alias("n_repeat_words"),
        )

    return let(F.transform(words_of(text), lambda w: F.xxhash64(w)), lambda hashes: let(counts(hashes), judge))


def cascade_order(docs: DataFrame, rules: dict[str, Rule]) -> list[str]:
    """Names of the rules, by documents rejected per second on a sample of about 2000 documents.

    Only the order depends on the sample and the clock, never which documents pass.
    """
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    texts = docs.select("text").where("text is not null").sample(share, seed=7)
    sample = staged(texts.select("text", F.size(words_of(F.col("text"))).alias("n_words")), "rule-sample")

    def timed(rule: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return rejected, time.perf_counter() - began

    timed(F.length("text") < 0)  # compiles and reads once
    _, idle = timed(F.length("text") < 0)
    found = {name: timed(rule(F.col("text"), F.col("n_words"))) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -found[name][0] / max(found[name][1] - idle, 1e-3))


def judge_quality(docs: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """Each row as a struct ``doc``, with its counts and verdict.

    The counts: n_words; word_chars, the characters in words; n_symbols; n_dup_lines, lines with a
    word that equal an earlier line; n_repeat_words, words in runs of 8 that the text has more than
    once. base_failed is true for fewer than 20 words or over 30 % of repeat words; only what this
    lets pass enters the cascade. rejected_by names the rule that rejects a document, and kept is true
    if none does. Null and empty texts fail the base rule. One row comes back per input row.
    """
    rules = RULES if rules is None else rules
    judged = verdict(F.coalesce("text", F.lit("")), rules, cascade_order(docs, rules))
    rows = docs.select(F.struct("*").alias("doc"), judged.alias("verdict"))
    return rows.select("doc", "verdict.*", F.col("verdict.rejected_by").isNull().alias("kept"))
