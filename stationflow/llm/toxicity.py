"""Toxicity of whole texts, by a weighted finite-state grammar of clauses.

Words fall into classes: insults, verbs of violence, words for the person addressed, negations and
verbs of reported speech. One small transducer per class reads a clause. Two of them find what is
hostile: an insult, which is one by itself, and a threat, which takes a verb of violence and the person
it is aimed at. The others multiply its weight: up when someone is addressed, down after a negation or
within reported speech. Their composition is one table that scores a clause in a single pass. The
insults and their weights are learned from labelled texts, as words and as stems with any ending.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import batched, rows_of

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
CLAUSE_ENDS = ".!?;:\n"
STEM_LENGTHS = (4, 5, 6)

TARGETS = "you u du dich dir ihr euch tu te toi vous tú ti usted ustedes vosotros"
# They address someone, but what follows is the thing aimed at ("kill your process").
OWNERS = "your yours dein deine deinen ton votre"
# Of these, what stands before the verb as its object: anywhere before it, or right before it.
OBJECTS = "dich dir euch te"
NEAR_OBJECTS = "vous"
NEGATIONS = "not no never isn aren don didn won nicht kein keine nie niemals ne pas jamais aucun nunca jamás ni"
REPORTS = (
    "said says say wrote writes called quoted claimed reported told sagte sagt schrieb nannte zitierte dit disait "
    "écrit appelé dijo dice escribió llamó"
)
# Verbs of violence by language, as stems with the endings they take.
THREATS = re.compile(
    "(?:kill|hurt|stab|stabb|strangl|shoot|murder)(?:s|e|es|ed|ing)?"
    "|(?:töt|erschieß|erwürg|umbring)(?:e|en|est|et|t|ete)"
    "|(?:tu|frapp|égorg)(?:er|e|es|ez|é|ée|erai|erais|era|erons|eront)"
    "|(?:mat|golpe|apuñal)(?:ar|o|as|a|é|aré|aría|ará|aremos|arán)"
)
THREAT_WEIGHT = 4.0
# Chance puts hostile-looking words into long texts: a weight of 1 is expected in this many words.
CHANCE_WORDS = 100
# The worst passage that chance gives a text grows with the logarithm of its length.
CHANCE_GROWTH = 3.0

# Each transducer starts a clause in state 0. The first two rewrite classes: {(state, class): (next
# state, class written)}. A pair that is missing moves one state towards 0 and writes what it read.
INSULT = {(0, "insult"): (0, "hostile")}
# States above 0: a verb came, and so many words on may be its target. Below 0: an object came, and so
# many words on may be its verb.
THREAT = {(s, "violence"): (0, "hostile") if s < 0 else (4, "word") for s in range(-6, 5)}
THREAT |= {(s, kind): (0, "hostile") for s in range(1, 5) for kind in ("target", "object", "near object")}
THREAT |= {(s, "object"): (-6, "target") for s in range(-6, 1)}
THREAT |= {(s, "near object"): (min(s + 1, -1), "target") for s in range(-6, 1)}
# The others weigh: {(state, class): (next state, factor on the weight of what is hostile)}. A pair that
# is missing keeps the state and the weight.
ADDRESSED = {(0, "target"): (1, 1.0), (0, "owner"): (1, 1.0), (1, "hostile"): (1, 1.5)}
NEGATED = {(s, "not"): (3, 1.0) for s in range(4)} | {(s, "hostile"): (0, 0.3) for s in (1, 2, 3)}
NEGATED |= {(s, kind): (s - 1, 1.0) for s in (1, 2, 3) for kind in ("word", "target", "owner")}
REPORTED = {(0, "report"): (1, 1.0), (1, "hostile"): (1, 0.5)}
CLASSES = ("word", "target", "owner", "object", "near object", "not", "report", "violence", "insult")


def states_of(machine: dict) -> list[int]:
    return sorted({0} | {s for s, _ in machine} | {s for s, _ in machine.values()})


def compose(writers: list[dict], weighers: list[dict]) -> dict:
    """One transducer: each writer reads what the one before wrote, all weighers read the last one's output.

    It gives the next state, the factor on the weight of an insult, and the weight of a threat that ends here.
    """
    table = {}
    for state in product(*map(states_of, writers + weighers)):
        for kind in CLASSES:
            written, after = kind, []
            for m, s in zip(writers, state):
                s, written = m.get((s, written), (s - (s > 0) + (s < 0), written))
                after.append(s)
            steps = [m.get((s, written), (s, 1.0)) for m, s in zip(weighers, state[len(writers) :])]
            factor = math.prod(f for _, f in steps) if written == "hostile" else 0.0
            insult, threat = (factor, 0.0) if kind == "insult" else (0.0, factor * THREAT_WEIGHT)
            table[state, kind] = (*after, *(s for s, _ in steps)), insult, threat
    return table


GRAMMAR = compose([INSULT, THREAT], [ADDRESSED, NEGATED, REPORTED])
START = (0, 0, 0, 0, 0)


class Lexicon(dict):
    """Maps a lower-case token to its class and weight; ``terms`` are learned words and stems ("stem*")."""

    def __init__(self, terms: dict[str, float], max_words: int = 300_000):
        self.terms, self.max_words = terms, max_words
        self.fixed = {}
        for kind, words in (
            ("target", TARGETS), ("owner", OWNERS), ("object", OBJECTS), ("near object", NEAR_OBJECTS), ("not", NEGATIONS), ("report", REPORTS)
        ):
            self.fixed |= {word: (kind, 0.0) for word in words.split()}

    def __missing__(self, word: str) -> tuple[str, float]:
        known = [self.terms.get(word, 0.0)] + [self.terms.get(word[:k] + "*", 0.0) for k in STEM_LENGTHS]
        found = ("insult", max(known)) if max(known) > 0 else self.fixed.get(word, ("word", 0.0))
        if THREATS.fullmatch(word):  # never hostile alone, whatever was learned
            found = ("violence", 0.0)
        if len(self) >= self.max_words:
            self.clear()
        self[word] = found
        return found


def hostile_clauses(text: str, lexicon: Lexicon) -> Iterator[float]:
    """The weight of each clause that the grammar matches."""
    return (weight for weight, _ in weighed_clauses(text, lexicon) if weight)


def weighed_clauses(text: str, lexicon: Lexicon) -> Iterator[tuple[float, int]]:
    """Weight and number of words of each clause; nothing for a text without hostile words."""
    tokens = TOKEN.findall(text.lower())
    kinds = list(map(lexicon.__getitem__, tokens))
    if not any(weight or kind == "violence" for kind, weight in kinds):
        return
    state, score, words = START, 0.0, 0
    for token, (kind, weight) in zip(tokens, kinds):
        if token in CLAUSE_ENDS:
            if words:
                yield score, words
            state, score, words = START, 0.0, 0
            continue
        words += 1
        state, factor, threat = GRAMMAR[state, kind]
        score += weight * factor + threat
    if words:
        yield score, words


def excess(clauses: list[tuple[float, int]]) -> float:
    """How far the worst run of neighbouring clauses exceeds what chance gives a text of that length."""
    worst = run = 0.0
    for weight, words in clauses:
        run = max(0.0, run + weight - words / CHANCE_WORDS)
        worst = max(worst, run)
    length = sum(words for _, words in clauses)
    return max(0.0, worst - CHANCE_GROWTH * math.log(max(1.0, length / CHANCE_WORDS)))


def learn_terms(labelled: DataFrame) -> tuple[dict[str, float], float]:
    """Words and stems that mark toxic texts, with log-odds weights, and the log-odds of the label.

    ``labelled`` holds (text, toxic). Of texts that share their four rarest-looking words (by
    hash), near copies as a rule, one counts. A term is taken if it is in more toxic texts than
    others and chance among that many terms does not explain it. All such terms are returned, so
    ``labelled`` is meant to be a bounded sample, such as that of ``training_sample``.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != ""))
    sketch = F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, 4)
    texts = labelled.where("text is not null and toxic is not null").select(words.alias("words"), F.col("toxic").cast("int"))
    texts = texts.groupBy(sketch.alias("sketch")).agg(F.max(F.struct("toxic", "words")).alias("x")).select("x.*")

    def stems_of(length: int) -> Column:
        return F.transform("words", lambda w: F.concat(F.substring(w, 1, length), F.lit("*")))

    stems = map(stems_of, STEM_LENGTHS)
    terms = texts.select("toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("bad >= 3 and 2 * bad > n")
    total, bad = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not bad or bad == total:
        return {}, math.log(((bad or 0) + 1) / (total - (bad or 0) + 1))
    rate, good = bad / total, F.col("n") - F.col("bad")
    surprise = F.col("bad") * F.log(F.col("bad") / F.col("n") / rate) + F.when(
        good > 0, good * F.log(good / F.col("n") / (1 - rate))
    ).otherwise(0)
    weight = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((good + 0.5) / (total - bad + 1))
    chosen = counts.withColumn("surprise", surprise).where(F.col("surprise") > math.log(100 * total))
    return {r.term: r.weight for r in chosen.select("term", weight.alias("weight")).collect()}, math.log(rate / (1 - rate))


def score_toxicity(docs: DataFrame, terms: dict[str, float], prior: float) -> DataFrame:
    """Each document's probability of being toxic, as (doc_id, score, n_clauses).

    The weights of the worst run of neighbouring clauses add to the log-odds ``prior``, as far as they
    exceed what chance gives a text of that length. Null, empty and unmatched texts get the prior alone. One row comes
    back per input row.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("n_clauses", pa.int64())])

    def score(batches) -> Iterator[tuple]:
        lexicon = Lexicon(terms)
        for doc_id, text in rows_of(batches):
            clauses = list(weighed_clauses(text or "", lexicon))
            yield doc_id, 1 / (1 + math.exp(-min(50.0, prior + excess(clauses)))), sum(weight > 0 for weight, _ in clauses)

    return docs.select("doc_id", "text").mapInArrow(
        lambda b: batched(score(b), schema), "doc_id long, score double, n_clauses long"
    )


def training_sample(docs: DataFrame, labels: DataFrame, max_docs: int = 12_000) -> DataFrame:
    """(text, toxic) of about ``max_docs`` labelled documents at most, chosen by a hash of their ids.

    The bound keeps the list of ids small enough to send to every task, so the texts stay put.
    """
    ids = labels.select("doc_id", "toxic").dropna()
    one_in = -(-ids.count() // max_docs) or 1
    ids = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic")
