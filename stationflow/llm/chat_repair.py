"""Repair of logged conversations whose turns are missing, repeated, cut off or given to the wrong side.

A sound conversation has at most one system turn, at its start, and then user and assistant in
turns. The cheapest edits that make it so are found turn by turn: for each state that the roles
can be in, the best edits so far are kept as a chain of linked nodes, which chains share as far
as they agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import SPACE_CHARS, batched, rows_of, staged

CHUNK_TURNS = 1024
NO_TURN = -(2**63)
PRIME, BASE = (1 << 61) - 1, 1_000_003

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5
# What stands last: nothing, the system turn, a user turn or an assistant turn; and what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ANSWER = FOLLOWS["u"] | FOLLOWS["a"]


class Edits:
    """A sequence of edits: the last one, and the sequences 1, 2, 4, ... edits shorter."""

    __slots__ = ("last", "size", "digest", "shorter")

    def __init__(self, before: Edits | None = None, last: str = ""):
        self.last, self.shorter = last, []
        self.size, self.digest = (before.size + 1, (before.digest * BASE + ord(last)) % PRIME) if before else (0, 0)
        while before:
            k = len(self.shorter)
            self.shorter.append(before)
            before = before.shorter[k] if k < len(before.shorter) else None

    def first(self, size: int) -> Edits:
        """The first ``size`` edits."""
        found = self
        while found.size > size:
            found = found.shorter[(found.size - size).bit_length() - 1]
        return found

    def text(self) -> str:
        letters, node = [], self
        while node.shorter:
            letters.append(node.last)
            node = node.shorter[0]
        return "".join(reversed(letters))

    def equals(self, other: Edits) -> bool:
        """Whether two sequences of one length are equal, letter by letter down to where they are shared."""
        mine = self
        while mine is not other and mine.shorter:
            if mine.last != other.last:
                return False
            mine, other = mine.shorter[0], other.shorter[0]
        return True

    def __lt__(self, other: Edits) -> bool:
        """Alphabetical order, by a search for the longest common beginning among the digests."""
        size = min(self.size, other.size)
        a, b = self.first(size), other.first(size)
        if a.digest == b.digest and a.equals(b):
            return self.size < other.size
        for k in reversed(range(len(a.shorter))):
            if k < len(a.shorter) and a.shorter[k].digest != b.shorter[k].digest:
                a, b = a.shorter[k], b.shorter[k]
        if a.last != b.last and a.shorter[0].equals(b.shorter[0]):
            return a.last < b.last
        return self.text() < other.text()


def cheapest_edits(chunks: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the edits that repair a conversation, the alphabetically first of the cheapest.

    ``chunks`` has the roles' initials and faults of consecutive turns: b(lank) and d(uplicate)
    ones must go, t(runcated) ones cost extra if they stay. After each chunk, edits that all
    sequences share are written down, so that the chains stay short.
    """

    def offer(best: dict, state: int, cost: int, before: Edits, edit: str) -> None:
        if state not in best or cost < best[state][0]:
            best[state] = cost, Edits(before, edit)
        elif cost == best[state][0] and (edits := Edits(before, edit)) < best[state][1]:
            best[state] = cost, edits

    def insert(best: dict) -> dict:
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                offer(best, ANSWER[state], cost + COSTS[INSERT], edits, INSERT)
        return best

    best, settled = insert({NOTHING: (0, Edits())}), []
    for roles, faults in chunks:
        for role, fault in zip(roles, faults):
            after = {}
            for state, (cost, edits) in best.items():
                offer(after, state, cost + COSTS[DELETE], edits, DELETE)
                if fault in "bd":
                    continue
                stays = cost + (CUT_OFF_COST if fault == "t" else 0)
                if state in FOLLOWS.get(role, ()):
                    offer(after, FOLLOWS[role][state], stays + COSTS[KEEP], edits, KEEP)
                offer(after, ANSWER[state], stays + COSTS[REROLE], edits, REROLE)
            best = insert(after)
        if len(chunks) > 1:
            texts = {state: edits.text() for state, (_, edits) in best.items()}
            settled.append(commonprefix(list(texts.values())))
            for state, text in texts.items():
                edits = Edits()
                for letter in text[len(settled[-1]) :]:
                    edits = Edits(edits, letter)
                best[state] = best[state][0], edits
    cost, edits = min(best[state] for state in (NOTHING, ASSISTANT) if state in best)
    return cost, "".join(settled) + edits.text()


def shares(chunks: list[tuple[str, str]], edits: str) -> Iterator[tuple[str, bool]]:
    """Each chunk's part of a conversation's edits, and whether a user turn is due where it starts."""
    at, user_due = 0, True
    for k, (roles, _) in enumerate(chunks):
        start, due, turns = at, user_due, 0
        while at < len(edits) and (turns < len(roles) or k == len(chunks) - 1):
            edit = edits[at]
            if edit in (REROLE, INSERT) or edit == KEEP and roles[turns] != "s":
                user_due = not user_due
            turns += edit != INSERT
            at += 1
        yield edits[start:at], due


def repaired_lines(turns: list[dict], edits: str, user_due: bool) -> list[str]:
    """The turns that edits leave, as ``role:text``."""
    lines, rows = [], ((t["role"], t["text"]) for t in turns for _ in t["roles"])
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "user" if user_due else "assistant"
        user_due ^= not (edit == KEEP and role[:1] == "s")
        lines.append(f"{role}:{text}")
    return lines


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns with faults, in chunks of 1024 turn numbers: conv_id, chunk and the turns in order.

    Equal rows are merged; ``roles`` and ``faults`` have a letter for each of them.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("turn"),
        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    copies = rows.groupBy("conv_id", "role", "text", "turn").agg(F.count("*").cast("int").alias("n"))
    texts = copies.groupBy("conv_id", "role", "text").agg(F.sort_array(F.collect_list(F.struct("turn", "n"))).alias("turns"))
    each = texts.select("conv_id", "role", "text", F.posexplode("turns").alias("at", "t")).select("*", "t.*")
    blank = F.length(F.translate("text", SPACE_CHARS, "")) == 0
    ended = F.rtrim("text", F.lit(SPACE_CHARS)).substr(-1, 1).isin(".", "!", "?")
    fault = F.when(blank, "b").when(F.col("at") > 0, "d").when(ended, "-").otherwise("t")
    more = F.repeat(F.when(blank, "b").otherwise("d"), F.col("n") - 1)
    role = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    row = F.struct("turn", "role", "text", F.repeat(role, F.col("n")).alias("roles"), F.concat(fault, more).alias("faults"))
    return each.groupBy("conv_id", F.floor(F.col("turn") / CHUNK_TURNS).alias("chunk")).agg(
        F.sort_array(F.collect_list(row)).alias("turns")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Audit and repair every conversation of a table of turns (conv_id, turn, role, text).

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate
    (role and text seen before) and truncated (no end mark) turns, each turn counted for its first
    fault, illegal (neighbours other than system-user, user-assistant and assistant-user), cost,
    audit (initials of the edits: Keep, Rerole, Delete, Insert) and repaired, a line ``role:text``
    for each turn left.

    Turns are taken by number, nulls first, then role and text; roles go by their first letter.
    Null roles and texts are one space. Repeated rows are repeated turns. Rows without conv_id are
    left out. A long conversation's texts are dealt out in chunks; only two letters for each of its
    turns meet in one task, until the result is put together as one row.
    """
    chunks = staged(marked_turns(turns), "marked-turns")
    letters = [F.array_join(F.col(f"turns.{name}"), "").alias(name) for name in ("roles", "faults")]
    numbers = F.array_distinct(F.filter("turns.turn", lambda t: t != NO_TURN))
    outline = chunks.select(
        "conv_id", "chunk", *letters, F.size(numbers).alias("n"), F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high")
    )
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema(
        [("conv_id", pa.int64()), ("chunk", pa.int64()), ("edits", pa.string()), ("user_due", pa.bool_())]
        + [(name, pa.int64()) for name in figures]
    )

    def audit(conv_id: int, rows: list[tuple]) -> Iterator[tuple]:
        parts = [(roles, faults) for _, roles, faults, *_ in rows]
        roles, faults = ("".join(letters) for letters in zip(*parts))
        seen = [(n, low, high) for *_, n, low, high in rows if n]
        gaps = seen[-1][2] - seen[0][1] + 1 - sum(n for n, _, _ in seen) if seen else 0
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        cost, edits = cheapest_edits(parts)
        totals = gaps, *(faults.count(f) for f in "bdt"), illegal, cost
        for k, (row, share) in enumerate(zip(rows, shares(parts, edits))):
            yield conv_id, row[0], *share, *(totals if k == 0 else [0] * len(totals))

    def audits(batches) -> Iterator[tuple]:
        current, held = None, []
        for conv_id, *row in rows_of(batches):
            if held and conv_id != current:
                yield from audit(current, held)
                held = []
            current = conv_id
            held.append(row)
        if held:
            yield from audit(current, held)

    grouped = outline.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    types = "conv_id long, chunk long, edits string, user_due boolean, " + ", ".join(f"{n} long" for n in figures)
    found = grouped.mapInArrow(lambda b: batched(audits(b), schema), types)

    whole = pa.schema([*schema, ("lines", pa.string())])

    def mend(batches) -> Iterator[tuple]:
        for *row, given in rows_of(batches):
            lines = repaired_lines(given, row[2], row[3])
            yield *row, "\n".join(lines) if lines else None

    mended = found.join(chunks, ["conv_id", "chunk"]).select(*found.columns, "turns")
    mended = mended.mapInArrow(lambda b: batched(mend(b), whole, weight=lambda r: len(r[-1] or "")), types + ", lines string")
    parts = F.sort_array(F.collect_list(F.struct("chunk", "edits", "lines"))).alias("parts")
    result = mended.groupBy("conv_id").agg(*(F.sum(name).alias(name) for name in figures), parts)
    # array_join leaves out the nulls of chunks that lost all their turns.
    return result.select(
        "conv_id", *figures, F.array_join("parts.edits", "").alias("audit"), F.array_join("parts.lines", "\n").alias("repaired")
    )
