"""Conversation repair against a search through all sequences of edits."""

import heapq
import random
import re

from stationflow.llm.chat_repair import Edits, cheapest_edits, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def search(roles: str, faults: str) -> tuple[int, str, str]:
    """Cost, edits and roles of the cheapest repair: sequences are extended in order of cost, then spelling."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, at, left = heapq.heappop(waiting)
        if at == len(roles) and SOUND.fullmatch(left):
            return cost, edits, left
        more = [(cost + 5, edits + "I", at, left + role) for role in "ua"] if edits.count("I") < 2 else []
        if at < len(roles):
            more.append((cost + 2, edits + "D", at + 1, left))
            if faults[at] not in "bd":
                stays = cost + 5 * (faults[at] == "t")
                more.append((stays, edits + "K", at + 1, left + roles[at]))
                more += [(stays + 1, edits + "R", at + 1, left + role) for role in "ua"]
        for step in more:
            if re.fullmatch("s?(ua)*u?", step[3]):
                heapq.heappush(waiting, step)


def test_edits_equal_search():
    rng = random.Random(4)
    for _ in range(400):
        n = rng.randint(0, 6)
        roles, faults = "".join(rng.choices("sua-", (2, 4, 4, 1), k=n)), "".join(rng.choices("-tbd", (8, 1, 1, 1), k=n))
        want = search(roles, faults)[:2]
        cut = rng.randint(0, n)
        assert cheapest_edits([(roles, faults)]) == want
        assert cheapest_edits([(roles[:cut], faults[:cut]), (roles[cut:], faults[cut:])]) == want


def test_order_survives_equal_digests():
    """Sequences whose digests collide are still told apart."""
    def chain(text):
        edits = Edits()
        for letter in text:
            edits = Edits(edits, letter)
        return edits

    a, b = chain("KDKDKK"), chain("KKKDKK")
    node, other = a, b
    while node.shorter:
        node.digest = other.digest = 7
        node, other = node.shorter[0], other.shorter[0]
    assert a < b and not b < a and not a < a


def expected(turns):
    """The audit of one conversation's turns (number, role, text), in plain steps."""
    turns = sorted(((t is not None, t or 0, r or " ", x or " ") for t, r, x in turns))
    faults, seen = "", set()
    for *_, role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        faults += "b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[0] if r[0] in "sua" else "-" for *_, r, _ in turns)
    numbers = {n for known, n, *_ in turns if known}
    cost, edits, left = search(roles, faults)
    lines, rows, names = [], iter(turns), iter(left)
    for edit in edits:
        *_, role, text = (0, "", "") if edit == "I" else next(rows)
        if edit != "D":
            name = next(names)
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[name]}:{text}")
    illegal = sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits, "\n".join(lines)


def test_repair_equals_plain_steps(spark):
    """Made-up turns with every fault, nulls, repeated rows, and numbers far apart."""
    rng = random.Random(8)
    said = ["Yes.", "No!", "Why?", "And then", " ", "", None, "Fine. ", "Good\tday.\n"]
    rows = [
        (conv, rng.choice([None, 0, 1, 2, 3, 4, 5000]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(said))
        for conv in range(60) for _ in range(rng.randint(1, 6))
    ]
    rows += [(None, 1, "user", "Lost."), *((99, 2000 * k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(9))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, chunk string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table.repartition(4)).collect()}
    want = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows} - {None}}
    assert got == want


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
