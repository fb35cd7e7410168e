"""Cheapest conversation repairs against a search over all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from itertools import product

from promolift.llm import turn_repair
from promolift.llm.turn_repair import cheapest_edits, repair_report, repair_plans, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string, audit int"


def best_by_search(turns):
    """turns: (initial, fault); Dijkstra over letters so far, the ASCII-least string first among equal costs."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, roles = heapq.heappop(heap)
        tail = roles[-1:] if at or roles else ""
        if (at, tail) in done:
            continue
        done.add((at, tail))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        steps = [(3, "I", at, r) for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((4, "D", at + 1, ""))
            if fault < 2:
                steps += [(3 * fault, "K", at + 1, initial)] + [(3 + 3 * fault, "R", at + 1, r) for r in "ua"]
        for more, letter, to, role in steps:
            if re.fullmatch("(s|s?(ua)*u?)", roles + role):
                heapq.heappush(heap, (cost + more, letters + letter, to, roles + role))


def symbols(turns):
    return bytes(turn_repair.INITIALS.get(i, 0) + 4 * f for i, f in turns)


def test_every_short_conversation():
    kinds = list(product("sua?", range(3)))
    for n in range(4):
        for turns in product(kinds, repeat=n):
            assert cheapest_edits(symbols(turns)) == best_by_search(turns), turns


def test_longer_conversations():
    rng = random.Random(2)
    for _ in range(300):
        turns = [(rng.choice("suuuaaa?"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(4, 25))]
        assert cheapest_edits(symbols(turns)) == best_by_search(turns), turns


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, kinds, counts = set(), [], [0] * 4
    for _, role, text in rows:
        words = text.rstrip(" \t\n\x0b\f\r")
        fault = 3 if not words else 2 if (role, text) in seen else int(words[-1] not in ".!?")
        seen.add((role, text))
        counts[fault] += 1
        kinds.append((role[:1], fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(kinds, kinds[1:]))
    cost, audit = cheapest_edits(symbols(kinds))
    out, left = [], iter(rows)
    due = lambda: "assistant" if out and out[-1][0][0] == "u" else "user"
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (None, None, "")
        if letter != "D":
            out.append((role if letter == "K" else due(), text))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (len(rows), gaps, counts[3], counts[2], counts[1], illegal, cost, audit, digest), out


def test_report_of_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "ROWS_SENT", 3)
    rng = random.Random(3)
    conversations = {c: [] for c in [None, *range(60)]}
    for turns in conversations.values():
        for _ in range(rng.choice([1, 2, 5, 9, 30])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "Is it so?  \n", "and then", "ün.", " \t", "", None, f"line {rng.random()}!"])
            turns.append((rng.choice([None, *range(12)]), role, text))
    conversations[99] = [(i, "user" if i % 2 else "assistant", f"{i}" + "." * (i % 7 > 0)) for i in range(12_000)]
    rows = [(c, *t, 0) for c, turns in conversations.items() for t in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = {c: expected(turns) for c, turns in conversations.items()}
    assert {r.conv_id: tuple(r)[1:] for r in repair_report(df).collect()} == {c: w[0] for c, w in want.items()}
    got = {}
    for r in repaired_turns(df, repair_plans(df)).orderBy("position").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {c: w[1] for c, w in want.items() if w[1]}


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
