"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Turns may be kept, given the other role, deleted or
inserted with an empty text; blank and repeated turns must go, and a turn that
breaks off costs extra if it stays.  Of the cheapest repairs the one whose edit
letters (K, R, D, I) come first in ASCII order is taken.

The search runs over what each turn comes to, one byte: whose turn it is and its
fault.  Going backwards, the costs to the end are stored only at checkpoints, a
square root of the conversation's length apart; going forwards, each stretch
between two checkpoints is computed again and its edits are read off.  A task
reads its conversations as a sorted stream and never holds the texts of one, so
neither long conversations nor frequent ones need more memory.

Null roles and texts count as empty.  Turns with the same number are taken in
the order of role and text.  A conversation may have no turn number, or be
named null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from promolift.llm.packed import stored

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
FAULTS = ["none", "truncated", "duplicate", "blank"]

# Where a conversation stands: before its first turn, or after one of a role.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

PLAN = (
    "turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
ROWS_SENT = 4096


def _edits(role: int, fault: int, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of what can be done with a turn, in ASCII order."""
    edits = [(DELETE, DELETE_COST, state)]
    if fault < 2:
        if role == DUE[state] or (role == SYSTEM and state == BEGIN):
            edits.append((KEEP, fault * TRUNCATED_COST, role))
        edits.append((REROLE, fault * TRUNCATED_COST + REROLE_COST, DUE[state]))
    return edits


# By turn byte (role and four times the fault) and state.
EDITS = [[_edits(turn % 4, turn // 4, state) for state in range(4)] for turn in range(4 * len(FAULTS))]


def costs_before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs to the end from each state before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in edits) for edits in EDITS[turn]]
    for _ in range(2):  # inserts may follow each other
        costs = [min(cost, INSERT_COST + costs[due]) for cost, due in zip(costs, DUE)]
    return tuple(costs)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the ASCII-least cheapest repair."""
    step = isqrt(len(turns)) + 1
    starts = range(0, len(turns), step)
    checkpoints, costs = {}, AT_END
    for start in reversed(starts):
        checkpoints[start] = costs
        for turn in reversed(turns[start : start + step]):
            costs = costs_before(turn, costs)
    total, state, letters = costs[BEGIN], BEGIN, []
    for start in starts:
        block = turns[start : start + step]
        ahead = [checkpoints[start]]
        for turn in reversed(block):
            ahead.append(costs_before(turn, ahead[-1]))
        for turn in block:
            here, after = ahead.pop(), ahead[-1]
            delete, *others = EDITS[turn][state]
            while delete[1] + after[state] != here[state] and INSERT_COST + here[DUE[state]] == here[state]:
                letters.append(INSERT)
                state = DUE[state]
                delete, *others = EDITS[turn][state]
            letter, _, state = next(e for e in (delete, *others) if e[1] + after[e[2]] == here[state])
            letters.append(letter)
    while AT_END[state]:
        letters.append(INSERT)
        state = DUE[state]
    return total, "".join(letters)


def _in_order(*before: str) -> list[Column]:
    return [*map(F.col, before), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _turns(turns: DataFrame) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits.

    ``illegal`` counts neighbouring turns whose roles don't follow each other,
    ``gaps`` the turn numbers that are missing between the first and the last.
    """
    placed = _turns(turns).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    words = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (
        F.when(words == "", 3).when(F.col("_copy") > 1, 2).when(F.right(words, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    )
    judged = placed.withColumn("_copy", F.row_number().over(same)).withColumn("fault", fault)
    stream = judged.sortWithinPartitions(*_in_order("conv_id")).select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault")
    schema = turns.select("conv_id").schema
    for field in PLAN.split(", "):
        schema = schema.add(*field.split())

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def planned() -> list:
            cost, audit = cheapest_edits(bytes(symbols))
            missing = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            return [conversation, len(symbols), missing, faults[3], faults[2], faults[1], illegal, cost, audit]

        rows: list[list] = []
        conversation, symbols, last = None, bytearray(), None
        for batch in batches:
            for conv, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if not symbols or conv != conversation:
                    if symbols:
                        rows.append(planned())
                    conversation, symbols, last = conv, bytearray(), None
                    numbers, faults, illegal = [], [0] * 4, 0  # numbers: first, last and how many
                if last is not None:
                    illegal += last + role not in ("su", "ua", "au")
                last = role
                faults[fault] += 1
                symbols.append(INITIALS.get(role, 0) + 4 * fault)
                if turn is not None:
                    numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
            if len(rows) >= ROWS_SENT:
                yield _batch(rows, out)
                rows = []
        if symbols:
            rows.append(planned())
        if rows:
            yield _batch(rows, out)

    out = _arrow_schema(turns, schema)
    return stream.mapInArrow(plans, schema)


def _arrow_schema(df: DataFrame, schema) -> pa.Schema:
    return df.sparkSession.createDataFrame([], schema).toArrow().schema


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after its edits: ``conv_id, position, role, text, edit``.

    Each conversation's edits travel ahead of its turns in the sorted stream.
    The result comes out in the order of ``conv_id`` and ``position`` within each partition.
    """
    edits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.withColumn("part", F.lit(0)).unionByName(_turns(turns).withColumn("part", F.lit(1)))
    stream = both.repartition("conv_id").sortWithinPartitions(*_in_order("conv_id", "part")).select("conv_id", "part", "role", "text")
    schema = turns.select("conv_id").schema.add("position", "long").add("role", "string").add("text", "string").add("edit", "string")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []

        def put(role: str, text: str, edit: str) -> None:
            nonlocal position, state
            position += 1
            state = INITIALS[role[0]]
            rows.append([conversation, position, role, text, edit])

        conversation, audit, at, position, state = None, "", 0, 0, BEGIN
        for batch in batches:
            for conv, part, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                while at < len(audit) and (part == 0 or audit[at] == INSERT):
                    put(ROLE_NAMES[DUE[state]], "", INSERT)
                    at += 1
                if part == 0:
                    conversation, audit, at, position, state = conv, text, 0, 0, BEGIN
                    continue
                if audit[at] != DELETE:
                    put(role if audit[at] == KEEP else ROLE_NAMES[DUE[state]], text, audit[at])
                at += 1
            if rows:
                yield _batch(rows, out)
                rows.clear()
        for _ in audit[at:]:
            put(ROLE_NAMES[DUE[state]], "", INSERT)
        if rows:
            yield _batch(rows, out)

    out = _arrow_schema(turns, schema)
    return stream.mapInArrow(repaired, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; takes ``repaired_turns`` as they come."""
    schema = repaired.select("conv_id").schema.add("repaired_sha256", "string")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            rows = []
            for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 1:
                    if digest:
                        rows.append([conversation, digest.hexdigest()])
                    conversation, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if rows:
                yield _batch(rows, out)
        if digest:
            yield _batch([[conversation, digest.hexdigest()]], out)

    out = _arrow_schema(repaired, schema)
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digests, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """Plans of all conversations with a digest of what they become."""
    plans = stored(repair_plans(turns), "repair-plans")
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "_conv_id")
    joined = plans.join(digests, plans["conv_id"].eqNullSafe(digests["_conv_id"]), "left").drop("_conv_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
