"""Conversation structure repair.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Damaged ones are repaired by the cheapest
edits: keeping a turn, changing its role, deleting it, or inserting an empty
turn.  A depth-first branch-and-bound finds them: an explicit stack of open
prefixes, a lower bound for the rows still to come, the best repair so far,
and for each row and role state the best prefix that reached it.

The search sees one short code per turn.  Texts meet their edits in a join on
conversation and place, so a conversation of any length is never gathered in
one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import staged

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: What has been written so far: nothing, the system turn, a user turn, an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: Where a turn with this role initial leads from each state.
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
#: The one role that can be inserted or assigned in each state.
WANTED = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
ENDS = (START, AFTER_ASSISTANT)
#: Turns searched at once; longer conversations are searched piece by piece, for every state between pieces.
PIECE = 48

_NOT_BLANK = r"[^\x20\x09-\x0D]"


class Turn(NamedTuple):
    """What the search needs to know of a turn."""

    initial: str  # s, u, a, or ? for any other role
    must_go: bool = False  # blank or repeated
    truncated: bool = False


def bounds(turns: list[Turn]) -> list[int]:
    """The least that repairing the turns from each one on can cost.

    Every turn costs what it costs alone.  Two turns in a row whose roles
    can't follow each other cost more: an inserted or changed turn, or the
    deletion of one.  Pairs that share no turn are counted, as many as possible.
    """
    found = [0] * (len(turns) + 1)
    alone, after, pairs, pairs_after = 0, None, 0, 0
    for i in range(len(turns) - 1, -1, -1):
        turn = turns[i]
        if turn.must_go:
            alone += DELETE_COST
        else:
            own = TRUNCATED_COST * turn.truncated
            if turn.initial == "?":
                own = min(DELETE_COST, own + REROLE_COST)
            alone += own
            more = 0
            if after and "?" not in (turn.initial, after.initial) and turn.initial + after.initial not in ("su", "ua", "au"):
                more = DELETE_COST - TRUNCATED_COST if turn.truncated or after.truncated else INSERT_COST
            pairs, pairs_after, after = max(pairs, pairs_after + more), pairs, turn
        found[i] = alone + pairs
    return found


def cheapest(turns: list[Turn], start: int, ends: tuple[int, ...], last: bool) -> tuple[float, str]:
    """Cost and edits that lead from a state to one of ``ends``; of equal costs the first string.

    Turns may be inserted before each turn and, if these are the ``last``
    ones, behind them.
    """
    ahead = bounds(turns)
    best: tuple[float, str] = (float("inf"), "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, edits, i, state = stack.pop()
        bound = cost + ahead[i]
        if bound > best[0] or bound == best[0] and edits > best[1]:
            continue
        if (i, state) in reached and reached[i, state] <= (cost, edits):
            continue
        reached[i, state] = cost, edits
        branches = []
        if i < len(turns):
            turn = turns[i]
            branches.append((cost + DELETE_COST, edits + DELETE, i + 1, state))
            if not turn.must_go:
                stays = cost + TRUNCATED_COST * turn.truncated
                branches.append((stays + REROLE_COST, edits + REROLE, i + 1, NEXT[state, WANTED[state]]))
                if (state, turn.initial) in NEXT:
                    branches.append((stays, edits + KEEP, i + 1, NEXT[state, turn.initial]))
        elif state in ends:
            best = min(best, (cost, edits))
        if i < len(turns) or last:
            branches.append((cost + INSERT_COST, edits + INSERT, i, NEXT[state, WANTED[state]]))
        # the most promising branch is followed first
        stack.extend(sorted(branches, key=lambda x: (x[0] + ahead[x[2]], x[1]), reverse=True))
    return best


def repair(turns: list[Turn]) -> tuple[int, str]:
    """Least cost of making the turns sound, and its edits; of equal costs the first string."""
    reached = {START: (0, "")}
    for first in range(0, max(len(turns), 1), PIECE):
        piece, last = turns[first : first + PIECE], first + PIECE >= len(turns)
        targets = [ENDS] if last else [(state,) for state in range(4)]
        onward = {}
        for ends in targets:
            found = [(cost + more, edits, own) for state, (cost, edits) in reached.items()
                     for more, own in [cheapest(piece, state, ends, last)] if more < float("inf")]
            if found:
                least = min(x[0] for x in found)
                onward[ends[0]] = least, min(edits + own for cost, edits, own in found if cost == least)
        reached = onward
    return reached[START]


def written_roles(turns: list[Turn], edits: str) -> Iterator[tuple[str, int | None, str | None]]:
    """Each edit with the place of its turn, from 1, and the role it writes, null if the turn keeps its own."""
    place, state = 0, START
    for edit in edits:
        place += edit != INSERT
        role = None
        if edit == KEEP:
            state = NEXT[state, turns[place - 1].initial]
        elif edit != DELETE:
            role, state = ROLES[WANTED[state]], NEXT[state, WANTED[state]]
        yield edit, None if edit == INSERT else place, role


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_EDITS = f"conv_id long, step long, edit string, place long, role string, {SUMMARY}"
_EDITS_ARROW = pa.schema(
    [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("place", pa.int64()), ("role", pa.string())]
    + [(x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])


def _examined(turns: DataFrame) -> DataFrame:
    """The turns with their place in the conversation and their first fault."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    own = F.coalesce("text", F.lit(""))
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").select(
        "*", F.row_number().over(order).cast("long").alias("place"), F.xxhash64("role", own).alias("said"),
        own.rlike(_NOT_BLANK).alias("has_text"), own.rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("has_end"))
    return staged(turns, "turns")


def _searched(turns: DataFrame) -> DataFrame:
    """Summary (step 0) and edits (from step 1) of every conversation."""
    again = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("place")) > 1
    fault = (F.when(~F.col("has_text"), "blank").when(again, "duplicate").when(~F.col("has_end"), "truncated"))
    initial = F.substring("role", 1, 1)
    small = (turns.select("conv_id", "place", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
                          fault.alias("fault")).repartition("conv_id").sortWithinPartitions("conv_id", "place"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "turn", "initial", "fault"))))
        done: list[tuple] = []
        kinds = {(first, wrong): Turn(first, wrong in ("blank", "duplicate"), wrong == "truncated")
                 for first in "sua?" for wrong in (None, "blank", "duplicate", "truncated")}
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            found, faults, numbers, low, high = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, None, None
            for _, number, first, wrong in own:
                found.append(kinds[first, wrong])
                if wrong:
                    faults[wrong] += 1
                if number is not None and number != high:
                    low, high, numbers = number if low is None else low, number, numbers + 1
            cost, audit = repair(found)
            illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
            gaps = high - low + 1 - numbers if numbers else 0
            done.append((conv_id, 0, None, None, None, gaps, *faults.values(), illegal, cost, audit))
            for step, edit in enumerate(written_roles(found, audit), 1):
                done.append((conv_id, step, *edit, *[None] * 7))
                if len(done) >= 10_000:
                    yield _batch(done)
                    done = []
        yield _batch(done)

    return staged(small.mapInArrow(searched, _EDITS), "turn-edits")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_EDITS_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _EDITS_ARROW)], schema=_EDITS_ARROW)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired conversations of ``turns (conv_id, turn, role, text)``, and a summary of each.

    The first table has conv_id, step (the edit that wrote the turn), turn
    (its number before, null if inserted), role and text.  The second has one
    row a conversation: gaps, the numbers missing between its first and last
    turn; turns that are blank, duplicate (role and text seen before) or
    truncated (no ``.!?`` at the end), counted by their first fault; illegal,
    neighbours whose roles can't follow each other; cost; and audit, the
    initials of the edits.

    Turns are taken by number, null first, then by role and text.  A null text
    is empty, a null role is none; null ids form one conversation.  Other
    columns are left out.  An empty table gives two empty tables.
    """
    examined = _examined(turns)
    found = _searched(examined)
    summary = found.where("step = 0").select("conv_id", *[x.split()[0] for x in SUMMARY.split(", ")])
    edits = found.where(f"step > 0 AND edit != '{DELETE}'").select("conv_id", "step", "place", F.col("role").alias("new_role"))
    own = examined.select(F.col("conv_id").alias("own_id"), F.col("place").alias("own_place"), "turn", "role", "text")
    repaired = edits.join(own, edits.conv_id.eqNullSafe(own.own_id) & (edits.place == own.own_place), "left").select(
        "conv_id", "step", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return repaired, summary


def digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of each repaired conversation's ``role:text`` lines.

    Turns pass in order through a running digest, so memory does not grow with
    a conversation.
    """
    rows = (repaired.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "step"))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()))
        ids, found = [], []
        for conv_id, own in groupby(lines, key=lambda row: row[0]):
            whole, between = hashlib.sha256(), b""
            for _, line in own:
                whole.update(between + line.encode())
                between = b"\n"
            ids.append(conv_id)
            found.append(whole.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["conv_id", "repaired_sha256"])

    return rows.mapInArrow(digested, "conv_id long, repaired_sha256 string")


def repair_summaries(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Summary and digest of every id in ``conversations (conv_id)``, also of those without turns."""
    repaired, summary = repair_conversations(turns)
    found = summary.join(digests(repaired).withColumnRenamed("conv_id", "id"), F.expr("conv_id <=> id"), "left").drop("id")
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    numbers = [F.coalesce(x, F.lit(0).cast("long")).alias(x) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.join(found, F.expr("id <=> conv_id"), "left").select(
        F.col("id").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
