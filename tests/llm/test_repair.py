"""Conversation repair against a search of all edits in order of their cost."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from quire.llm import repair

SOUND = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest_edits(turns):
    """(cost, edits) of the first sound conversation, taking prefixes by cost and then by their edits."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            # a longer string of the same cost may still come first
            rest = [x for x in heap if x[0] == cost and x[1] < edits]
            assert not rest
            return cost, edits
        follow = [r for r in "ua" if (last, r) in SOUND]
        for role in follow:
            heapq.heappush(heap, (cost + 3, edits + "I", i, role))
        if i < len(turns):
            initial, must_go, truncated = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if not must_go:
                for role in follow:
                    heapq.heappush(heap, (cost + 3 + 3 * truncated, edits + "R", i + 1, role))
                if (last, initial) in SOUND:
                    heapq.heappush(heap, (cost + 3 * truncated, edits + "K", i + 1, initial))


def made_up(rng, n):
    """Turns of a made-up damaged conversation."""
    return [repair.Turn(rng.choice("uuuaaas?"), rng.random() < 0.15, rng.random() < 0.25) for _ in range(n)]


def test_cheapest_edits_of_short_conversations():
    rng = random.Random(7)
    for _ in range(3000):
        turns = made_up(rng, rng.randint(0, 9))
        assert repair.repair(turns) == cheapest_edits(turns), turns


def test_cheapest_edits_of_long_conversations():
    rng = random.Random(8)
    for n in (repair.PIECE - 1, repair.PIECE, repair.PIECE + 1, 3 * repair.PIECE, 400):
        for _ in range(4):
            turns = made_up(rng, n)
            assert repair.repair(turns) == cheapest_edits(turns)
        assert repair.repair([repair.Turn("u")] * n) == cheapest_edits([repair.Turn("u")] * n)


def test_bounds_never_exceed_the_cost():
    rng = random.Random(9)
    for _ in range(500):
        turns = made_up(rng, rng.randint(0, 8))
        for i, bound in enumerate(repair.bounds(turns)):
            least = min(repair.cheapest(turns[i:], state, repair.ENDS, True)[0] for state in range(4))
            assert bound <= least


#: Made-up turns: conversation, turn, role, text.
TURNS = [
    (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
    (2, 1, "user", "A?"), (2, 1, "user", "A?"), (2, 4, "assistant", "no end"), (2, 5, "assistant", " \n"),
    (3, None, None, None), (3, 7, "tool", "Found it."),
    (None, 1, "system", "Be kind."), (None, 2, "user", "Yes. \t"),
]


def test_repaired_turns_and_summaries(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS step", "'x' AS audit")
    repaired, summary = repair.repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in summary.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 1, 2, 11, "KDKD"), 3: (0, 1, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "KKI")}
    rows = sorted((tuple(r) for r in repaired.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert rows == [
        (1, 1, 1, "user", "Hello."), (1, 2, 2, "assistant", "Hi!"), (2, 1, 1, "user", "A?"), (2, 3, 4, "assistant", "no end"),
        (None, 1, 1, "system", "Be kind."), (None, 2, 2, "user", "Yes. \t"), (None, 3, None, "assistant", "")]
    digest = {r.conv_id: r.repaired_sha256 for r in repair.digests(repaired).collect()}
    assert digest[2] == hashlib.sha256(b"user:A?\nassistant:no end").hexdigest()


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    empty = repair.repair_summaries(turns.limit(0), turns).collect()
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert sorted((tuple(r)[1:] for r in empty)) == [nothing] * 4
    assert repair.repair_summaries(turns, turns.limit(0)).count() == 0
    assert repair.repair_summaries(turns, turns.withColumn("turn", F.lit("x"))).count() == 4
