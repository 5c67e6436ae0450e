"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pyarrow as pa
import pytest

from contrail.llm.conversation_repair import COSTS, Survivors, _values, repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def cheapest(turns):
    """(cost, audit, roles) by uniform-cost search; ``turns`` has (initial, must go, truncated)."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, done, roles = heapq.heappop(heap)
        if done == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (done, roles[-1:], audit) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((done, roles[-1:], audit))
        for role in "ua":
            if not audit.endswith("III"):
                heapq.heappush(heap, (cost + COSTS["I"], audit + "I", done, roles + role))
        if done < len(turns):
            initial, must_go, truncated = turns[done]
            heapq.heappush(heap, (cost + COSTS["D"], audit + "D", done + 1, roles))
            if not must_go:
                extra = 3 * truncated
                heapq.heappush(heap, (cost + extra, audit + "K", done + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + COSTS["R"] + extra, audit + "R", done + 1, roles + role))


def streamed(turns):
    survivors = Survivors()
    return "".join([survivors.add(*turn) for turn in turns]) + survivors.finish()


def test_edits_are_the_cheapest_and_the_first_of_equals():
    rng = random.Random(6)
    for _ in range(400):
        turns = []
        for _ in range(rng.randrange(6)):
            turns.append((rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.random() < 0.2, rng.random() < 0.3))
        assert streamed(turns) == cheapest(turns)[1], turns


def test_little_stays_open_in_a_long_conversation():
    survivors, rng = Survivors(), random.Random(7)
    given = 0
    for i in range(20_000):
        given += len(survivors.add("ua"[i % 2] if rng.random() < 0.9 else "u", rng.random() < 0.1, rng.random() < 0.1))
        assert i - given < 60
    # Without any role, it stays open to the end which turn to drop; equal edits then share a node.
    survivors = Survivors()
    for _ in range(100_001):
        survivors.add("", False, False)
    assert sum(len(survivors._path(node)) for _, _, node in survivors.found.values()) < 10
    assert survivors.finish() == "D" + "R" * 100_000


@pytest.mark.parametrize("values", [[1, None, 2**62 + 1], [None, None], ["é\0", None, ""], [True, None, False], []])
def test_columns_keep_nulls_and_long_numbers(values):
    kinds = {int: pa.int64(), str: pa.string(), bool: pa.bool_()}
    column = pa.array(values, kinds[type(values[0])] if values and values[0] is not None else pa.int64())
    assert _values(column) == values
    assert [type(v) for v in _values(column)] == [type(v) for v in values]


def test_numbers_beside_missing_ones_stay_exact(spark):
    large = 2**60 + 1
    rows = [(large, None, "user", "Hi.", "x"), (large, large, "assistant", "Hello.", "x"), (large, large + 2, "user", "Hi.", "x")]
    edits = repaired_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(e.conv_id, e.turn, e.edit, e.fault) for e in edits] == [
        (large, None, "K", None), (large, large, "K", None), (large, large + 2, "D", "duplicate")
    ]


def test_repairs_of_whole_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 3, "assistant", "Hello.", "x"),
        (2, 0, "user", "So", "x"), (2, 0, "user", "So", "x"), (2, 1, "tool", "Yes. \n", "x"), (2, 2, "user", None, "x"),
        (3, None, "assistant", "Late.", "x"), (3, 5, "assistant", "Late.", "x"),
        (None, 1, None, "No role.", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r.asDict() for r in repair_reports(turns).collect()}

    def report(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired):
        digest = hashlib.sha256(repaired.encode()).hexdigest()
        return dict(conv_id=conv_id, gaps=gaps, blank=blank, duplicate=duplicate, truncated=truncated, illegal=illegal, cost=cost, audit=audit, repaired_sha256=digest)

    assert found == {
        1: report(1, 1, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hi!\nassistant:Hello."),
        2: report(2, 0, 1, 1, 1, 3, 14, "KDRD", "user:So\nassistant:Yes. \n"),
        3: report(3, 0, 0, 1, 0, 1, 7, "IKD", "user:\nassistant:Late."),
        None: report(None, 0, 0, 0, 0, 0, 4, "D", ""),
    }
    edits = repaired_turns(turns).where("conv_id = 2").orderBy("place").collect()
    assert [(e.edit, e.fault, e.role, e.text) for e in edits] == [
        ("K", "truncated", "user", "So"), ("D", "duplicate", None, None), ("R", None, "assistant", "Yes. \n"), ("D", "blank", None, None)
    ]
    assert repair_reports(turns.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_a_long_conversation_among_short_ones(spark, partitions):
    rng = random.Random(8)
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"Turn {rng.randrange(9000)}.", "x") for c, n in ((1, 30_000), (2, 3), (3, 2)) for t in range(n)]
    rows.append((3, 1, "assistant", "long " * 200_000, "x"))
    found = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, SCHEMA).repartition(partitions)).collect()}
    seen, must_go = set(), []
    for _, t, role, text, _ in rows[:30_000]:
        must_go.append((role[0], (role, text) in seen, False))
        seen.add((role, text))
    assert found[1].audit == streamed(must_go) and found[1].duplicate == sum(m for _, m, _ in must_go)
    assert len(found) == 3 and found[3].truncated == 1
