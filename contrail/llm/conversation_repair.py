"""Conversations brought back into shape with the cheapest edits.

A sound conversation has the roles system (at most once, first), then user and
assistant in turns, user first. The turns of a conversation stream through one
task in order. For each role that may come next, the cheapest edits so far
survive as a path in a tree of back-pointers; a branch goes once no survivor
needs it, and edits are given out as soon as all survivors share them. So a
conversation of any length needs little memory, and its texts are never held.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for each truncated turn that stays
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\x0b\x0c\r"

# What may follow, by the initial of the role: at the start (0), after system (1), user (2) and assistant (3).
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SOUND_ENDS = (0, 3)
# What it costs at most to go on from one state (row) like another (column), by more insertions and deletions.
IMITATION = ((0, 0, 3, 0), (6, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))

REPAIRED_SCHEMA = (
    "conv_id long, place long, edit string, turn long, fault string, original_role string, role string, text string"
)
REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_LOG_SCHEMA = "conv_id long, place long, step int, edit string, turn long, fault string, role string, text string"


@lru_cache
def _options(initial: str, must_go: bool, truncated: bool) -> list[list[tuple[int, int, str]]]:
    """For each state before: (state after, cost, edits) for the cheapest insertions and edit of one turn."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    stays = TRUNCATED_COST if truncated else 0
    for start in range(len(FOLLOWING)):
        state, inserted = start, ""
        for _ in range(3):  # two insertions lead to every state that any number leads to
            ways = [(DELETE, state, COSTS[DELETE])]
            if not must_go:
                ways.append((KEEP, FOLLOWING[state].get(initial), stays))
                ways += [(REROLE, FOLLOWING[state].get(role), COSTS[REROLE] + stays) for role in "ua"]
            for edit, after, cost in ways:
                if after is not None:
                    way = cost + len(inserted) * COSTS[INSERT], inserted + edit
                    best[start, after] = min(best.get((start, after), way), way)
            state, inserted = _inserted(state), inserted + INSERT
    return [[(after, *way) for (before, after), way in best.items() if before == start] for start in range(len(FOLLOWING))]


def _inserted(state: int) -> int:
    return 3 if state == 2 else 2


class _Edits:
    """A node of the tree: edits, how often they repeat, and how many nodes and survivors build on them."""

    __slots__ = ("parent", "edits", "times", "uses")

    def __init__(self, parent: _Edits | None, edits: str):
        self.parent, self.edits, self.times, self.uses = parent, edits, 1, 1


class Survivors:
    """The cheapest edits that lead to each state, for one conversation.

    Of equal costs the edits that come first in ASCII order win. Survivors are
    kept in the order of all their open edits. Two of them differ before either
    ends, since each has one edit a turn besides insertions and ends with it; so
    whatever follows, that order decides between them.
    """

    def __init__(self):
        self.root = _Edits(None, "")
        self.found = {0: (0, 0, self.root)}  # state: cost, place in the order, last edits

    def add(self, initial: str, must_go: bool, truncated: bool) -> str:
        """Take in the next turn; returns the edits that are certain now."""
        best: dict[int, tuple[int, int, str, int]] = {}
        options = _options(initial if initial in FOLLOWING[0] or initial == "a" else "", must_go, truncated)
        for before, (total, order, _) in self.found.items():
            for after, cost, edits in options[before]:
                way = total + cost, order, edits, before
                if after not in best or way < best[after]:
                    best[after] = way
        hopeless = {x for x in best for y in best if best[x][0] > best[y][0] + IMITATION[y][x]}
        kept = sorted((way[1:], state) for state, way in best.items() if state not in hopeless)
        builds = [before for (_, _, before), _ in kept]
        old, self.found = self.found, {}
        extended = set()
        for order, ((_, edits, before), state) in enumerate(kept):
            node = old[before][2]
            if builds.count(before) == 1 and node is not self.root and node.uses == 1 and node.edits == edits:
                node.times += 1
                extended.add(before)
            else:
                node.uses += 1
                node = _Edits(node, edits)
            self.found[state] = best[state][0], order, node
        for state, (_, _, node) in old.items():
            if state not in extended:
                self._release(node)
        return self._settled() if self.root.uses == 1 else ""

    def _release(self, node: _Edits) -> None:
        node.uses -= 1
        while node.uses == 0 and node is not self.root:
            node = node.parent
            node.uses -= 1

    def _path(self, node: _Edits) -> list[_Edits]:
        path = []
        while node is not self.root:
            path.append(node)
            node = node.parent
        return path[::-1]

    def _settled(self) -> str:
        """Give out the edits that all survivors share."""
        shared = []
        for node in self._path(next(iter(self.found.values()))[2]):
            if self.root.uses > 1:
                break
            shared.append(node.edits * node.times)
            node.parent, self.root = None, node
        return "".join(shared)

    def finish(self) -> str:
        """The rest of the cheapest edits that leave a sound conversation."""
        ways = []
        for state, (cost, order, node) in self.found.items():
            for count in range(3):
                if state in SOUND_ENDS:
                    ways.append((cost + count * COSTS[INSERT], order, INSERT * count, node))
                state = _inserted(state)
        _, _, inserted, node = min(ways, key=lambda way: way[:3])
        return "".join(n.edits * n.times for n in self._path(node)) + inserted


def _faulty_turns(turns: DataFrame) -> DataFrame:
    """Turns with what can be told of each without its neighbours.

    ``fault`` is blank or truncated, ``repeats`` tells whether a turn of a lower
    number has the same role and text. Only pairs that occur more than once take
    part in the join, and they are counted before the shuffle.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    content = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = F.when(content == "", BLANK).when(~F.substring(content, -1, 1).isin(".", "!", "?"), TRUNCATED)
    rows = rows.withColumn("fault", fault).withColumn("digest", F.sha2("text", 256))
    same = ["conv_id", "role", "digest"]
    repeated = rows.where(F.col("fault").isNull() | (F.col("fault") != BLANK)).groupBy(*same).agg(
        F.count(F.lit(1)).alias("copies"), F.min("turn").alias("first"), F.count_if(F.col("turn").isNull()).alias("unnumbered")
    )
    repeated = repeated.where("copies > 1").select(*[F.col(c).alias(f"same_{c}") for c in same], "first", "unnumbered")
    later = F.col("turn").isNotNull() & ((F.col("unnumbered") > 0) | (F.col("turn") > F.col("first")))
    matches: Column = F.lit(True)
    for c in same:
        matches = matches & F.col(c).eqNullSafe(F.col(f"same_{c}"))
    return rows.join(repeated, matches, "left").select(
        "conv_id", "turn", "role", "text", "fault", F.coalesce(later, F.lit(False)).alias("repeats"), "digest"
    )


def _values(column: pa.Array) -> list:
    """The values of a column, null as None, converted together; ``to_pylist`` makes an Arrow scalar of each first."""
    if pa.types.is_integer(column.type):  # in NumPy, a null would make them floats
        return column.to_pandas(integer_object_nulls=True).tolist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _batch(schema: pa.Schema, columns: dict[str, list | pa.Array], size: int) -> pa.RecordBatch:
    arrays = [pa.array(c, f.type) if isinstance(c := columns.get(f.name), list) else c if c is not None else pa.nulls(size, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


_LOG = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("turn", pa.int64())]
    + [(name, pa.string()) for name in ("fault", "role", "text")]
)


def _decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every turn at once, as step 0 of its place, and its edit as step 1 once that is certain.

    Insertions come before a turn, as steps below 0.
    """
    survivors, conversation, last = None, None, None
    place = decided = inserted = 0
    edits: dict[str, list] = {}

    def note(certain: str) -> None:
        nonlocal decided, inserted
        for edit in certain:
            edits["conv_id"].append(conversation)
            edits["place"].append(decided)
            edits["edit"].append(edit)
            if edit == INSERT:
                edits["step"].append(inserted - 9)
                inserted += 1
            else:
                edits["step"].append(1)
                decided, inserted = decided + 1, 0

    for batch in batches:
        edits = {"conv_id": [], "place": [], "step": [], "edit": []}
        names = ("conv_id", "turn", "role", "digest", "fault", "repeats")
        columns = [_values(batch.column(name)) for name in names]
        places, faults = [], []
        for conv_id, turn, role, digest, fault, repeats in zip(*columns):
            if survivors is None or conv_id != conversation:
                if survivors:
                    note(survivors.finish())
                survivors, conversation, last = Survivors(), conv_id, None
                place = decided = inserted = 0
            if fault != BLANK and (repeats or last == (turn, role, digest)):
                fault = DUPLICATE
            last = turn, role, digest
            places.append(place)
            faults.append(fault)
            note(survivors.add(role[:1], fault in (BLANK, DUPLICATE), fault == TRUNCATED))
            place += 1
        passed = {name: batch.column(name) for name in ("conv_id", "turn", "role", "text")}
        yield _batch(_LOG, passed | {"place": places, "step": [0] * len(places), "fault": faults}, len(places))
        yield _batch(_LOG, edits, len(edits["place"]))
    if survivors:
        edits = {"conv_id": [], "place": [], "step": [], "edit": []}
        note(survivors.finish())
        yield _batch(_LOG, edits, len(edits["place"]))


_REPAIRED = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64())]
    + [(name, pa.string()) for name in ("fault", "original_role", "role", "text")]
)


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each edit beside its turn; both follow each other."""
    conversation, before, turn, place = object(), "", None, 0
    for batch in batches:
        rows = []
        for conv_id, _, step, edit, *own in zip(*map(_values, batch.columns)):
            if conv_id != conversation:
                conversation, before, place = conv_id, "", 0
            if step == 0:
                turn = own
                continue
            number, fault, original, text = (None, None, None, "") if edit == INSERT else turn
            role = original if edit == KEEP else "assistant" if before == "u" else "user"
            if edit == DELETE:
                role = text = None
            else:
                before = role[:1]
            rows.append((conv_id, place, edit, number, fault, original, role, text))
            place += 1
        if rows:
            yield _batch(_REPAIRED, dict(zip(_REPAIRED.names, map(list, zip(*rows)))), len(rows))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row an edit, in order of ``place``.

    ``turns`` has ``conv_id``, ``turn`` (order), ``role`` and ``text``; other
    columns are ignored. Edits are K (kept), R (given the role user or
    assistant), D (deleted: ``role`` and ``text`` are null) and I (inserted, with
    an empty text). ``fault`` is the first that holds: ``blank`` without a
    character besides white space, ``duplicate`` after a turn of the same role
    and text, ``truncated`` without a final full stop, exclamation or question
    mark. Blank turns and duplicates go.

    A null text or role is empty. Turns without a number come first; of equal
    numbers, role and text decide. Repeated rows are duplicates. Rows with a null
    ``conv_id`` make one conversation; an empty table gives an empty result. The
    rows of a conversation lie together in one partition, in order.
    """
    ordered = _faulty_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    log = ordered.mapInArrow(_decided, _LOG_SCHEMA).sortWithinPartitions("conv_id", "place", "step")
    return log.mapInArrow(_applied, REPAIRED_SCHEMA)


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report: _Report | None = None
    for batch in batches:
        done = []
        for conv_id, _, *edit in zip(*map(_values, batch.columns)):
            if report is None or report.conv_id != conv_id:
                if report:
                    done.append(report.row())
                report = _Report(conv_id)
            report.add(*edit)
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if report:
        yield pa.RecordBatch.from_pylist([report.row()])


class _Report:
    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults: Counter[str] = Counter()
        self.illegal = self.cost = self.numbers = 0
        self.first = self.last = self.before = None
        self.audit: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, fault: str | None, original: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if self.before is not None and self.before + original[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = original[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
        if edit != DELETE:
            self.digest.update(f"{'\n' if self.begun else ''}{role}:{text}".encode())
            self.begun = True

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id,
            "gaps": self.last - self.first + 1 - self.numbers if self.numbers else 0,
            **{fault: self.faults[fault] for fault in (BLANK, DUPLICATE, TRUNCATED)},
            "illegal": self.illegal,
            "cost": self.cost,
            "audit": "".join(self.audit),
            "repaired_sha256": self.digest.hexdigest(),
        }


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row a conversation: its faults, the edits of :func:`repaired_turns` and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last, and
    ``illegal`` neighbours whose roles don't follow each other in a sound
    conversation. ``audit`` has the letter of every edit. The digest is SHA-256
    over ``role:text`` of the repaired turns, joined by line breaks.
    """
    return repaired_turns(turns).mapInArrow(_reported, REPORT_SCHEMA)
