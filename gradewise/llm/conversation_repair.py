"""Cheapest repair of conversations whose turns are damaged.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn.  Turns can be kept, given another role, deleted or inserted, each at a cost; blank and
repeated turns must go.  The cheapest edits come from a dynamic program over four states:
nothing said yet, and the last turn being the system's, the user's or the assistant's.

The program is checkpointed.  Turns are sorted over the whole cluster and cut into blocks of
about the square root of their number.  A block is summed up as the costs between its ends;
going backward over those sums gives the costs to the end at every block border, and only
these are stored.  Going forward, each block's costs are worked out again from its border,
and the edits are read off.  Only this last step takes a long conversation in order, as its
hash has to, and it holds one block at a time.

Defined cases: a null role or text is one blank; rows without a conversation id are left out;
null turn numbers come first and rows of one turn number are ordered by role and text;
an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import count, groupby
from math import inf, isqrt

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.tables import keep

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
BLOCK_BYTES = 32 << 20

START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEXT = (USER, USER, ASSISTANT, USER)  # the role that an inserted or renamed turn gets after each state
AT_END = (0, 2 * INSERT, INSERT, 0)
SOUND = {"su", "ua", "au"}

_BLOCK = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("block", pa.int64()), ("kinds", pa.string()),
                    ("turns", pa.list_(pa.int64())), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())),
                    ("copies", pa.list_(pa.int64())), ("costs", pa.list_(pa.float64()))])
_BORDER = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("after", pa.list_(pa.float64()))])
_REPAIR = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int64()): "array<long>",
             pa.list_(pa.string()): "array<string>", pa.list_(pa.float64()): "array<double>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


@cache
def _edits(kind: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """Edits of one turn as (initial, cost, state after it), in the order of their initials.

    ``kind`` is ``x`` for a turn that must go, else its role's initial, in upper case if the
    turn is cut off.
    """
    found = [("D", DELETE, state)]
    if kind != "x":
        cut, role = CUT_OFF * kind.isupper(), kind.lower()
        if role == "s" and state == START:
            found.append(("K", cut, SYSTEM))
        elif role == "ua"[NEXT[state] == ASSISTANT]:
            found.append(("K", cut, NEXT[state]))
        found.append(("R", REROLE + cut, NEXT[state]))
    return tuple(found)


@cache
def _before(kind: str, after: tuple[float, ...]) -> tuple[tuple[float, ...], float]:
    """Costs to the end before a turn, given those after it: least ones as 0, and what was taken off."""
    costs = [min(cost + after[to] for _, cost, to in _edits(kind, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    least = min(costs)
    return tuple(c - least if least < inf else inf for c in costs), least if least < inf else 0


@cache
def _step(kind: str, after: tuple[float, ...], state: int) -> tuple[str, int, int]:
    """The cheapest edits from ``state`` over one turn, least initials first: (initials, cost, state)."""
    options = [(letter, cost, to, cost + after[to]) for letter, cost, to in _edits(kind, state)]
    costs, taken = _before(kind, after)
    best = costs[state] + taken
    options.append(("I", INSERT, NEXT[state], INSERT + costs[NEXT[state]] + taken))
    letter, cost, to, _ = min(o for o in options if o[3] == best)
    if letter != "I":
        return letter, cost, to
    rest = _step(kind, after, to)
    return "I" + rest[0], INSERT + rest[1], rest[2]


def _between(kinds: str) -> list[float]:
    """Least costs from each state before the turns to each state after them."""
    found = []
    for end in range(4):
        costs, total = tuple(0 if s == end else inf for s in range(4)), 0
        for kind in reversed(kinds):
            costs, taken = _before(kind, costs)
            total += taken
        found.append([c + total for c in costs])
    return [float(found[end][state]) for state in range(4) for end in range(4)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from batch.slice(at, 256).to_pylist()


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), count()

        def block(rows: list[dict]) -> pa.RecordBatch:
            kinds = "".join(r["kind"] for r in rows)
            return pa.RecordBatch.from_pylist([{
                "conv_id": rows[0]["conv_id"], "part": part, "block": next(number), "kinds": kinds, "costs": _between(kinds),
                "turns": [r["turn"] if r["timed"] else None for r in rows], "roles": [r["role"] for r in rows],
                "texts": [r["text"] for r in rows], "copies": [r["copies"] for r in rows]}], schema=_BLOCK)

        for _, turns in groupby(_rows(batches), lambda r: r["conv_id"]):
            rows, size = [], 0
            for row in turns:
                if rows and (len(rows) == length or size > BLOCK_BYTES):
                    yield block(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["text"])
            yield block(rows)
    return cut


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs to the end after each block; blocks come last first."""
    for _, blocks in groupby(_rows(batches), lambda r: r["conv_id"]):
        after = list(AT_END)
        for b in blocks:
            yield pa.RecordBatch.from_pylist([{"part": b["part"], "block": b["block"], "after": after}], schema=_BORDER)
            before = [min(b["costs"][4 * s + e] + after[e] for e in range(4)) for s in range(4)]
            after = [c - min(before) for c in before]


class _Repair:
    """One conversation, block by block."""

    def __init__(self) -> None:
        self.state, self.cost, self.audit, self.hash, self.lines = START, 0, [], hashlib.sha256(), 0
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.last = self.role = None

    def _line(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) * (self.lines > 0)}{role}:{text}".encode())
        self.lines += 1

    def _faults(self, kind: str, turn: int | None, role: str, text: str, copies: int) -> None:
        if not text.strip(SPACE):
            self.blank += copies
        else:
            self.duplicate += copies - (kind != "x")
            self.truncated += kind != "x" and kind.isupper()
        if self.role is not None:
            self.illegal += self.role + role[:1] not in SOUND
        self.illegal += copies - 1
        self.role = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def add(self, block: dict) -> None:
        after = tuple(block["after"])
        afters = []
        for kind in reversed(block["kinds"]):
            afters.append(after)
            after = _before(kind, after)[0]
        for kind, turn, role, text, copies in zip(*(block[c] for c in ("kinds", "turns", "roles", "texts", "copies"))):
            self._faults(kind, turn, role, text, copies)
            letters, cost, to = _step(kind, afters.pop(), self.state)
            self.cost += cost + DELETE * (copies - 1)
            self.audit.append(letters + "D" * (copies - 1))
            for letter in letters:
                if letter == "K":
                    self._line(role, text)
                elif letter != "D":
                    self.state = NEXT[self.state]
                    self._line(NAMES[self.state], text if letter == "R" else "")
            self.state = to

    def result(self) -> dict:
        while AT_END[self.state]:
            self.state = NEXT[self.state]
            self.audit.append("I")
            self.cost += INSERT
            self._line(NAMES[self.state], "")
        return {"gaps": self.last - self.first + 1 - self.numbers if self.numbers else 0, "blank": self.blank,
                "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, blocks in groupby(_rows(batches), lambda r: r["conv_id"]):
        repair = _Repair()
        for block in blocks:
            repair.add(block)
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id} | repair.result()], schema=_REPAIR)


def _kinds(turns: DataFrame) -> DataFrame:
    """Different turns with their number of copies and their kind (see ``_edits``).

    A repeated text is told from its first use by a join on the whole turn, so that a text
    that fills a conversation doesn't end in one task.
    """
    keys = ["conv_id", "timed", "turn", "role", "digest"]
    different = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").isNotNull().alias("timed"),
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.md5("text")).groupBy(*keys).agg(
        F.first("text").alias("text"), F.count("*").alias("copies"))
    first = different.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("timed", "turn")).alias("at")).select(
        "conv_id", "at.*", "role", "digest", F.lit(True).alias("new"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.lower(F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o"))
    return different.join(first, keys, "left").withColumn(
        "kind", F.when((end == "") | F.col("new").isNull(), "x").when(end.isin(".", "!", "?"), initial).otherwise(
            F.upper(initial))).drop("digest", "new")


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and hash of the repaired text of every conversation.

    ``turns`` has the columns ``conv_id, turn, role, text``.  Conversations of ``ids`` (a table
    with ``conv_id``) that have no turn left are returned as empty ones.
    ``audit`` has one letter per edit: keep, rename (R), delete, insert.
    """
    order = ["conv_id", "timed", "turn", "role"]
    length = isqrt(turns.count()) + 1
    blocks = keep(_kinds(turns).repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
                  .mapInArrow(_cut(length), _ddl(_BLOCK)), "conversation-blocks")
    borders = keep(blocks.select("conv_id", "part", "block", "costs").repartition("conv_id")
                   .sortWithinPartitions("conv_id", F.desc("part"), F.desc("block"))
                   .mapInArrow(_borders, _ddl(_BORDER)), "conversation-borders")
    repaired = (blocks.drop("costs").join(borders, ["part", "block"]).repartition("conv_id")
                .sortWithinPartitions("conv_id", "part", "block").mapInArrow(_forward, _ddl(_REPAIR)))
    if ids is None:
        return repaired
    none = _Repair().result()
    every = ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return every.join(repaired, "conv_id", "left").fillna(none)
