"""Conversation repair against a search over all edits.

All turns here are made up for the tests, most of them damaged on purpose.
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from gradewise.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, block long, kind string"
BLANK = re.compile(r"[ \t-\r]*")


def expected(turns: list[tuple]) -> dict:
    """The least of all (cost, audit), with the text that each edit leaves."""
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    faults, seen = [], set()
    for _, _, role, text in turns:
        last = re.sub(r"[ \t-\r]+\Z", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(at: int, roles: str, inserted: int) -> tuple:
        found = []
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((0, "", ()))
        steps = [("I", 2, r, at, (r, "")) for r in ("user", "assistant")] if inserted < 3 else []
        if at < len(turns):
            _, _, role, text = turns[at]
            steps.append(("D", 3, "", at + 1, None))
            if faults[at] in ("", "truncated"):
                cut = faults[at] == "truncated"
                steps.append(("K", cut, role, at + 1, (role, text)))
                steps += [("R", 2 + cut, r, at + 1, (r, text)) for r in ("user", "assistant")]
        for letter, cost, role, to, line in steps:
            new = roles + (role[:1] or "-") * (line is not None)
            if re.fullmatch("(s?(ua)*u?)?", new):
                new = {"a": "ua", "u": "u"}.get(new[-1:], new)  # all that later turns depend on
                rest = best(to, new, inserted + 1 if letter == "I" else 0)
                if rest:
                    found.append((cost + rest[0], letter + rest[1], (line,) + rest[2]))
        return min(found, key=lambda f: f[:2], default=())

    cost, audit, lines = best(0, "", 0)
    numbers = {t for timed, t, _, _ in turns if timed}
    text = "\n".join(":".join(x) for x in lines if x)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(text.encode()).hexdigest()}


def conversations() -> dict[int, list[tuple]]:
    rng = random.Random(4)
    found = {}
    for conv in range(300):
        found[conv] = [(rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
                        rng.choice(["Yes.", "No!", "Why? \n", "cut off", "Hi", "", " \x0b", None, "\xa0", "More.", "Well."]))
                       for _ in range(rng.randint(1, 9))]
    found[1000] = [(i, "user" if i % 3 else "assistant", f"Made-up turn {i // 2}.") for i in range(400)]
    found[1001] = [(None, "user", "The same words.")] * 300
    found[1002] = [(i, "user", "The same words.") for i in range(100)]
    return found


@pytest.mark.parametrize("partitions", [1, 7])
def test_cheapest_edits(spark, partitions):
    turns = conversations()
    rows = [(c, *t, 0, None) for c, ts in turns.items() for t in ts]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = {r["conv_id"]: r.asDict() for r in repair_conversations(table).collect()}
    assert got.keys() == turns.keys()
    for conv, found in got.items():
        if conv < 1000:
            assert found == {"conv_id": conv} | expected(turns[conv]), turns[conv]
    assert got[1001]["audit"] == "K" + "D" * 299 + "I"
    assert got[1001]["duplicate"] == got[1001]["illegal"] == 299
    assert got[1002]["duplicate"] == 99 and got[1002]["cost"] == 299


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    turns = spark.createDataFrame([(1, 5, "user", "Hello.", 0, "")], SCHEMA)
    empty = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
             "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    got = {r["conv_id"]: r.asDict() for r in repair_conversations(turns, ids).collect()}
    assert got == {1: {"conv_id": 1} | expected([(5, "user", "Hello.")]), 2: {"conv_id": 2} | empty}
    assert repair_conversations(turns.limit(0)).collect() == []
    assert [r["audit"] for r in repair_conversations(turns.limit(0), ids).collect()] == ["", ""]
