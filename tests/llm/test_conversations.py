"""Repaired conversations against an exhaustive search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from orderlake.llm.conversations import Repair, fault_of, repair_turns, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """(cost, audit, repaired lines) by trying every edit of every turn and up to two insertions at every place."""
    inserts = [(), ("user",), ("assistant",), *product(("user", "assistant"), repeat=2)] if len(rows) < 3 else [
        (), ("user",), ("assistant",)]
    ways = []
    for role, text, fault in rows:
        must_go = fault in ("blank", "duplicate")
        stay = [] if must_go else [(c + 5 * (fault == "truncated"), e, r) for c, e, r in (
            (0, "K", role), (1, "R", "user"), (1, "R", "assistant"))]
        ways.append([(2, "D", None), *stay])
    best = None
    for added in product(inserts, repeat=len(rows) + 1):
        for chosen in product(*ways):
            cost, audit, lines = 0, "", []
            for i in range(len(rows) + 1):
                for role in added[i]:
                    cost, audit, lines = cost + 5, audit + "I", [*lines, (role, "")]
                if i < len(rows):
                    c, edit, role = chosen[i]
                    cost, audit = cost + c, audit + edit
                    if role is not None:
                        lines = [*lines, (role, rows[i][1])]
            if (best is None or (cost, audit) < best[:2]) and all(r for r, _ in lines) and SOUND.fullmatch(
                    "".join(r[0] for r, _ in lines)):
                best = cost, audit, lines
    return best


def conversations():
    rnd = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Fine. \t"]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", " ", ""]
    made = {i: [(rnd.choice([None, 0, 1, 2, 5]), rnd.choice(roles), rnd.choice(texts)) for _ in range(i % 5)] for i in range(70)}
    made[100] = [(0, None, None)]
    made[101] = [(t, "user" if t % 2 else "assistant", "Ünï 😀.") for t in (3, 4)]
    made[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    return made


def test_repairs_equal_exhaustive_search(spark):
    made = conversations()
    rows = [(c, *turn, "x") for c, turns in made.items() for turn in turns]
    random.Random(1).shuffle(rows)
    got = {r["conversation"]: r for r in summarize_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()}
    assert set(got) == {c for c, turns in made.items() if turns}
    for c, r in got.items():
        turns = sorted(((t, " " if role is None else role, " " if text is None else text) for t, role, text in made[c]),
                       key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
        seen, checked = set(), []
        for _, role, text in turns:
            checked.append((role, text, fault_of(text, (role, text) in seen)))
            seen.add((role, text))
        cost, audit, lines = cheapest(checked)
        assert (r["cost"], r["audit"]) == (cost, audit), (c, checked)
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in lines).encode()).hexdigest()
        numbers = [t for t, _, _ in turns if t is not None]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [r[k] for k in ("blank", "duplicate", "truncated")] == [
            sum(f == k for _, _, f in checked) for k in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _, _ in checked]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_repaired_turns_carry_texts(spark):
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "user", "Hi.", ""), (1, 2, "tool", "Answer.", ""), (1, 3, "user", "More?", "")]
    got = [(r["edit"], r["role"], r["text"]) for r in repair_turns(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [("K", "user", "Hi."), ("D", None, None), ("D", None, None), ("R", "assistant", "More?")]


def test_no_conversations(spark):
    assert summarize_repairs(repair_turns(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("roles", ["ua", "uaua" * 10 + "uu"])
def test_undecided_turns_stay_few(roles):
    """However long a conversation is, only turns whose repair is open are held."""
    repair, longest = Repair(), 0
    for i in range(3000):
        list(repair.add(roles[i % len(roles)], None, (i, "", None, "")))
        depth = 0
        for _, _, node in repair.survivors.values():
            steps = 0
            while node is not repair.root:
                node, steps = node.parent, steps + 1
            depth = max(depth, steps)
        longest = max(longest, depth)
    assert longest < 60
