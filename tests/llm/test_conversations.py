"""Conversation repair. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from tillflow.llm import conversations
from tillflow.llm.conversations import FOLLOWS, Repair, cheapest

SCHEMA = "conv_id long, turn long, role string, text string, at string, cost string"


def best_by_table(roles: str, faults: str) -> tuple[int, str]:
    """The cheapest edits by dynamic programming from the last turn back."""
    after = {"": (0, ""), "a": (0, ""), "u": (2, "I"), "s": (4, "II")}
    for role, fault in zip(reversed(roles), reversed(faults)):
        here = {}
        for last, follows in FOLLOWS.items():
            ways, extra = [(3, "D", last)], int(fault == "t")
            if fault != "x":
                ways.append((2 + extra, "R", follows))
                if role == follows or role == "s" and not last:
                    ways.append((extra, "K", role))
            here[last] = min((cost + after[to][0], edit + after[to][1]) for cost, edit, to in ways)
        for _ in range(3):
            here = {last: min(here[last], (2 + here[to][0], "I" + here[to][1])) for last, to in FOLLOWS.items()}
        after = here
    return after[""]


def test_search_in_blocks_finds_the_cheapest_edits():
    for seed in range(300):
        rng = random.Random(seed)
        n = rng.choice([1, 3, 8, 16, 17, 40, 70])
        roles, faults = "".join(rng.choices("uas-", [5, 5, 1, 1], k=n)), "".join(rng.choices(".tx", [6, 2, 2], k=n))
        repair = Repair()
        for at in range(0, n, conversations.BLOCK):
            to = at + conversations.BLOCK
            repair.add(roles[at:to], faults[at:to], last=to >= n)
        assert repair.result() == best_by_table(roles, faults), (roles, faults)
        if n <= 8:
            assert cheapest(roles, faults, "", None) == repair.result()


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Tea?"), (1, 2, "assistant", "Yes."), (1, 4, "assistant", "Yes."), (1, 5, "user", "And"),
            (2, None, "user", None), (2, 3, None, "What?"), (None, 1, "user", "Hi!"), (3, 1, "user", "Cake?"), (3, 1, "user", "Cake?")]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    turns, report = conversations.repair(table)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (1, 0, 1, 1, 1, 6, "KKKDD"), 2: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 2, "KI"), 3: (0, 0, 1, 0, 1, 5, "KDI")}
    lines = [f"{r.role}:{r.text}" for r in turns.where("conv_id = 1").orderBy("at", "step").collect()]
    assert lines == ["system:Be kind.", "user:Tea?", "assistant:Yes."]
    whole = {r.conv_id: r for r in conversations.repair_report(table, table.union(table.selectExpr("77L", *table.columns[1:]))).collect()}
    assert whole[1].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest() and len(whole) == 5
    assert tuple(whole[77])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert conversations.repair_report(table.where("false"), table.where("false")).count() == 0


def test_a_conversation_of_many_turns(spark):
    n = 25_000
    table = spark.range(n).selectExpr("5L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "CONCAT(id, '.') AS text")
    row = conversations.repair_report(table.repartition(4), table).first()
    lines = "\n".join(f"{'assistant' if i % 2 else 'user'}:{i}." for i in range(n))
    assert (row.cost, row.audit, row.repaired_sha256) == (0, "K" * n, hashlib.sha256(lines.encode()).hexdigest())
