"""Conversation repair against a search over all edits, on small made-up chats."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

from linkstats.llm.conversations import Repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest(rows):
    """The least (cost, letters) over all edits, tried one by one."""

    @lru_cache(None)
    def ways(i, roles, inserts):
        out = [(0, "", roles)] if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles) else []
        if not re.fullmatch("s?(ua)*u?", roles):
            return []
        if inserts:
            out += [(c + 3, "I" + e, r) for role in "ua" for c, e, r in ways(i, roles + role, inserts - 1)]
        if i < len(rows):
            initial, fault = rows[i]
            out += [(c + 4, "D" + e, r) for c, e, r in ways(i + 1, roles, 2)]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                out += [(c + more, "K" + e, r) for c, e, r in ways(i + 1, roles + initial, 2)]
                out += [(c + more + 3, "R" + e, r) for role in "ua" for c, e, r in ways(i + 1, roles + role, 2)]
        return [min(out)] if out else []

    return ways(0, "", 2)[0]


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(5)
    for _ in range(1500):
        rows = [(rng.choice("suuaax"), rng.choice([None, None, None, "truncated", "blank"])) for _ in range(rng.randint(0, 7))]
        repair = Repair()
        edits = [e for initial, fault in rows for e in repair.add({"role": initial, "fault": fault})] + list(repair.finish())
        assert (repair.cost, "".join(e[0] for e in edits)) == cheapest(tuple(rows))[:2], rows


def test_settled_edits_leave_early():
    repair, held = Repair(), 0
    for i in range(10_000):
        held += 1 - sum(e[2] is not None for e in repair.add({"role": "ua"[i % 2], "fault": None}))
        assert held < 10


def test_report_on_odd_conversations(spark):
    # Chat turns made up for the test.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hello!"), (2, "assistant", "Hello!"), (5, "user", "cut off")],
        2: [(None, None, None), (None, "assistant", "Yes."), (3, "tool", "ran. \n")],
        3: [(7, "user", " \t")],
        4: [(0, "user", "Line one.\nLine two."), (1, "user", "Again."), (2, "assistant", "Fine.")],
        None: [(0, "user", "Who?")],
    }
    rows = [(c, t, r, x, "extra") for c, turns in chats.items() for t, r, x in turns]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(docs).collect()}
    assert {c: r[:7] for c, r in got.items()} == {
        1: (2, 0, 1, 1, 1, 8, "KKKDD"),
        2: (0, 1, 0, 0, 2, 10, "DRR"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 1, 3, "KIKK"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert got[3][7] == hashlib.sha256(b"").hexdigest()
    steps = defaultdict(list)
    for e in sorted(repair_conversations(docs).collect(), key=lambda e: (e.conv_id or 0, e.step)):
        steps[e.conv_id].append(e)
    for c, edits in steps.items():
        assert "".join(e.edit for e in edits) == got[c][6]
        kept = "\n".join(f"{e.role}:{e.text}" for e in edits if e.edit != "D")
        assert hashlib.sha256(kept.encode()).hexdigest() == got[c][7]
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in edits if e.edit != "D"))
    assert repair_report(docs.limit(0)).count() == repair_conversations(docs.limit(0)).count() == 0
