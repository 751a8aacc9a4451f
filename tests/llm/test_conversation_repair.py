"""Conversation repair against a plain search over whole edit texts, on made-up conversations."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from skyscan.llm import conversation_repair
from skyscan.llm.common import prepare
from skyscan.llm.conversation_repair import COSTS, Histories, join_stretches, passages, repair_conversations


FOLLOW = ("u", "su", "au", "ua")  # roles after none or another


def _plain(turns):
    """``cost, audit, roles`` of the cheapest repair, by keeping every state's smallest ``cost, audit, roles`` as text."""
    insert = lambda found: {s: min(x for x in [found.get(s), *(
        (c + COSTS["I"], a + "I", r + s) for p, (c, a, r) in found.items() if s and p + s in FOLLOW)] if x)
        for s in ["", "s", "u", "a"] if s in found or any(s and p + s in FOLLOW for p in found)}
    best = {"": (0, "", "")}
    for t in turns:
        ways = defaultdict(list)
        for state, (cost, audit, roles) in insert(insert(best)).items():
            ways[state].append((cost + COSTS["D"], audit + "D", roles))
            for role in "sua" if t != "x" else "":
                if state + role in ("s", *FOLLOW) and (role == t.lower() or role != "s"):
                    ways[role].append((cost + (role != t.lower()) + 5 * t.isupper(), audit + ("K" if role == t.lower() else "R"), roles + role))
        best = {s: min(w) for s, w in ways.items()}
    return min(w for s, w in insert(insert(best)).items() if re.fullmatch("(s?(ua)+)?", w[2]))


def test_cheapest_edits(monkeypatch):
    rng = random.Random(1)
    for case in range(1500):
        if case == 750:  # inserted turns pay off only where they cost little
            monkeypatch.setitem(COSTS, "I", 1)
            passages.cache_clear()
        turns = "".join(rng.choices("suaoxSUAO", [2, 9, 9, 1, 2, 1, 2, 2, 1], k=rng.randint(1, 14)))
        cost, audit, _ = _plain(turns)
        assert join_stretches(iter([{s: passages(turns, s) for s in ("", "s", "u", "a")}])) == (cost, [("", audit)])
        cut = rng.randint(0, len(turns))
        parts = [p for p in (turns[:cut], turns[cut:]) if p]
        total, path = join_stretches({s: passages(p, s) for s in ("", "s", "u", "a")} for p in parts)
        assert (total, "".join(edits for _, edits in path)) == (cost, audit)
    passages.cache_clear()


def test_histories_compare_as_their_texts(monkeypatch):
    monkeypatch.setattr(conversation_repair, "_MODULUS", 7)  # so small that most hashes collide
    rng, histories = random.Random(2), Histories()
    level = {0: ""}
    for _ in range(60):
        level = {histories.add(node, step): text + step for node, text in rng.sample(sorted(level.items()), min(9, len(level)))
                 for step in rng.sample("KRD", 2)}
        for a in level:
            assert "".join(histories.steps(a)) == level[a]
            assert [b for b in level if histories.before(a, b)] == [b for b in level if level[a] < level[b]]


TURNS = "conv_id string, turn long, role string, text string, row string"


@pytest.mark.parametrize("stretch", [4096, 3])
def test_made_up_conversations(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    prepare(spark)
    rows = [("sound", i, r, t, "x") for i, (r, t) in enumerate([("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. \n")])]
    rows += [("faults", 9, "assistant", "Fine.", None), ("faults", 2, "user", "How are you?", None), ("faults", 2, "user", "How are you?", None),
             ("faults", 4, "user", " \t", None), ("faults", None, "system", "Cut o", None), ("faults", 5, "tool", "4.", None)]
    rows += [(None, None, None, None, None), (None, 1, "user", None, None), ("none", 1, "assistant", "Alone.", None)]
    long = [("long", i, "user" if i % 3 else "assistant", f"Turn {i}.", None) for i in range(50)]
    reports, repaired = repair_conversations(spark.createDataFrame(rows + long, TURNS))
    got = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    plain = _plain("".join("u" if i % 3 else "a" for i in range(50)))
    assert got.pop("long") == (0, 0, 0, 0, sum(i % 3 == 1 for i in range(49)), *plain[:2])
    assert got == {"sound": (0, 0, 0, 0, 0, 0, "KKK"), "faults": (4, 1, 1, 1, 4, 8, "DKDDDK"), None: (0, 2, 0, 0, 1, 4, "DD"),
                   "none": (0, 0, 0, 0, 0, 2, "D")}
    turns = defaultdict(list)
    for r in repaired.orderBy("turn", "row", "place").collect():
        turns[r.conv_id].append((r.role, r.text))
    assert "".join(role[0] for role, _ in turns.pop("long")) == plain[2]
    assert turns == {"sound": [r[2:4] for r in rows[:3]], "faults": [("user", "How are you?"), ("assistant", "Fine.")]}
    reports, repaired = repair_conversations(spark.createDataFrame([], TURNS))
    assert reports.isEmpty() and repaired.isEmpty()
