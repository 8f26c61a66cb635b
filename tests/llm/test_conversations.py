"""Conversation repair against a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from millrace.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SPACES = " \t\n\x0b\f\r"


def fault_of(role, text, earlier):
    shown = text.strip(SPACES)
    return 1 if not shown else 2 if (role, text) in earlier else 3 if shown[-1] not in ".!?" else 0


def cheapest(turns):
    """(cost, audit, lines) by trying every edit of every turn and up to two insertions in each gap."""
    earlier, options = set(), []
    for role, text in turns:
        fault = fault_of(role, text, earlier)
        earlier.add((role, text))
        extra = fault == 3
        kept = [(extra, "K", [(role, text)]), *((2 + extra, "R", [(r, text)]) for r in ("user", "assistant"))]
        options.append([(3, "D", []), *([] if fault in (1, 2) else kept)])
    gap = [(2 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    slots = [gap, *itertools.chain.from_iterable((o, gap) for o in options)]
    best = None
    for choice in itertools.product(*slots):
        lines = [line for _, _, part in choice for line in part]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in lines)):
            found = (sum(c for c, _, _ in choice), "".join(a for _, a, _ in choice), "\n".join(f"{r}:{t}" for r, t in lines))
            best = min(best or found, found)
    return best


def summary(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    turns = [(" " if r is None else r, " " if t is None else t) for _, r, t in rows]
    faults = [fault_of(*turn, set(turns[:i])) for i, turn in enumerate(turns)]
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *(faults.count(k) for k in (1, 2, 3)), illegal, turns


def test_repair_matches_a_search_through_all_edits(spark):
    pick = random.Random(2)
    cases = {None: [(None, None, None), (3, "user", "Yes."), (3, "user", "Yes.")], 500: [(1, "", "Yes.")]}
    for conv in range(120):
        cases[conv] = [
            (pick.choice([None, 0, 1, 2, 3, 7]), pick.choice(["user", "assistant", "system", "tool", None]), pick.choice(["Yes.", "No!\n", "well", "", " ", None]))
            for _ in range(pick.randint(1, 2 + (conv < 12)))
        ]
    table = spark.createDataFrame([(c, *row) for c, rows in cases.items() for row in rows], SCHEMA).withColumn("cost", F.lit("clash"))
    repaired = conversations.repair_conversations(table.repartition(3))
    found = {r.conv_id: r for r in conversations.conversation_digests(repaired).collect()}
    assert found.keys() == cases.keys()
    for conv, rows in cases.items():
        r, (*counts, turns) = found[conv], summary(rows)
        cost, audit, text = cheapest(turns)
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == tuple(counts)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_conversation_over_many_parts_equals_one_part(spark):
    pick = random.Random(7)
    rows = [(1, i // 2, pick.choice(["user", "assistant", "system"]), pick.choice(["Go on.", f"Number {i}.", f"cut {i}", ""])) for i in range(900)]
    table = spark.createDataFrame(rows + [(2, 5, "user", "Same.")] * 700, SCHEMA)
    once, parts = (conversations.repair_conversations(table, part_turns=n) for n in (10_000, 50))
    assert parts.where("conv_id = 1").count() > 10
    digests = [sorted(conversations.conversation_digests(r).collect()) for r in (once, parts)]
    assert digests[0] == digests[1] and digests[0][1].duplicate == 699


@pytest.mark.parametrize("n", [0, 1, 50, 2000])
def test_edits_of_good_conversations_are_all_kept(n):
    codes = bytes(conversations._code(role, 0) for role in ["user", "assistant"] * n)
    assert conversations.tight_edits(codes) == (0, "K" * 2 * n)


def test_empty_table(spark):
    assert conversations.conversation_digests(conversations.repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
