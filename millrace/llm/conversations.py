"""Repair of conversations: the cheapest edits after which the roles take turns.

A repaired conversation is empty, or a question and an answer one or more times, with an optional system turn
first. Keeping a turn is free, giving it another role costs 2, deleting it 3 and inserting an empty turn 2; a
cut-off turn that stays costs 1 more. Blank and repeated turns have to go. Of equally cheap edits those with
the least initials win (D, I, K, R).

Rows are sorted over all tasks, so a long conversation spans several. Each task packs its rows into parts.
A conversation that lies inside one task is repaired there. Of the others only one byte a turn is brought
together, to find the edits, which then go back to the parts.
"""

from __future__ import annotations

import hashlib
import math
from itertools import groupby
from typing import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.storage import stored
from millrace.llm.text import SPACE
from millrace.session import ship_package

#: Turns and characters of a part. A conversation with more has several parts.
PART_TURNS, PART_CHARS = 10_000, 4_000_000
_NO_FAULT, _BLANK, _DUPLICATE, _TRUNCATED = range(4)
#: States: nothing yet, after the system turn, after a question, after an answer. The last two hold what each
#: state needs next if it isn't a system turn, as the state that follows and the role.
_KEEP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_NEXT = (2, 2, 3, 2)
_ROLE = ("user", "user", "assistant", "user")
_AT_END = (0, 4, 2, 0)
_INITIALS = " sua"
_MANY = 1 << 60

_ROW = "conv_id {id}, part long, whole boolean, turns struct<first: long, last: long, count: long>, codes binary"
_PART = _ROW + ", roles array<string>, texts array<string>"
_VERDICT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
_EDITS = "conv_id {id}, part long, state int, audit string, " + _VERDICT
_REPAIRED = "conv_id {id}, part long, whole boolean, audit string, repaired string, " + _VERDICT


def _code(role: str, fault: int) -> int:
    return max(_INITIALS.find(role[:1] or " "), 0) * 4 + fault


def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from each state on, ahead of a turn, given those behind it."""
    initial, fault = _INITIALS[code >> 2], code & 3
    costs = [3 + c for c in after]
    if fault in (_NO_FAULT, _TRUNCATED):
        extra = int(fault == _TRUNCATED)
        for state in range(4):
            kept = after[_KEEP[state, initial]] if (state, initial) in _KEEP else _MANY
            costs[state] = min(costs[state], extra + kept, extra + 2 + after[_NEXT[state]])
    for _ in range(2):  # two insertions in a row at most: more would only repeat a state
        costs = [min(c, 2 + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def tight_edits(codes: bytes) -> tuple[int, str]:
    """The least cost, and the edits' initials in order.

    Costs are kept at about the square root of all turns only. The walk from the start computes those in
    between again, one block at a time.
    """
    block = math.isqrt(len(codes)) + 1
    marks = {len(codes): _AT_END}
    costs = _AT_END
    for i in range(len(codes) - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % block == 0:
            marks[i] = costs
    edits, state = [], 0
    for start in range(0, len(codes), block):
        end = min(start + block, len(codes))
        near = [marks[end]]
        for code in reversed(codes[start:end]):
            near.append(_before(code, near[-1]))
        for code in codes[start:end]:
            here, after = near.pop(), near[-1]
            while here[state] != 3 + after[state] and here[state] == 2 + here[_NEXT[state]]:
                edits.append("I")
                state = _NEXT[state]
            initial, extra = _INITIALS[code >> 2], int(code & 3 == _TRUNCATED)
            if here[state] == 3 + after[state]:
                edits.append("D")
            elif (state, initial) in _KEEP and here[state] == extra + after[_KEEP[state, initial]]:
                edits.append("K")
                state = _KEEP[state, initial]
            else:
                edits.append("R")
                state = _NEXT[state]
    while _AT_END[state]:
        edits.append("I")
        state = _NEXT[state]
    return costs[0], "".join(edits)


def _verdict(parts: list[tuple[dict | None, bytes]]) -> tuple[dict[str, int], str]:
    """Counts, cost and edits of a conversation from its parts' turn numbers and codes."""
    codes = b"".join(c for _, c in parts)
    numbered = [t for t, _ in parts if t["count"]]
    gaps = 0
    if numbered:
        shared = sum(a["last"] == b["first"] for a, b in zip(numbered, numbered[1:]))
        gaps = numbered[-1]["last"] - numbered[0]["first"] + 1 - sum(t["count"] for t in numbered) + shared
    faults = [c & 3 for c in codes]
    initials = "".join(_INITIALS[c >> 2] for c in codes)
    cost, audit = tight_edits(codes)
    return {
        "gaps": gaps, "blank": faults.count(_BLANK), "duplicate": faults.count(_DUPLICATE), "truncated": faults.count(_TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost,
    }, audit


def _apply(audit: str, state: int, roles: Iterable[str], texts: Iterable[str]) -> tuple[str, int]:
    """The lines ``role:text`` that the edits leave of some turns, and the state behind them."""
    lines, turns = [], zip(roles, texts)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        lines.append(f"{role if edit == 'K' else _ROLE[state]}:{text}")
        state = _KEEP[state, role[0]] if edit == "K" else _NEXT[state]
    return "\n".join(lines), state


def _records(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row.get("repaired") or "") + sum(map(len, row.get("texts") or ()))
        if size > PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _combine_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows as one row with their number, so that many copies are no load on one task."""
    for batch in batches:
        keys = ["conv_id", "turn", "role", "text"]
        found = pa.Table.from_batches([batch]).group_by(keys).aggregate([("copies", "sum")])
        yield from found.rename_columns([*keys, "copies"]).to_batches()


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Sorted turns one at a time as (conv_id, turn, role, text, fault)."""
    last = None
    for batch in batches:
        for *row, copies, again, cut in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "copies", "again", "cut"))):
            fault = _BLANK if cut is None else _DUPLICATE if again or row == last else _TRUNCATED if cut else _NO_FAULT
            yield (*row, fault)
            for _ in range(copies - 1):
                yield (*row, _BLANK if fault == _BLANK else _DUPLICATE)
            last = row


def _pack(batches: Iterable[pa.RecordBatch], part_turns: int) -> Iterator[dict]:
    """Parts of conversations from a task's sorted turns. Only the first and last conversation may go on elsewhere."""
    place = TaskContext.get().partitionId() << 32
    held = None
    for number, (conv_id, turns) in enumerate(groupby(_turns(batches), key=lambda t: t[0])):
        if held:
            yield held
        whole, held = number > 0, None
        for _, turn, role, text, fault in turns:
            if held and (len(held["codes"]) >= part_turns or held["size"] > PART_CHARS):
                whole = False
                yield held | {"whole": False}
                held = None
            if held is None:
                held = {"conv_id": conv_id, "part": place, "whole": whole, "codes": bytearray(), "roles": [], "texts": [], "size": 0,
                        "turns": {"first": turn, "last": turn, "count": 0}}
                place += 1
            numbers = held["turns"]
            if turn is not None and (not numbers["count"] or turn != numbers["last"]):
                held["turns"] = {"first": turn if not numbers["count"] else numbers["first"], "last": turn, "count": numbers["count"] + 1}
            held["codes"].append(_code(role, fault))
            held["roles"].append(role)
            held["texts"].append(text)
            held["size"] += len(text)
    if held:
        yield held | {"whole": False}


def repair_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Repaired conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with what was wrong.

    Turns follow their number (NULL first), then role and text. Returns ``conv_id``, ``part``, ``whole``,
    ``audit`` (the edits' initials), ``repaired`` (lines ``role:text``) and the counts ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate`` (role and text stood earlier), ``truncated`` (no end of a sentence), ``illegal``
    (neighbouring roles that don't alternate) and ``cost``. A turn counts as its first fault only. A
    conversation that spans tasks, or has more than ``part_turns`` turns, has several rows, in the order of
    ``part`` and not ``whole``. Its first one has the counts. A NULL role or text counts as one space, rows without ``conv_id`` are one conversation,
    an empty table gives an empty result, and other columns are ignored.
    """
    spark = turns.sparkSession
    ship_package(spark)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    space = F.lit(" ")
    plain = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))

    order = F.struct(F.col("turn").isNotNull().alias("given"), "turn")
    key = F.sha2(F.concat("role", F.lit("\n"), "text"), 256)
    seen = plain.groupBy("conv_id", key.alias("key")).agg(F.min(order).alias("first"), F.max(order).alias("last"))
    repeated = stored(seen.where("first < last").select(F.col("conv_id").alias("_conv"), F.col("key").alias("_key"), "first"))

    row = f"conv_id {id_type}, turn long, role string, text string, copies long"
    counted = plain.withColumn("copies", F.lit(1).cast("long")).mapInArrow(_combine_copies, row)
    marked = counted.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (key == F.col("_key")), "left")
    shown = F.rtrim("text", F.lit(SPACE))
    cut = F.when(shown != "", ~F.substring(shown, -1, 1).isin(".", "!", "?"))
    ready = marked.select("conv_id", "turn", "role", "text", "copies", F.coalesce(order > F.col("first"), F.lit(False)).alias("again"), cut.alias("cut"))
    keys = ["conv_id", "turn", "role", "text"]
    part, edits, done = (s.format(id=id_type) for s in (_PART, _EDITS, _REPAIRED))
    arrow = {s: spark.createDataFrame([], s).toArrow().schema for s in (part, edits, done)}

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _records(({**p, "codes": bytes(p["codes"])} for p in _pack(batches, part_turns)), arrow[part])

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for p in (p for batch in batches for p in batch.to_pylist()):
                counts, audit = _verdict([(p["turns"], p["codes"])])
                yield {**p, **counts, "audit": audit, "repaired": _apply(audit, 0, p["roles"], p["texts"])[0]}

        return _records(rows(), arrow[done])

    def plan(table: pa.Table) -> pa.Table:
        """Edits of one conversation, dealt to its parts; insertions go ahead of the next turn."""
        parts = table.sort_by("part").to_pylist()
        counts, audit = _verdict([(p["turns"], p["codes"]) for p in parts])
        found, at, state = [], 0, 0
        for p in parts:
            start, left = at, len(p["codes"])
            while left or p is parts[-1] and at < len(audit):
                left -= audit[at] != "I"
                at += 1
            found.append({"conv_id": p["conv_id"], "part": p["part"], "state": state, "audit": audit[start:at], **(counts if p is parts[0] else {})})
            names = [{"s": "system", "u": "user", "a": "assistant"}.get(_INITIALS[c >> 2], " ") for c in p["codes"]]
            state = _apply(audit[start:at], state, names, [""] * len(names))[1]
        return pa.Table.from_pylist(found, arrow[edits])

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (p for batch in batches for p in batch.to_pylist())
        return _records(({**p, "repaired": _apply(p["audit"], p["state"], p["roles"], p["texts"])[0]} for p in rows), arrow[done])

    parts = stored(ready.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(pack, part))
    split = parts.where("not whole")
    planned = split.select("conv_id", "part", "turns", "codes").groupBy("conv_id").applyInArrow(plan, edits)
    joined = split.select("part", "whole", "roles", "texts").join(planned, "part")
    whole, spanning = parts.where("whole").mapInArrow(repair, done), joined.mapInArrow(render, done)
    return whole.withColumn("whole", F.lit(True)).union(spanning.withColumn("whole", F.lit(False)))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, with a SHA-256 of the repaired text in place of the text.

    The parts of a conversation are read in order, one at a time.
    """
    sums = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = ["conv_id", *sums, "audit", "repaired_sha256"]
    whole = repaired.where("whole").withColumn("repaired_sha256", F.sha2("repaired", 256)).select(*columns)
    schema = whole.schema
    names = whole.limit(0).toArrow().schema

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, parts in groupby(rows, key=lambda row: row["conv_id"]):
            first, audit, sha, begun = None, [], hashlib.sha256(), False
            for part in parts:
                first = first or {c: part[c] for c in ("conv_id", *sums)}
                audit.append(part["audit"])
                if part["repaired"]:
                    sha.update(("\n" if begun else "").encode() + part["repaired"].encode())
                    begun = True
            yield pa.RecordBatch.from_pylist([{**first, "audit": "".join(audit), "repaired_sha256": sha.hexdigest()}], names)

    ordered = repaired.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.union(ordered.mapInArrow(digest, schema))
