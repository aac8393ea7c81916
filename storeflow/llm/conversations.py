"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has the roles ``system`` (at most once, first) and then ``user`` and ``assistant``
in turn, and ends with the assistant. Faulty turns are kept at a price, given another role or deleted,
and missing turns are inserted. Among the cheapest repairs, the one whose audit comes first in the
alphabet is taken; an audit has a letter for every edit: K keep, R rerole, D delete, I insert.

Costs and audits are built from the last turn to the first, one for each role that may come next.
Audits are linked lists that share their ends. Each knows the edits 1, 2, 4, ... places on and a
rolling hash of those in between, so the first difference of two equally cheap audits is found in a
logarithmic number of steps. Blocks with equal hashes are compared once by their halves, so a
collision never passes for equality.

A conversation may be long: its turns lie in as many tasks as the sort deals them to, in sections of
at most ``SECTION`` turns. Each section is solved for every role that may come before and after it, and
the solutions are then put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.session import shared_dir

SECTION = 4096
RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: What the conversation holds so far: nothing, the system's turn, or turns up to a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The states in which a conversation may end.
SOUND = (START, ASSISTANT)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Initials of roles that may follow each other.
SEQUENCES = ("su", "ua", "au")
#: What an inserted or retyped turn leads to from each state.
NEXT = (USER, USER, ASSISTANT, USER)
SPACE = " \t\n\x0b\x0c\r"
MODULUS = (1 << 61) - 1
#: 0x1F3D5B79 to the power 1, 2, 4, ...: a block's hash is that of its first half times one of these, plus the second's.
POWERS = [pow(0x1F3D5B79, 1 << n, MODULUS) for n in range(60)]


class Audits:
    """Lists of edits that share their ends. 0 is the empty one."""

    def __init__(self):
        self.edit, self.further, self.blocks = [""], [[]], [[]]
        self._known: dict[tuple[int, int], list[tuple]] = {}

    def add(self, edit: str, rest: int) -> int:
        """The list of ``edit`` and then ``rest``."""
        further, blocks = [rest], [(ord(edit), 0)]
        while (size := len(blocks)) <= len(self.blocks[further[-1]]):
            middle = further[-1]
            blocks.append(self._block(size, blocks[-1], self.blocks[middle][size - 1]))
            further.append(self.further[middle][size - 1])
        self.edit.append(edit)
        self.further.append(further)
        self.blocks.append(blocks)
        return len(self.edit) - 1

    def _block(self, size: int, left: tuple, right: tuple) -> tuple[int, int]:
        """Hash of two blocks in a row, and which of the different ones with that hash it is."""
        value = (left[0] * POWERS[size - 1] + right[0]) % MODULUS
        same_hash = self._known.setdefault((size, value), [])
        if (left, right) not in same_hash:
            same_hash.append((left, right))
        return value, same_hash.index((left, right))

    def before(self, a: int, b: int) -> bool:
        """Whether audit ``a`` comes before ``b`` in the alphabet."""
        while a != b and a and b:
            size = min(len(self.blocks[a]), len(self.blocks[b])) - 1
            while size >= 0 and self.blocks[a][size] != self.blocks[b][size]:
                size -= 1
            if size < 0:
                return self.edit[a] < self.edit[b]
            a, b = self.further[a][size], self.further[b][size]
        return a != b and not a

    def text(self, audit: int) -> str:
        edits = []
        while audit:
            edits.append(self.edit[audit])
            audit = self.further[audit][0]
        return "".join(edits)


class Plan(NamedTuple):
    """Cost and audit of what is still to come; no plan is a dead end."""

    cost: int
    audit: int


def solve(turns: list[tuple[str, str]], ends: dict[int, int], audits: Audits, last: bool) -> list[Plan | None]:
    """The best plan from each state over ``turns``, pairs of a role's initial and a fault (``b`` blank,
    ``d`` duplicate, ``t`` truncated or none), to the states in ``ends``, which have further costs.

    Turns are inserted before others, and after them only in the ``last`` section.
    """
    def better(a: Plan | None, b: Plan | None) -> Plan | None:
        if a is None or b is None:
            return a or b
        return b if b.cost < a.cost or b.cost == a.cost and audits.before(b.audit, a.audit) else a

    def edited(edit: str, cost: int, plan: Plan | None) -> Plan | None:
        return plan and Plan(plan.cost + cost, audits.add(edit, plan.audit))

    def with_inserted(plans: list[Plan | None]) -> list[Plan | None]:
        # A user's and an assistant's turn in a row lead back to where they began, so two suffice.
        user = better(plans[USER], edited("I", INSERT, plans[ASSISTANT]))
        found = [better(plan, edited("I", INSERT, user)) for plan in plans]
        found[USER] = user
        return found

    plans = [Plan(ends[state], 0) if state in ends else None for state in range(4)]
    if last:
        plans = with_inserted(plans)
    for initial, fault in reversed(turns):
        found = []
        for state in range(4):
            plan = edited("D", DELETE, plans[state])
            if fault not in ("b", "d"):
                extra = CUT_OFF if fault == "t" else 0
                plan = better(plan, edited("R", RETYPE + extra, plans[NEXT[state]]))
                if AFTER.get(initial) == NEXT[state] or initial == "s" and state == START:
                    plan = better(plan, edited("K", extra, plans[AFTER[initial]]))
            found.append(plan)
        plans = with_inserted(found)
    return plans


PLAN_DDL = "`from`:int,`to`:int,cost:bigint,audit:string"
PLAN = pa.struct([("from", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
SECTIONS = pa.schema([("conv_id", pa.int64()), ("task", pa.int32()), ("number", pa.int64()), ("keys", pa.list_(pa.int64())), ("initials", pa.string()),
                      ("illegal", pa.int64()), ("plans", pa.list_(PLAN))])
AUDITED = pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("keys", pa.list_(pa.int64()))])
PLACED = pa.schema([("conv", pa.int64()), ("turn", pa.int64()), ("new_role", pa.string()), ("of", pa.int64())])
#: The plans of a section that is a whole conversation lead here.
WHOLE = -1


def _conversations(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    return groupby((row for part in parts for row in part.to_pylist()), lambda row: row["conv_id"])


def _sections(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every section. A task's first and last conversation may go on in other tasks."""
    number, held, cut = 0, None, True
    for conversation, rows in _conversations(parts):
        if held:
            yield _section(*held, whole=not cut)
            cut = False
        turns: list[dict] = []
        for row in rows:
            if len(turns) == SECTION:
                yield _section(conversation, number, turns, whole=False)
                turns, cut, number = [], True, number + 1
            turns.append(row)
        held, number = (conversation, number, turns), number + 1
    if held:
        yield _section(*held, whole=False)


def _section(conversation: int | None, number: int, turns: list[dict], whole: bool) -> pa.RecordBatch:
    marks, audits, plans = [(t["initial"], t["fault"]) for t in turns], Audits(), []
    for end in [WHOLE] if whole else range(4):
        found = solve(marks, dict.fromkeys(SOUND, 0) if whole else {end: 0}, audits, whole)
        plans += [{"from": state, "to": end, "cost": plan.cost, "audit": audits.text(plan.audit)}
                  for state, plan in enumerate(found) if plan and (state == START or not whole)]
    initials = [t["initial"] for t in turns]
    return pa.RecordBatch.from_pylist([{
        "conv_id": conversation, "task": TaskContext.get().partitionId(), "number": number, "keys": [t["key"] for t in turns],
        "initials": f"{initials[0] or ' '}{initials[-1] or ' '}", "illegal": sum(a + b not in SEQUENCES for a, b in zip(initials, initials[1:])),
        "plans": plans}], SECTIONS)


def _join_sections(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The audit of every conversation, whose sections follow each other."""
    for conversation, rows in _conversations(parts):
        sections = list(rows)
        best = {WHOLE: (0, "")}
        if sections[0]["plans"][0]["to"] != WHOLE:
            audits = Audits()
            best = {state: (plan.cost, audits.text(plan.audit)) for state, plan in enumerate(solve([], dict.fromkeys(SOUND, 0), audits, True)) if plan}
        for section in reversed(sections):
            reached: dict[int, tuple[int, str]] = {}
            for plan in section["plans"]:
                if plan["to"] in best:
                    cost, audit = best[plan["to"]]
                    option = cost + plan["cost"], plan["audit"] + audit
                    reached[plan["from"]] = min(reached.get(plan["from"], option), option)
            best = reached
        cost, audit = best[START]
        illegal = sum(s["illegal"] for s in sections) + sum(a["initials"][1] + b["initials"][0] not in SEQUENCES for a, b in zip(sections, sections[1:]))
        yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "illegal": illegal, "cost": cost, "audit": audit,
                                           "keys": [key for s in sections for key in s["keys"]]}], AUDITED)


def _key() -> Column:
    """Equal for turns with the same role and text; a null text counts as empty."""
    return F.xxhash64("role", F.coalesce("text", F.lit("")))


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, key`` (of role and text), ``initial`` (of the role) and ``fault`` of every row
    of ``turns`` (``conv_id, turn, role, text``).

    A blank text has nothing but white space. A duplicate repeats the role and text of an earlier turn. A
    truncated text doesn't end with a full stop, an exclamation or a question mark. The first of these
    that holds counts.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    marked = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), "role", _key().alias("key"), F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"),
        F.when(text == "", "b").when(~F.substring(text, -1, 1).isin(".", "!", "?"), "t").otherwise("").alias("fault"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy("turn")) > 1
    return marked.withColumn("fault", F.when(copy & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))


def audit(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id, turn, role, text``), and the cheapest
    way to repair it.

    Returns ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate, truncated`` (turns with that
    fault), ``illegal`` (neighbours whose roles mustn't follow each other), ``cost, audit`` and ``keys``
    of the turns in order. Turns are ordered by number, null first; those with equal numbers by role and
    a hash of the text. Rows with a null ``conv_id`` are one conversation; a null role fits nowhere.
    """
    shared_dir(turns.sparkSession)
    order = ["conv_id", "turn", "role", "key"]
    marked = find_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    sections = marked.select("conv_id", "key", "initial", "fault").mapInArrow(
        _sections, f"conv_id bigint, task int, number bigint, keys array<bigint>, initials string, illegal bigint, plans array<struct<{PLAN_DDL}>>")
    solved = sections.repartition("conv_id").sortWithinPartitions("conv_id", "task", "number").mapInArrow(
        _join_sections, "conv_id bigint, illegal bigint, cost bigint, audit string, keys array<bigint>")
    counted = marked.groupBy(F.col("conv_id").alias("conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    return solved.join(counted, F.col("conv_id").eqNullSafe(F.col("conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "keys")


def _place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every turn of a repaired conversation, with the key of its text and, unless it is
    kept, its new role."""
    for part in parts:
        for row in part.to_pylist():
            keys, placed = iter(row["keys"]), []
            # With an odd number of turns, the first is the system's.
            odd = (len(row["audit"]) - row["audit"].count("D")) % 2
            for edit in row["audit"]:
                key = None if edit == "I" else next(keys)
                if edit != "D":
                    role = None if edit == "K" else ("user", "assistant")[(len(placed) + odd) % 2]
                    placed.append({"conv": row["conv_id"], "turn": len(placed), "new_role": role, "of": key})
            yield pa.RecordBatch.from_pylist(placed, PLACED)


def repair(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """``conv_id, turn`` (from 0 on), ``role, text`` of the repaired conversations, by what :func:`audit`
    says of the same ``turns``. Inserted turns have an empty text. A conversation of which nothing is left
    has no rows."""
    placed = audited.select("conv_id", "audit", "keys").mapInArrow(_place, "conv bigint, turn bigint, new_role string, of bigint")
    # Of equal turns only the first one stays.
    texts = turns.select("conv_id", "role", "text", _key().alias("key")).dropDuplicates(["conv_id", "key"])
    return placed.join(texts, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("of") == F.col("key")), "left").select(
        F.col("conv").alias("conv_id"), "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of every conversation's lines ``role:text`` in order of their turns, which are
    read one after the other however many there are."""

    def digest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, rows in _conversations(parts):
            total, between = hashlib.sha256(), b""
            for row in rows:
                total.update(between + f"{row['role'] or ''}:{row['text'] or ''}".encode())
                between = b"\n"
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conversation], pa.int64()), "sha256": [total.hexdigest()]})

    return turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn").mapInArrow(
        digest, "conv_id bigint, sha256 string")
