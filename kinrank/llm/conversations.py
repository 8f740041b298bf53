"""Repairing the structure of conversations at least cost: a system turn at most, then user and assistant in turn.

A repair goes through a conversation and keeps each turn, gives it another role
or deletes it, and inserts turns where one is missing. Each of these edits is a
rule that leads from one item, the number of turns dealt with and the last role
of the repaired conversation, to the next one at some cost. Since no rule makes
a derivation lighter, items taken from an agenda in order of their weight are
final, and the first complete conversation taken is the lightest repair.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs: keep, give another role, delete, insert an empty turn.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: What a turn whose text breaks off adds unless it is deleted.
TRUNCATED_COST = 1
#: Turns that are searched together, and held by a task at a time.
BLOCK_TURNS = 500

_SPACE = " \t\n\x0b\x0c\r"
#: The last role of a conversation and the one that may follow, by first letter; conversations begin with one of the first two.
_LEGAL = {"s", "u", "su", "ua", "au"}
#: One turn's steps: roles inserted before it, what becomes of it, and roles inserted at the end of the conversation.
_OF_ONE_TURN = re.compile("[ua]*[KDUA](?:[ua]+$)?")


def lightest_repairs(turns: list[tuple[str, str | None]], last: str = "") -> Iterator[tuple[int, str, str, str]]:
    """``(cost, audit, steps, last role)`` of the lightest repair for each role that can end it, lightest first.

    ``turns`` are pairs of a role's first letter and a fault, ``last`` is the
    role before them. The audit has a letter per edit; of equal costs, the least
    audit by code point is the lightest. ``steps`` tells roles too: ``u`` and
    ``a`` are inserted turns, ``U`` and ``A`` turns given that role.
    """
    agenda = [(0, 0, "", "", last)]
    final = set()
    while agenda:
        cost, done, audit, steps, last = heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        following = [role for role in "ua" if last + role in _LEGAL]
        for role in following:
            heappush(agenda, (cost + COSTS["I"], done, audit + "I", steps + role, role))
        if done == len(turns):
            yield cost, audit, steps, last
            continue
        initial, fault = turns[done]
        heappush(agenda, (cost + COSTS["D"], done + 1, audit + "D", steps + "D", last))
        if fault in ("blank", "duplicate"):
            continue
        cost += TRUNCATED_COST if fault == "truncated" else 0
        if initial and last + initial in _LEGAL:
            heappush(agenda, (cost + COSTS["K"], done + 1, audit + "K", steps + "K", initial))
        for role in following:
            heappush(agenda, (cost + COSTS["R"], done + 1, audit + "R", steps + role.upper(), role))


class Repair:
    """The lightest repair of a conversation whose turns come block by block."""

    def __init__(self) -> None:
        self.best = {"": (0, "", "")}

    def add(self, turns: list[tuple[str, str | None]]) -> None:
        """Go on with ``turns``, and keep the lightest repair for each role that may be the last so far."""
        best: dict[str, tuple[int, str, str]] = {}
        for before, (cost, audit, steps) in self.best.items():
            for more, further, next_steps, last in lightest_repairs(turns, before):
                found = cost + more, audit + further, steps + next_steps
                best[last] = min(found, best.get(last, found))
        self.best = best

    def finish(self, turns: list[tuple[str, str | None]]) -> list[str]:
        """The steps for each turn of the conversation, whose last ``turns`` these are."""
        ends = []
        for before, (cost, audit, steps) in self.best.items():
            more, further, next_steps, _ = next(r for r in lightest_repairs(turns, before) if r[3] in ("", "a"))
            ends.append((cost + more, audit + further, steps + next_steps))
        return _OF_ONE_TURN.findall(min(ends)[2])


def _repaired(turns: DataFrame, block_turns: int) -> DataFrame:
    """``(conv_id, block, steps)``: what to do with each turn, ``block_turns`` turns a row."""
    def run(batches):
        conv, repair, waiting = None, Repair(), []

        def end():
            steps = repair.finish(waiting)
            for i in range(0, len(steps), block_turns):
                yield {"conv_id": conv, "block": i // block_turns, "steps": steps[i:i + block_turns]}

        for batch in batches:
            out = []
            for now, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != conv:
                    if waiting:
                        out += end()
                    conv, repair, waiting = now, Repair(), []
                elif len(waiting) == block_turns:
                    repair.add(waiting)
                    waiting = []
                waiting.append((initial, fault))
            yield pa.RecordBatch.from_pylist(out, schema=schema(batch))
        if waiting:
            yield pa.RecordBatch.from_pylist(list(end()), schema=schema(batch))

    def schema(batch):
        return pa.schema([("conv_id", batch.schema.field(0).type), ("block", pa.int32()), ("steps", pa.list_(pa.string()))])

    return turns.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, block int, steps array<string>")


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every turn of the conversations in ``turns`` and every turn inserted, with what became of it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read. A conversation's turns are taken by ``turn``, nulls first, then by
    role and text. A null role or text is read as one blank. Rows without a
    ``conv_id`` belong to no conversation and are left out.

    Returns ``conv_id``, ``n`` and ``i`` (the order within a conversation),
    ``turn``, ``fault`` and ``was`` (the role before; null for inserted turns),
    ``edit`` (K kept, R given another role, D deleted, I inserted), ``role`` and
    ``text``. The first fault of a turn counts: ``blank``, ``duplicate`` (role
    and text are those of an earlier turn) or ``truncated`` (no mark that ends a
    sentence at the end). Rows that are not deleted are the repaired conversation.

    The turns of a conversation meet in one task, sorted, and pass through it;
    it holds ``block_turns`` of them and some letters for each earlier one.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("n", F.row_number().over(in_order) - 1)
    end = F.rtrim(F.col("text"), F.lit(_SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("n")) > 1
    rows = rows.withColumn("fault", F.when(end == "", "blank").when(earlier, "duplicate").when(
        ~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated"))
    plan = _repaired(rows.sortWithinPartitions("conv_id", "n").select("conv_id", F.substring("role", 1, 1), "fault"), block_turns)
    # The block is no key of the join, so that the turns, which lie by conversation already, need not move again.
    planned = rows.join(plan, (rows["conv_id"] == plan["conv_id"]) & ((F.col("n") / block_turns).cast("int") <= F.col("block"))
                        & ((F.col("n") / block_turns).cast("int") >= F.col("block"))).drop(plan["conv_id"])
    step = F.col("step")
    own = step.isin("K", "D", "U", "A")
    return planned.select("*", F.posexplode(F.split(F.col("steps")[F.col("n") % block_turns], "")).alias("i", "step")).where(
        "step != ''").select(
        "conv_id", "n", "i", F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("fault")).alias("fault"),
        F.when(own, F.col("role")).alias("was"),
        F.when(step.isin("K", "D"), step).when(own, "R").otherwise("I").alias("edit"),
        F.when(step.isin("K", "D"), F.col("role")).when(F.lower(step) == "u", "user").otherwise("assistant").alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: its faults, edits and a digest of what is left.

    ``gaps`` counts the numbers missing between its least and greatest ``turn``,
    ``illegal`` the neighbours among the turns before the repair whose roles may
    not follow each other. ``audit`` has the letter of each edit, ``cost`` is
    their sum. ``repaired_sha256`` is the digest of ``role:text`` of the turns
    left, joined by line feeds.
    """
    fields = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired_sha256 string")
    columns = ["conv_id", "turn", "fault", "was", "edit", "role", "text"]

    def run(batches):
        conv, report = None, None
        for batch in batches:
            out = []
            for now, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if report is None or now != conv:
                    if report:
                        out.append({"conv_id": conv} | report.result())
                    conv, report = now, _Report()
                report.add(*row)
            yield pa.RecordBatch.from_pylist(out, schema=schema(batch))
        if report:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv} | report.result()], schema=schema(batch))

    def schema(batch):
        kinds = {"long": pa.int64(), "string": pa.string()}
        return pa.schema([("conv_id", batch.schema.field(0).type),
                          *((name, kinds[kind]) for name, kind in map(str.split, fields.split(", ")))])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "n", "i").select(*columns)
    return ordered.mapInArrow(run, f"conv_id {dict(repaired.dtypes)['conv_id']}, {fields}")


class _Report:
    """Counts of one conversation, whose turns are added in order."""

    def __init__(self) -> None:
        self.count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.first = self.turn = self.before = None
        self.numbers = 0
        self.audit = bytearray()
        self.left = hashlib.sha256()
        self.joint = ""

    def add(self, turn: int | None, fault: str | None, was: str | None, edit: str, role: str, text: str) -> None:
        self.audit += edit.encode()
        self.count["cost"] += COSTS[edit]
        if was is not None:
            if self.before is not None and self.before + was[:1] not in ("su", "ua", "au"):
                self.count["illegal"] += 1
            self.before = was[:1]
        if fault:
            self.count[fault] += 1
            self.count["cost"] += TRUNCATED_COST if fault == "truncated" and edit != "D" else 0
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.numbers += 1
        if edit != "D":
            self.left.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def result(self) -> dict:
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.numbers
        return self.count | {"gaps": gaps, "audit": self.audit.decode(), "repaired_sha256": self.left.hexdigest()}
