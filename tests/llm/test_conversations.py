"""Repaired conversations: least cost and least audit against all possible repairs, in blocks of any size."""

import hashlib
import itertools
import random
import re

import pytest

from kinrank.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, n string, edit map<string,int>"


def fault_of(role: str, text: str, seen: set) -> str | None:
    body = text.strip(" \t\n\x0b\x0c\r")
    if not body:
        return "blank"
    return "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"


def all_repairs(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, audit and text of the best repair, by trying every edit of every turn with up to two turns inserted anywhere."""
    seen, options = set(), []
    for role, text in turns:
        fault = fault_of(role, text, seen)
        seen.add((role, text))
        own = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            cut = fault == "truncated"
            own += [(cut, "K", [(role, text)])] + [(2 + cut, "R", [(r, text)]) for r in ("user", "assistant")]
        options += [None, own]
    inserted = [(2 * n, "I" * n, [(r, "") for r in roles])
                for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    options = [o or inserted for o in [*options, None]]
    found = []
    for edits in itertools.product(*options):
        left = [t for _, _, kept in edits for t in kept]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in left)):
            found.append((sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(f"{r}:{t}" for r, t in left)))
    return min(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Turns made up for the test, most of them faulty."""
    rng = random.Random(12)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 4)):
            role = rng.choice(["user", "assistant", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "Yes.", "No!\n ", "and then", " \n", None, "é ", f"Number {turn}?"])
            rows.append((conv, rng.choice([turn, turn * 3, turn, None]), role, text, "x", None))
    return rows


def expected(rows: list[tuple]) -> dict[int, tuple]:
    out = {}
    for conv, group in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        turns = sorted(((t is not None, t or 0, " " if role is None else role, " " if text is None else text)
                        for _, t, role, text, *_ in group))
        numbers = {t for known, t, *_ in turns if known}
        seen, faults = set(), []
        for *_, role, text in turns:
            faults.append(fault_of(role, text, seen))
            seen.add((role, text))
        roles = [t[2][:1] for t in turns]
        cost, audit, text = all_repairs([t[2:] for t in turns])
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                     sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles)),
                     cost, audit, hashlib.sha256(text.encode()).hexdigest())
    return out


@pytest.mark.parametrize("block_turns", [500, 1, 2])
def test_repairs_equal_brute_force(spark, rows, block_turns):
    turns = spark.createDataFrame([*rows, (None, 0, "user", "No conversation.", "x", None)], SCHEMA)
    found = repair_report(repair_conversations(turns, block_turns)).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == expected(rows)


def test_turns_left_and_deleted(spark):
    turns = spark.createDataFrame([(7, 0, "user", "Hello.", "", None), (7, 1, "user", "Hello.", "", None),
                                   (7, 2, "user", "Are you there?", "", None)], SCHEMA)
    found = repair_conversations(turns).orderBy("n", "i").select("edit", "fault", "role", "text").collect()
    assert [tuple(r) for r in found] == [
        ("K", None, "user", "Hello."), ("D", "duplicate", "user", "Hello."), ("R", None, "assistant", "Are you there?")]


def test_a_long_conversation_and_no_rows(spark):
    turns = [(1, i, "ua"[i % 2] + "x", f"{i}.", "", None) for i in range(4_001)]
    report = repair_report(repair_conversations(spark.createDataFrame(turns, SCHEMA))).collect()
    assert [(r["cost"], len(r["audit"]), r["audit"].count("K")) for r in report] == [(2, 4_002, 4_001)]
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
