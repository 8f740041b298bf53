"""Near-copies: fingerprints and groups against brute force, large groups, and one survivor per group."""

import random
import re

import numpy as np
import pytest
import xxhash

from kinrank.llm.simhash import block_masks, keep_one_of_each, near_duplicates, near_links


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(rows: list[tuple]) -> list[tuple]:
    prints = [plain_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in set(group)}
    return sorted((str(r[0]), f"{p:016x}", str(least[g])) for r, p, g in zip(rows, prints, group, strict=True))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)

    def word() -> str:
        return "".join(rng.choices("abcdefghiÉ", k=4))

    texts = [None, "", " \t\n", "One", "one two", "ONE two three", "a b c d e", "x " * 40_000]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([30, 300]))]
        for _ in range(12):
            copy = list(base)
            copy[rng.randrange(len(copy))] = word()
            texts += [" ".join(copy), " ".join(base)]
    return [*((i, t, "x", 0) for i, t in enumerate(texts)), (None, texts[9], "y", 1), (None, "alone here", "y", 1), (9, texts[9], "x", 0)]


@pytest.mark.parametrize("cell_rows", [20_000, 5])
def test_groups_equal_brute_force(spark, rows, cell_rows):
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, id string, fp int"), cell_rows=cell_rows).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"], str(r["component_id"])) for r in found) == brute_force(rows)


def test_one_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([*rows, *rows[:20]], "doc_id long, text string, id string, row int")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = {c for _, _, c in brute_force([r for r in rows if r[0] is not None])}
    assert {str(r["doc_id"]) for r in kept.collect() if r["doc_id"] is not None} <= groups
    assert kept.count() == len(groups) + 1  # and the one without an id that is like no other
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_close_fingerprints_share_a_key_and_stay_linked():
    rng = np.random.default_rng(1)
    masks = np.array(block_masks(4), np.int64)
    for _ in range(300):
        a = rng.integers(2**63)
        b = a ^ sum(1 << int(k) for k in rng.choice(63, rng.integers(5), replace=False))
        assert ((a & masks) == (b & masks)).any()
    chain = np.array([0, 0xF, 0xFF, 0xFFF, 2**62 - 1], np.int64)
    assert len(near_links(chain, 4)) == 3
