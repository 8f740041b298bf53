"""Importance resampling: equal to a plain version on odd texts, for single words and for runs across lines."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from kinrank.llm.resampling import resample

SCHEMA = "doc_id long, text string, n string, a map<string,int>"


def plain_features(text: str | None, longest: int) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50
                        for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_result(rows: list[tuple], target: list[tuple], longest: int) -> list[tuple]:
    own, wanted = (Counter(b for r in part for b in plain_features(r[1], longest)[1]) for part in (rows, target))
    s, t = sum(own.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((own[b] + 1) * (t + 50)))) for b in range(50)}
    scored = []
    for r in rows:
        n_words, found = plain_features(r[1], longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        key = "7" if r[0] is None else f"7:{r[0]}"
        h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
        scored.append((r[0], len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    order = sorted((x for x in scored if x[4] >= 5), key=lambda x: (-x[3], x[0] is not None, x[0] or 0))
    drawn = order[:math.floor(0.3 * len(order))]
    return sorted(map(str, [(*x[:4], i + 1) for i, x in enumerate(drawn)]
                      + [(*x[:4], None) for x in [*order[len(drawn):], *(x for x in scored if x[4] < 5)]]))


@pytest.mark.parametrize("longest", [1, 3])
def test_equal_to_a_plain_version(spark, longest):
    rng = random.Random(13)
    lines = [" ".join(rng.choices("Red green BLUE é Été 12 x-y z_z \t .".split(" "), k=rng.randrange(9))) for _ in range(25)]
    texts = [None, "", "\n\n", "one", "a\nb\nc\n\nd e", *("\n".join(rng.choices(lines, k=rng.randrange(1, 6))) for _ in range(70))]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    rows += [rows[9], (None, "no id but five words here", "y", None)]
    target = [(i, f"red red green {i}\nblue", "x", None) for i in range(5)]
    found = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(target, SCHEMA), share=0.3, min_words=5,
                     longest=longest, buckets=50, seed=7)
    assert sorted(str(tuple(r)) for r in found.collect()) == plain_result(rows, target, longest)


def test_drawn_documents_resemble_the_target(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(("sea ship wave", "tax law court")[i % 4 > 0].split(), k=30)), "", None) for i in range(400)]
    target = spark.createDataFrame([(0, "sea wave ship " * 50, "", None)], SCHEMA)
    drawn = resample(spark.createDataFrame(rows, SCHEMA), target).where("rank IS NOT NULL").collect()
    assert len(drawn) == 40 and sum(r["doc_id"] % 4 == 0 for r in drawn) > 30


def test_no_rows(spark):
    empty, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "one", "", None)], SCHEMA)
    assert resample(empty, one).count() == 0
    assert [tuple(r)[:3] for r in resample(one, empty).collect()] == [(1, 1, -694)]
