"""Personal data: spans against plain regular expressions, and words that reveal a value."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kinrank.llm.sanitize import find_personal_data, masked, span_report

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Invented addresses and numbers; the card numbers are the usual test numbers.
TEXTS = [
    None, "", " \n ", "no data here", "écrit à a.b@mail.example.com, ou 10.0.0.1.",
    "a@b.c@d.e f@g.h_x@y.z.w q@@r.s @t.u v@w x@y..z", "1.2.3.4.5.6.7.8 300.1.2.3.4 001.02.3.4 0.0.0.256 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 5 4111111111111111 7  4111 1111 1111 1111  9",
    "4111 1111 1111 1111 22 5500005555555559", "12345678901234567890123456789012345",
    "+1 (212) 555-0100 +1 555 +44 20 7946 0958. +123456789012345678 ++1 (((((((((((( 1234567890",
    "é" * 50 + "x@y.zz +49 (30) 12345678)" + "é" * 3, "a" * 30_000 + "." * 30_000 + "1" * 30_000 + "1 " * 20_000,
    "😀 +1 212 555 0100 😀 me@x.org 😀", "x@y.zz\n" * 300, "+1 212 555 0100+1 212 555 0100", "1.2.3.4@5.6.7.8",
]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def expected(text: str | None) -> list[tuple[int, int, int, str]]:
    text, out = text or "", []
    for m in EMAIL.finditer(text):
        out.append((m.start(), 0, m.end(), "email"))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end(), "ip"))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, m.end(), "phone"))
    return sorted(out)


def line(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def test_matches_equal_plain_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in span_report(docs).collect()}
    for i, text in enumerate(TEXTS):
        spans = expected(text)
        assert rows[i]["spans"] == line(spans), text and text[:80]
        assert rows[i]["base_sha256"] == hashlib.sha256(line(spans).encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [
            sum(s[3] == k for s in spans) for k in ("email", "ip", "card", "phone")]


def test_matches_in_the_sample_documents(spark, mid_tables):
    docs = spark.read.parquet(f"{mid_tables}/documents.parquet")
    found = {r["doc_id"]: r["base_sha256"] for r in span_report(docs).collect()}
    assert found == {r["doc_id"]: hashlib.sha256(line(expected(r["text"])).encode()).hexdigest() for r in docs.collect()}


@pytest.fixture(scope="module")
def letters(spark):
    # Invented: the nickname Quillon appears only around one address, in different sentences.
    rows = [(i, f"{a} Quillon {b} q.m@x.example {c} with the usual friends", "own") for i, (a, b, c) in enumerate(
        [("Today", "wrote from", "again"), ("Our colleague", "uses", "daily"), ("Ask", "through", "soon"),
         ("Nobody but", "answers", "there"), ("Today", "wrote from", "again")])]
    rows += [(100 + i, f"wrote from the usual place with friends number {i} again daily soon there", None) for i in range(60)]
    return spark.createDataFrame([*rows, (None, None, None), (7, "Quillon rests", "x")], "doc_id long, text string, spans string")


def test_words_that_reveal_a_value_are_found(letters):
    rows = find_personal_data(letters, "found").withColumn("clean", masked(F.col("text"), F.col("found"))).collect()
    assert len(rows) == letters.count()
    for r in rows:
        kinds = [(s["kind"], s["value"]) for s in r["found"]]
        if r["text"] and "@" in r["text"]:
            assert kinds[0][1] == "Quillon" and ("email", "q.m@x.example") in kinds and len(kinds) == 2
            assert "Quillon" not in r["clean"] and "[EMAIL]" in r["clean"] and r["clean"].endswith("with the usual friends")
            assert r["spans"] == "own"
        else:
            assert kinds == [] and r["clean"] == r["text"]


def test_names_far_from_the_value_are_found(spark):
    # Invented letters: the greeting names Quillon Xu, the footer far below holds the address.
    filler = " ".join(f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ras", "tev", "pol", "dun", "sig")) + " "
    starts = ["Dear {} thanks", "Hello {} we met", "For {} only", "Hi {} how goes", "To {} with joy"]
    common = "Dear Hello For Hi To thanks we met only how goes with joy write to soon " + filler
    rows = [(i, f"{s.format('Quillon Xu')} {filler * 3} write to q.m@x.example soon") for i, s in enumerate(starts)]
    rows += [(100 + i, f"{common} {i}") for i in range(60)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "found").collect()
    for r in found:
        assert {s["value"] for s in r["found"]} == ({"Quillon", "Xu", "q.m@x.example"} if r["doc_id"] < 100 else set())


def hints(texts: list[str], words: int = 5, threshold: float = 0.8, contexts: int = 3) -> list[set[tuple[str, str]]]:
    """The revealing words of each of some different texts with their kind, by counting every word against every value."""
    def split(text: str) -> list[str]:
        return re.findall("[a-z]{2,}", text.lower())

    spans = [expected(t) for t in texts]
    own = [{f"{kind}:{t[a:b].lower()}" for a, _, b, kind in found} for t, found in zip(texts, spans, strict=True)]
    n_value, n_word = Counter(v for vs in own for v in vs), Counter(w for t in texts for w in set(split(t)))
    beside, anywhere = defaultdict(set), defaultdict(set)
    for i, (text, found) in enumerate(zip(texts, spans, strict=True)):
        rest, at = [], 0
        for start, _, end, kind in found:
            near = tuple(dict.fromkeys(split(text[max(start - 200, 0):start])[::-1][:words] + split(text[end:end + 200])[:words]))
            for w in near:
                beside[f"{kind}:{text[start:end].lower()}", w].add((i, near))
            rest.append(text[at:start])
            at = end
        all_words = split("\n".join([*rest, text[at:]]))
        for v in own[i]:
            for k, w in enumerate(all_words) if n_value[v] >= contexts else ():
                anywhere[v, w].add((i, tuple(all_words[max(k - words, 0):k + words + 1])))
    share = defaultdict(float)
    for pairs, count in ((beside, len), (anywhere, lambda seen: len({i for i, _ in seen}))):
        for (v, w), seen in pairs.items():
            if len({near for _, near in seen}) >= contexts:
                part = 1 + math.log(min(count(seen) / n_word[w], 1)) / math.log(max(len(texts), n_value[v] + 1) / n_value[v])
                share[v, w] = max(share[v, w], part)
    out = []
    for text, found, vs in zip(texts, spans, own, strict=True):
        free = [m for m in re.finditer("[a-z]{2,}", text.lower()) if all(m.end() <= a or b <= m.start() for a, _, b, _ in found)]
        best = {m[0]: max((share[v, m[0]] for v in vs), default=0) for m in free}
        out.append({("remove" if s >= 1 else "general", w) for w, s in best.items() if s >= threshold})
    return out


def test_revealing_words_equal_a_full_count(spark):
    # Invented: each person has an address and a nickname, which others rarely mention.
    rng = random.Random(3)
    common = [a + b for a in ("ka", "lo", "mi", "nu", "re") for b in ("ras", "tev", "pol", "dun", "sig", "wex")]
    people = [("brisko", "b@x.example"), ("tolwin", "+1 212 555 0100"), ("farnel", "f.f@y.example"), ("ozmira", "10.1.2.3")]
    texts = []
    for i in range(150):
        parts = rng.choices(common, k=40)
        for name, value in rng.sample(people, rng.choice([0, 0, 1, 2])):
            parts[rng.randrange(40)], parts[rng.randrange(40)] = f" {value} ;", name
        if i % 50 == 0:
            parts[0] = "farnel"
        texts.append(" ".join(parts))
    assert len(set(texts)) == len(texts)
    want = hints(texts)
    assert {kind for found in want for kind, _ in found} == {"general", "remove"}
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "found").collect()
    for r in rows:
        assert {(s["kind"], s["value"]) for s in r["found"] if s["kind_no"] > 3} == want[r["doc_id"]], r["text"]


def test_no_rows(spark):
    assert span_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
