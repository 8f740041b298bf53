"""Shared passages: removed from all but the first document, everything else left in place."""

import random

from kinrank.llm.passage_dedup import without_repeats

SCHEMA = "doc_id long, text string, kept string, removed int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    out = []
    while len(out) < words:
        n = min(rng.randint(3, 12), words - len(out))
        sentence = ["".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 9))) for _ in range(n)]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."] if n > 1 else [sentence[0].capitalize() + "."]
    return " ".join(out)


def test_shared_passages_stay_in_the_first_document_only(spark):
    passage, short = prose(1, 60), prose(2, 30)
    rows = [(i, prose(100 + i, 80), "k", 1) for i in range(40)]
    for i in (5, 9, 12):  # in the middle of a sentence, on a line of its own, at the end
        head, tail = rows[i][1][:200].rsplit(" ", 1)
        rows[i] = (i, {5: f"{head} {passage} {tail} x.", 9: f"{head}\n{passage}\n{tail}", 12: f"{head} {passage}"}[i], "k", 1)
    rows += [(50 + i, prose(200 + i, 20) + "\n" + short, "k", 1) for i in range(5)]
    rows += [(None, None, None, None), (60, "", None, None), (61, None, None, None), (3, rows[3][1], "again", 2)]
    rows += [(70, rows[20][1], "copy", 1), (70, rows[20][1], "copy", 1), (80, f"{prose(300, 70)}\n" * 2, "own", 1)]
    found = {}
    for r in without_repeats(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r["doc_id"], []).append(r)
    assert {i: len(x) for i, x in found.items()} == {9: 1, 12: 1, 70: 2, 80: 1}
    texts = {r[0]: r[1] for r in rows}
    for i, (r, *_) in found.items():
        assert r["text"] == "".join(texts[i][a:b] for a, b in r["kept"])
    for i in (9, 12):
        (start, end, first), = found[i][0]["removed"]
        assert texts[i][start:end] == passage and first == 5
    assert found[70][0]["text"] == "" and found[70][0]["removed"][0]["first_doc_id"] == 20
    assert found[80][0]["text"].strip() == prose(300, 70)


def test_short_copies_and_text_without_blanks(spark):
    rng = random.Random(4)
    han = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(n)) for n in (30, 60, 50, 30, 20)]
    rows = [(1, prose(1, 12)), (2, prose(1, 12)), (3, "One line"), (4, "one  LINE"), (5, "One line more"),
            (6, f"{han[0]}\u3002{han[1]}\u3002"), (7, f"{han[2]}\u3002{han[1]}\u3002{han[3]}"), (8, f"{han[4]}\n{han[0]}")]
    found = {r["doc_id"]: r for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["text"] for i, r in found.items()} == {2: "", 4: "", 7: f"{han[2]}\u3002{han[3]}"}


def test_passages_cut_inside_sentences(spark):
    source, rows = prose(5, 4_000).split(" "), []
    for i in range(60):
        start = 60 * i + i % 7
        rows.append((i + 1, f"{prose(500 + i, 30)[:-1]} {' '.join(source[start:start + 51])} x {prose(700 + i, 30)}"))
    docs = spark.createDataFrame([(0, " ".join(source)), *rows], "doc_id long, text string")
    found = {r["doc_id"]: r["removed"] for r in without_repeats(docs).collect()}
    for i, text in rows:
        (span,) = found[i]
        start = 60 * (i - 1) + (i - 1) % 7
        assert text[span["start"]:span["end"]] == " ".join(source[start:start + 51]) and span["first_doc_id"] == 0


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
