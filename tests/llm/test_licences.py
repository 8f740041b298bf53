"""Licence notices: scores against brute force, and the notices of the sample documents."""

import re

from kinrank.llm.licences import BETWEEN_PARAGRAPHS, BETWEEN_SENTENCES, LICENCE_PASSAGES, find_licences, licence_templates, word_pairs


TEMPLATES = [(licence, set(pairs)) for licence, text in licence_templates() if (pairs := word_pairs(text))]


def brute_force(text: str | None, threshold: float = 0.8) -> list[tuple]:
    out = []
    parts = [("line", i, x) for i, x in enumerate((text or "").split("\n"))]
    parts += [("paragraph", i, x) for i, x in enumerate(re.split(BETWEEN_PARAGRAPHS, text or "")) if "\n" in x.strip(" ")]
    whole = {x for pattern in ("\n", BETWEEN_PARAGRAPHS) for x in re.split(pattern, text or "")}
    parts += [("sentence", i, x) for i, x in enumerate(re.split(BETWEEN_SENTENCES, text or "")) if x not in whole]
    for part, number, notice in parts:
        own = set(word_pairs(notice))
        best = max((2 * len(own & pairs) / (len(own) + len(pairs)), licence) for licence, pairs in TEMPLATES)
        if own and best[0] >= threshold:
            out.append((part, number, best[1], round(best[0], 9), notice))
    return sorted(out)


def found(frame) -> dict:
    out = {}
    for r in find_licences(frame).collect():
        out.setdefault(r["doc_id"], []).append((r["part"], r["number"], r["licence"], round(r["score"], 9), r["notice"]))
    return {k: sorted(v) for k, v in out.items()}


def test_scores_equal_brute_force(spark):
    mit = dict(LICENCE_PASSAGES)["MIT"].split(" ")
    wrapped = "\n".join(" ".join(mit[i:i + 12]) for i in range(0, len(mit), 12))
    texts = [None, "", " \n ", "license", "Licensed under the Apache License, Version 2.0.", f"Title\n\n{wrapped}\n \nmore text here",
             "* LICENSED under the Apache License Version 2.0", "Released under the terms of the MIT License, with thanks to all",
             "the license of the licence is the license of the license " * 3_000, "ALL RIGHTS RESERVED\nall rights\nsome rights reserved",
             "This work is licensed under CC BY-NC 4.0.\nThis work is licensed under CC BY 4.0"] + [t for _, t in LICENCE_PASSAGES]
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts)]
    mine = found(spark.createDataFrame(rows, "doc_id long, text string, licence string, score double"))
    assert mine == {i: b for i, t in enumerate(texts) if (b := brute_force(t))}
    assert [x[2] for x in mine[5]] == ["MIT"] and mine[5][0][0] == "paragraph"


def test_notices_beside_other_text(spark):
    passages = dict(LICENCE_PASSAGES)
    comment = "/*\n * Copyright 2020 Example Inc.\n *\n" + "\n".join(f" * {x}" for x in re.findall(".{1,60}(?: |$)", passages["MIT"])) + (
        "\n *\n * The above copyright notice and this permission notice shall be included in all copies.\n */\nint main() {}")
    texts = {"All-rights-reserved": "Copyright 2020 Example Inc. All rights reserved.", "MIT": comment,
             "CC-BY-4.0": "We drew these maps ourselves over many years. This work is licensed under CC BY 4.0. Enjoy!",
             "Zlib": f"Some words first. {passages['Zlib']} The origin must not be misrepresented."}
    rows = found(spark.createDataFrame(list(texts.items()), "doc_id string, text string"))
    assert {k: {x[2] for x in v} for k, v in rows.items()} == {k: {k} for k in texts}
    one_paragraph = f"MIT License Copyright (c) 2020 Someone. {passages['MIT']} THE SOFTWARE IS PROVIDED AS IS, without warranty."
    assert {x[2] for x in found(spark.createDataFrame([(1, one_paragraph)], "doc_id long, text string"))[1]} == {"MIT"}


def test_sample_documents(spark, mid_tables):
    docs = spark.read.parquet(f"{mid_tables}/documents.parquet")
    assert found(docs) == {r["doc_id"]: b for r in docs.collect() if re.search("licen[sc]|rights", r["text"], re.I) and (b := brute_force(r["text"]))}


def test_no_rows(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
