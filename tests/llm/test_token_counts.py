"""Token counts: equal to the library's on odd texts, found again in the table, and encoded once per text."""

import functools
import os
import random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from kinrank.llm import token_counts
from kinrank.llm.token_counts import count_tokens, parts

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
SCHEMA = "doc_id long, text string, digest string, n_tokens map<string,int>"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path(name)).encode
    model = tokenizers.Tokenizer.from_file(path(name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


def plain_count(name: str, text: str | None) -> int:
    return len(library(name)(text or ""))


def texts() -> list[str | None]:
    rng = random.Random(4)
    odd = [None, "", " ", "\n\n  \t x", "it's  we'll 'd", "<|endoftext|> a <|endoftext|>", "日本語 の 文章", "é́ ü\x00\x1c a",
           "word " * 30_000, "x" * 3_000, "a\u00a0  b\x1c \u2003 c\x85\n d", "a \x0b\x0c b  \r\n\r\n  c", "👩‍👩‍👧 " * 50]
    return odd + ["".join(rng.choices("ab é9.' \n\t<|\u00a0_", k=rng.randrange(400))) for _ in range(60)]


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(spark, scratch, name):
    rows = [(i, t, "x", {"a": 1}) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, *rows[:9], (None, "it's", "y", None)], SCHEMA)
    found = count_tokens(docs, path(name), f"{scratch}/counts", limit=20).collect()
    expected = [(r[0], len((r[1] or "").encode()), n, n > 20) for r in docs.collect() for n in [plain_count(name, r[1])]]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_only_missing_texts_are_encoded(spark, scratch, monkeypatch):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 8).alias("text"))
    counts, file = f"{scratch}/counts", path(FILES[0])

    def stored() -> int:
        return spark.read.parquet(counts).count()

    first = count_tokens(docs.where("doc_id < 20"), file, counts).count(), stored()
    again = count_tokens(docs, file, counts).count(), stored()
    more = count_tokens(docs.unionByName(docs.selectExpr("doc_id + 40 AS doc_id", "'new' AS text")), file, counts).count(), stored()
    assert (first, again, more) == ((20, 8), (40, 8), (80, 9))
    count_tokens(docs, path(FILES[1]), counts)
    assert stored() == 17  # another tokenizer has counts of its own
    known = token_counts.token_counter(file)[0]

    def fail():
        raise AssertionError("nothing is missing")

    monkeypatch.setattr(token_counts, "token_counter", lambda _: (known, fail))
    assert count_tokens(docs, file, counts).count() == 40


def test_no_rows(spark, scratch):
    assert count_tokens(spark.createDataFrame([], SCHEMA), path(FILES[0]), f"{scratch}/counts").count() == 0


def test_parts_are_cut_between_words():
    text = "one two  three\n four five " * 20
    cut = list(parts(text, 10))
    assert "".join(cut) == text and len(cut) > 20 and all(p[0] == " " and p[1].isalnum() for p in cut[1:])
