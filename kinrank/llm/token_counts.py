"""Token counts of whole texts, kept in a table: only texts that no earlier run has counted are encoded.

Each text is known by its SHA-256 digest, and the tokenizer by that of its file
and the version of its library. The table holds one count for each of these
pairs. A run looks up the digests of its texts, encodes one text of each digest
that is missing, and appends what it found.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.llm.frames import column, map_texts
from kinrank.session import checkpoint_dir

COUNTS = "digest binary, n_tokens long, tokenizer string"
#: Letters of a text that are split into words at a time.
PART_LETTERS = 100_000
#: Words whose counts a task remembers.
KNOWN_WORDS = 400_000
#: A blank between two letters or digits.
_CUT = re.compile(r"(?<=\w) (?=\w)")
#: White space and the word that follows. Byte-level tokenizers never join a word to white space behind it.
_WORD = re.compile(r"\s*\S+|\s+", re.ASCII)
#: White space that the pattern above takes for letters.
_RARE_SPACE = re.compile(r"[^\S \t\n\r\f\v]")


def parts(text: str, size: int = PART_LETTERS) -> Iterator[str]:
    """``text`` in parts of ``size`` letters or little more, each beginning with a blank between two words."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def words(text: str) -> list[str]:
    """``text`` cut before white space, or as a whole where it holds a rare kind of white space."""
    return [text] if _RARE_SPACE.search(text) else _WORD.findall(text)


def _can_be_cut(settings: dict) -> bool:
    """Whether the words of a text have as many tokens as the whole: no step looks from a word to white space behind it."""
    first = settings.get("pre_tokenizer") or {}
    return (settings.get("normalizer") is None and first.get("type") == "ByteLevel" and first.get("use_regex", True)
            and not first.get("add_prefix_space") and not any(
                t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]] for t in settings.get("added_tokens", ())))


def token_counter(model_file: str) -> tuple[str, Callable[[], Callable[[list[bytes | None]], list]]]:
    """The version of a tokenizer, and what counts the tokens of a list of texts with it.

    ``.model`` files are read with sentencepiece, all others with tokenizers.
    The file is read here and sent to the executors, which need not have it.
    No tokens are added for the beginning or end of a text, and none are cut off.
    """
    with open(model_file, "rb") as file:
        data = file.read()
    in_pieces = model_file.endswith(".model")
    library = sentencepiece if in_pieces else tokenizers
    version = hashlib.sha256(f"{library.__name__} {library.__version__}\n".encode() + data).hexdigest()

    def start_pieces():
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [[len(model.encode((t or b"").decode("utf-8", "replace"))) for t in texts]]

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        model = tokenizers.Tokenizer.from_buffer(data)
        model.no_truncation()
        model.no_padding()
        known: dict[str, int] = {}

        def encode(texts: list[str]) -> Iterator[int]:
            return map(len, model.encode_batch_fast(texts, add_special_tokens=False))

        def by_word(text: str) -> int:
            total = 0
            for part in parts(text):
                found = words(part)
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = [word for word in set(found) if word not in known]
                known.update(zip(new, encode(new), strict=True))
                total += sum(map(known.__getitem__, found))
            return total

        count = by_word if _can_be_cut(json.loads(data)) else lambda text: next(encode([text]))
        return lambda texts: [[count((t or b"").decode("utf-8", "replace")) for t in texts]]

    return version, start_pieces if in_pieces else start


def count_tokens(docs: DataFrame, model_file: str, counts_dir: str, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text",
                 limit: int = 1024, broadcast_rows: int = 200_000) -> DataFrame:
    """The ``keep`` columns of each row with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``counts_dir`` is the folder of the table of counts, which is made if it is
    missing. Counts never change, so runs may share the table, also at the same
    time, and what an interrupted run has appended stays right. A null text
    counts as an empty one; nothing else about a text is evened out, since that
    could change its count. Repeated rows are returned as often as they come.
    ``keep`` should tell rows apart: of equal texts, one row's is encoded, or
    each row's where ``keep`` is equal too. Other columns are not read.

    Where few texts are new, at most ``broadcast_rows`` and a tenth of all, their
    digests are sent to every task and no text moves. Otherwise each text is
    shuffled once.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    version, start = token_counter(model_file)
    spark.createDataFrame([], COUNTS).write.mode("ignore").partitionBy("tokenizer").parquet(counts_dir)

    def stored() -> DataFrame:
        return spark.read.schema(COUNTS).parquet(counts_dir).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    row = F.struct(*(column(c) for c in keep))
    texts = docs.select(row.alias("row"), F.xxhash64(F.to_json(row)).alias("place"), text.alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))
    rows = texts.select("row", "place", "digest", F.octet_length("text").cast("long").alias("n_bytes")).checkpoint()
    missing = rows.groupBy("digest").agg(F.min("place").alias("place")).join(stored(), "digest", "left_anti").checkpoint()
    n_missing = missing.count()
    if n_missing:
        few = n_missing <= min(broadcast_rows, rows.count() / 10)
        missing = F.broadcast(missing) if few else missing.hint("shuffle_hash")
        new = map_texts(texts.join(missing, ["digest", "place"], "left_semi"), "text", ["digest"], "n_tokens long", start)
        new.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(counts_dir)
    # Runs at the same time may have stored a count twice. Written before the join, so that a frequent text's rows can be split.
    counts = stored().join(rows.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(
        F.max("n_tokens").alias("n_tokens")).checkpoint()
    return rows.join(counts, "digest").select("row.*", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
