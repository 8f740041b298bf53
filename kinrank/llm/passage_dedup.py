"""Passages that several documents share: hash every sentence of every line, keep the first occurrence."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinrank.llm.frames import map_texts
from kinrank.session import checkpoint_dir

_CAPITALS = "".join(c for c in map(chr, range(0x590)) if c.isupper())
#: Letters of scripts written without blanks: Han and kana, where a letter is about a word, and the scripts of Thai, Lao,
#: Tibetan, Burmese and Khmer, where four are.
_HAN, _THAI = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff", "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff"
_UNSPACED = re.compile(f"[{_HAN}{_THAI}]")
_TOKEN = re.compile(rf"[{_HAN}{_THAI}]|[^\s{_HAN}{_THAI}]+")
_WORD = re.compile(rf"[{_HAN}]|[{_THAI}]{{1,4}}|[^\s{_HAN}{_THAI}]+")
#: Units end at line ends, after sentence marks and before words with a capital: a passage falls into the same units
#: wherever it stands, also in the middle of a sentence.
_BREAK = re.compile(rf"[^\S\n]*\n\s*|(?<=[.!?])\s+|(?<=[\u3002\uff01\uff0c\uff1f])\s*|\s+(?=[{_CAPITALS}])")
#: A unit shorter than this is known by the words up to here, so that common short units do not look like copies.
KEY_WORDS = 8


def unit_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each unit of a text, without the white space between units."""
    at = 0
    for gap in _BREAK.finditer(text):
        if gap.start() > at:
            yield at, gap.start()
        at = gap.end()
    if at < len(text):
        yield at, len(text)


def split_words(text: str) -> tuple[list[str], int]:
    """The pieces by which texts are compared, blind to case and white space, and the number of words they make."""
    if _UNSPACED.search(text):
        return _TOKEN.findall(text.lower()), len(_WORD.findall(text))
    words = text.lower().split()
    return words, len(words)


def covered_units(counts: list[int], number: int) -> tuple[int, int]:
    """How many further units the digest of unit ``number`` takes in to cover ``KEY_WORDS`` words, and the words in all."""
    words, more = counts[number], 0
    while words < KEY_WORDS and number + more + 1 < len(counts):
        more += 1
        words += counts[number + more]
    return more, words


def unit_digests(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A digest per unit, its place in the text, and the words around it; then the same for the text as a whole.

    The digest of a short unit takes in the following ones until it covers
    ``KEY_WORDS`` words. A place holds the unit's number and, in the lower 16
    bits, how many words it has. The words around are those of the unit before,
    in the upper 16 bits, and those that the next unit's digest covers: a
    passage can reach no further if these units are not repeated. The whole
    text has the place -1.
    """
    units = [split_words(text[start:end]) for start, end in unit_spans(text)]
    counts = [n for _, n in units]
    covers = [covered_units(counts, number) for number in range(len(units))]
    digests = [_digest([w for words, _ in units[k:k + more + 1] for w in words]) for k, (more, _) in enumerate(covers)]
    places = [k << 16 | min(n, 0xFFFF) for k, n in enumerate(counts)]
    around = [min(before, 0x7FFF) << 16 | min(after, 0xFFFF) for before, (_, after) in zip(
        [0, *counts], [*covers[1:], (0, 0)], strict=False)]
    if units:
        digests.append(_digest(["", *(w for words, _ in units for w in words)]))
        places.append(-1)
        around.append(0)
    return np.array(digests, np.uint64).view(np.int64), np.array(places, np.int64), np.array(around, np.int32)


def _digest(words: list[str]) -> int:
    return xxhash.xxh64_intdigest(" ".join(words).encode("utf-8", "replace"))


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, text_hash, first, last, before, after)``: runs of units that occurred before.

    A unit repeats if it also stands in a document with a lower id, or earlier
    in its own; ``before`` and ``after`` say where the first and the last unit
    of the run occurred first, as ``(doc_id, text_hash, unit)``. Runs that could
    not reach ``min_words`` with parts of the units beside them are left out. A
    text that occurred before as a whole has the run from -1 to -1.
    """
    def start():
        def digest(texts):
            found = [unit_digests((t or b"").decode("utf-8", "replace")) for t in texts]
            return [list(x) for x in zip(*found, strict=True)] if found else [[], [], []]

        return digest

    units = map_texts(docs, "text", ["doc_id", "text_hash"], "digest array<long>, place array<long>, around array<int>", start).select(
        "doc_id", "text_hash", F.inline(F.arrays_zip("digest", "place", "around")))
    here = F.struct("doc_id", "text_hash", "place")
    # A table of its own, so that the join can split the rows of a very frequent unit over several tasks.
    first = units.groupBy("digest").agg(F.min(here).alias("found"), F.count(F.lit(1)).alias("n")).where("n > 1").drop(
        "n").checkpoint()
    unit = F.shiftright("place", 16)
    again = units.join(first, "digest").where(here != F.col("found")).select(
        "doc_id", "text_hash", unit.alias("unit"), F.col("place").bitwiseAND(0xFFFF).alias("words"), "around", F.struct(
            "found.doc_id", "found.text_hash", F.shiftright("found.place", 16).alias("unit")).alias("found")).distinct()
    # The windows hold the units of one document; a whole text is a run of its own, since units start at 0.
    run = F.when(F.col("unit") >= 0, F.col("unit") - F.row_number().over(
        Window.partitionBy("doc_id", "text_hash", F.col("unit") < 0).orderBy("unit")))
    return again.withColumn("run", run).groupBy("doc_id", "text_hash", "run").agg(
        F.min("unit").alias("first"), F.max("unit").alias("last"), F.sum("words").alias("words"),
        F.min_by("found", "unit").alias("before"), F.max_by("found", "unit").alias("after"),
        F.shiftright(F.min_by("around", "unit"), 16).alias("room_before"),
        F.max_by("around", "unit").bitwiseAND(0xFFFF).alias("room_after")).where(
        (F.col("first") < 0) | (F.col("words") + F.col("room_before") + F.col("room_after") >= min_words)).select(
        "doc_id", "text_hash", "first", "last", "before", "after")


def neighbours(text: str, numbers: list[int]) -> list[tuple[str, str]]:
    """For each numbered unit the text of the unit before, and that of the following ones which the next one's digest covers."""
    spans = list(unit_spans(text))
    out = []
    for number in numbers:
        before = text[slice(*spans[number - 1])] if number else ""
        stop, words = number + 1, 0
        while stop < len(spans) and words < KEY_WORDS:
            words += split_words(text[slice(*spans[stop])])[1]
            stop += 1
        out.append((before, text[spans[number + 1][0]:spans[stop - 1][1]] if stop > number + 1 else ""))
    return out


def with_neighbours(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``runs`` with the texts that stand beside them where they occurred first, in place of ``before`` and ``after``."""
    wanted = runs.where("first >= 0").select(F.explode(F.array("before", "after")).alias("at")).groupBy(
        F.col("at.doc_id").alias("first_id"), F.col("at.text_hash").alias("first_hash")).agg(F.collect_set("at.unit").alias("units"))
    texts = docs.join(wanted, (F.col("text_hash") == F.col("first_hash")) & F.col("doc_id").eqNullSafe(F.col("first_id")))

    def cut(batches):
        for batch in batches:
            rows = [(i, h, n, *beside) for i, h, text, numbers in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for n, beside in zip(numbers, neighbours(text, numbers), strict=True)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                columns, [pa.int64()] * 3 + [pa.string()] * 2, strict=True)], names=["id", "hash", "number", "left", "right"])

    # Repeated rows give the same neighbours.
    beside = texts.select("doc_id", "text_hash", "text", "units").mapInArrow(
        cut, "id long, hash long, number long, left string, right string").groupBy("id", "hash", "number").agg(
        F.any_value("left").alias("left"), F.any_value("right").alias("right")).checkpoint()

    def looked_up(rows: DataFrame, at: str, side: str) -> DataFrame:
        found = beside.select("id", "hash", "number", F.col(side).alias(f"{side}_text"))
        return rows.join(found, (F.col(f"{at}.text_hash") == F.col("hash")) & (F.col(f"{at}.unit") == F.col("number"))
                         & F.col(f"{at}.doc_id").eqNullSafe(F.col("id")), "left").drop("id", "hash", "number")

    return looked_up(looked_up(runs, "before", "left"), "after", "right").select(
        "doc_id", "text_hash", "first", "last", F.col("before.doc_id").alias("first_doc_id"), "left_text", "right_text")


def common_end(a: str, b: str) -> int:
    """How many characters at the end of ``a`` hold the words in which both texts end; a mark alone stays with the words before it."""
    own, kept = list(_TOKEN.finditer(a)), 0
    for mine, other in zip(reversed(own), reversed(_TOKEN.findall(b)), strict=False):
        if mine[0].lower() != other.lower():
            break
        if any(c.isalnum() for c in mine[0]):
            kept = len(a) - mine.start()
    return kept


def common_start(a: str, b: str) -> int:
    """How many characters at the start of ``a`` hold the words with which both texts start."""
    kept = 0
    for mine, other in zip(_TOKEN.finditer(a), _TOKEN.findall(b), strict=False):
        if mine[0].lower() != other.lower():
            break
        kept = mine.end()
    return kept


def passage_spans(text: str, runs: list[dict], min_words: int) -> list[tuple[int, int, int | None]]:
    """Start, end and first document of each repeated passage: runs of units with the equal words on both sides of them."""
    units, out = list(unit_spans(text)), []
    for run in runs:
        if run["first"] < 0:
            return [(units[0][0], units[-1][1], run["first_doc_id"])]
        start, end = units[run["first"]][0], units[run["last"]][1]
        if run["first"] and run["left_text"]:
            low, high = units[run["first"] - 1]
            more = common_end(text[low:high], run["left_text"])
            start = high - more if more else start
        if run["last"] + 1 < len(units) and run["right_text"]:
            low = units[run["last"] + 1][0]
            # The next units differ within the words that were handed over.
            more = common_start(text[low:low + 2 * len(run["right_text"]) + 100], run["right_text"])
            end = low + more if more else end
        if split_words(text[start:end])[1] >= min_words:
            out.append((start, end, run["first_doc_id"]))
    return out


def without_repeats(docs: DataFrame, min_words: int = 40) -> DataFrame:
    """``(doc_id, text, removed, kept)`` for every document that repeats a passage of an earlier one.

    ``text`` is the document without these passages. ``removed`` lists them as
    ``(start, end, first_doc_id)`` and ``kept`` the pieces that are left as
    ``(start, end)``, in code points of the original text, ends exclusive.
    A passage is a run of repeated units and the words beside it that also stand
    beside its first occurrence; it counts from ``min_words`` words on. In
    scripts without blanks letters are counted instead. Documents without such a
    passage, also those with null or empty texts, have no row and stay as they
    are. Of copies, of any length and blind to case and white space, the one
    with the lowest id is left; a null id ranks first. Repeated rows (the same
    id and text) count as one document and each get a row. All other columns are
    ignored.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = with_neighbours(keyed, repeated_runs(keyed, min_words).checkpoint()).groupBy(
        F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash")).agg(F.array_sort(F.collect_list(
            F.struct("first", "last", "first_doc_id", "left_text", "right_text"))).alias("runs"))
    # The same rows on both sides have equal keys, also where the id is null.
    hit = keyed.join(found, (F.col("text_hash") == F.col("own_hash")) & F.col("doc_id").eqNullSafe(F.col("own_id")))

    def run(batches):
        span = {"start": pa.int64(), "end": pa.int64()}
        for batch in batches:
            ids, texts, removed, kept = [], [], [], []
            for row in batch.to_pylist():
                text, at, cut, left = row["text"], 0, [], []
                for start, end, first in passage_spans(text, row["runs"], min_words):
                    start = max(at, start)
                    if start < end:  # the end of one passage may reach into the next
                        cut.append({"start": start, "end": end, "first_doc_id": first})
                        left += [{"start": at, "end": start}] * (at < start)
                        at = end
                if cut:
                    left += [{"start": at, "end": len(text)}] * (at < len(text))
                    ids.append(row["doc_id"])
                    texts.append("".join(text[x["start"]:x["end"]] for x in left))
                    removed.append(cut)
                    kept.append(left)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(texts, pa.string()),
                pa.array(removed, pa.list_(pa.struct(span | {"first_doc_id": pa.int64()}))), pa.array(kept, pa.list_(pa.struct(span)))],
                names=["doc_id", "text", "removed", "kept"])

    return hit.select("doc_id", "text", "runs").mapInArrow(
        run, "doc_id long, text string, removed array<struct<start:long,end:long,first_doc_id:long>>, kept array<struct<start:long,end:long>>")
