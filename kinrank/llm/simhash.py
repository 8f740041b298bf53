"""Near-duplicate documents by 64-bit similarity fingerprints."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.llm.frames import column, free_name, map_texts, meeting_cells, row_hash
from kinrank.operators.components import component_roots
from kinrank.session import checkpoint_dir

#: More rows than this with one block key are compared in several tasks.
CELL_ROWS = 20_000


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The signed 64-bit fingerprint of one whole text: each bit by majority over the shingles' hashes.

    A to Z count as lower case, words are separated by ASCII white space. A text
    shorter than a shingle is one shingle; a text without words has the fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, width = [0, *ends[:-1]], min(shingle_words, len(words))
    hashes = np.fromiter((digest(joined[a:b - 1], seed) for a, b in zip(starts, ends[width - 1:], strict=False)),
                         np.uint64, len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def block_masks(max_distance: int) -> list[int]:
    """Signed masks of every two of ``max_distance + 2`` blocks of the 64 bits.

    ``max_distance`` differing bits spoil at most as many blocks, so that two
    fingerprints that close agree in at least two whole blocks.
    """
    cuts = np.linspace(0, 64, max_distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in (a | b for a, b in combinations(blocks, 2))]


def near_links(prints: np.ndarray, max_distance: int) -> list[tuple[np.uint64, np.uint64]]:
    """Links that join all of ``prints`` within ``max_distance`` bits of each other, directly or in steps.

    Each fingerprint reached leaves the set that later ones are compared with,
    so that a group of n close fingerprints gives n - 1 links, not n squared.
    """
    links, rest = [], prints.view(np.uint64)  # of signed numbers numpy would count the absolute value's bits
    while len(rest):
        found, rest = [rest[0]], rest[1:]
        while found and len(rest):
            one = found.pop()
            near = np.bitwise_count(rest ^ one) <= max_distance
            if near.any():
                links += [(one, x) for x in rest[near]]
                found += list(rest[near])
                rest = rest[~near]
    return links


def _grouped_links(max_distance: int):
    """Turns rows ``(k, i, j, mask_no, fp)`` that are sorted by their group into links ``(u, v)``."""
    def links_of(rows: np.ndarray, cuts: np.ndarray):
        sizes = np.diff(cuts)
        u, v = [], []
        # Groups of a few rows are compared all at once: every row with the one a fixed number of rows below.
        small = np.repeat(sizes <= 16, sizes)
        group, prints = np.repeat(np.arange(len(sizes)), sizes)[small], rows[small].view(np.uint64)
        for step in range(1, 16):
            a, b = prints[:-step], prints[step:]
            near = (group[:-step] == group[step:]) & (np.bitwise_count(a ^ b) <= max_distance)
            u.append(a[near])
            v.append(b[near])
        for k in np.flatnonzero(sizes > 16):
            if found := near_links(rows[cuts[k]:cuts[k + 1]], max_distance):
                a, b = np.array(found, np.uint64).T
                u.append(a)
                v.append(b)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (u, v)], names=["u", "v"])

    def run(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([np.asarray(c, np.int64) for c in batch.columns])
            held = rows if held is None else np.concatenate([held, rows], axis=1)
            new = np.flatnonzero((held[:-1, 1:] != held[:-1, :-1]).any(axis=0)) + 1
            if len(new):  # the last group may go on in the next batch
                yield links_of(held[-1, :new[-1]], np.array([0, *new]))
                held = held[:, new[-1]:]
        if held is not None:
            yield links_of(held[-1], np.array([0, held.shape[1]]))

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_distance: int = 4, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id that a document
    reaches over links, itself included. Equal fingerprints are compared once,
    however many documents share them. Null and empty texts have the
    fingerprint 0 and are linked like any other. A row with a null id is linked
    too; a component of such rows alone has a null ``component_id``. Repeated
    rows each get a row, and all other columns are ignored.
    """
    def start():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    prints = map_texts(docs, text_col, [id_col], "fp long", start).select(column(id_col).alias("id"), "fp").checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    masks = F.array(*(F.struct(F.lit(n).alias("mask_no"), F.lit(m).cast("long").alias("mask"))
                      for n, m in enumerate(block_masks(max_distance))))
    keyed = distinct.select("fp", F.inline(masks)).select("mask_no", F.col("fp").bitwiseAND(F.col("mask")).alias("k"), "fp")
    cells = meeting_cells(keyed, ["mask_no", "k"], F.col("fp"), cell_rows).select("mask_no", "k", "i", "j", "fp")
    group = ["mask_no", "k", "i", "j"]
    links = cells.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        _grouped_links(max_distance), "u long, v long")
    roots = component_roots(links)
    reached = distinct.join(roots.select(F.col("u").alias("fp"), F.col("v").alias("root")), "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first_id")
    smallest = reached.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(reached.join(smallest, "root").select("fp", "component_id"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one row of each group of near-copies, as it was: the one with the group's smallest id.

    ``options`` are those of :func:`near_duplicates`. Of several rows with that
    id, the one whose columns hash lowest stays; of rows equal in all columns one.
    """
    checkpoint_dir(docs.sparkSession)
    row = row_hash(docs)
    # Row hashes stand for ids, so that rows with equal or missing ids are told apart.
    keys = docs.select(column(id_col).alias("id"), column(text_col).alias("text"), row.alias("row"))
    groups = near_duplicates(keys.select(F.struct("id", "row").alias("id"), "text"), "id", "text", **options)
    name = free_name(docs, "row")
    chosen = groups.where(F.col("id") == F.col("component_id")).groupBy(F.col("id.row").alias(name)).agg(
        F.count(F.lit(1)).alias("copies")).checkpoint()
    rows = docs.withColumn(name, row)

    def those(condition: str) -> DataFrame:
        return rows.join(chosen.where(condition).select(name), name)

    kept = those("copies = 1")
    if not chosen.where("copies > 1").isEmpty():  # only rows equal in all columns need to be brought together
        kept = kept.unionByName(those("copies > 1").dropDuplicates([name]))
    return kept.select(*map(column, docs.columns))
