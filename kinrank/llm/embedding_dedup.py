"""Near-duplicate vectors: cells of similar directions, exact cosines within each cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from kinrank.llm.frames import column, meeting_cells, numbered
from kinrank.operators.components import component_roots

#: Vectors of one cell and label that are compared in one task; more are dealt into parts of this size.
CELL_ROWS = 10_000
#: The share of near pairs among the fitted vectors that cells may part.
PARTED = 0.001


def unit(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` in double precision, scaled to length 1; the largest component is divided out first."""
    x = x.astype(float)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def spherical_centres(x: np.ndarray, k: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """``k`` unit centres: each round gives vectors to the nearest by cosine, and moves centres to their mean direction."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), x[rng.integers(len(x), size=k)])
    return centres


def distances(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, and how far the row is from where each other centre would be nearer.

    What lies between two centres is nearest to the one on its side of the plane
    halfway; the distance to that plane is the least way to the other's cell.
    """
    cosine = x @ centres.T
    home = cosine.argmax(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 1e-12))
    return home, (cosine.max(axis=1, keepdims=True) - cosine) / between


def reach(x: np.ndarray, centres: np.ndarray, threshold: float, block: int = 256) -> float:
    """How far vectors look for partners: as far as nearly all near pairs among ``x`` need, within what any pair can need.

    At least three standard deviations of the step to a partner in any one
    direction, if partners lie in all directions alike.
    """
    farthest = (1 - threshold ** 2) ** 0.5
    home = np.concatenate([distances(x[i:i + block], centres)[0] for i in range(0, len(x), block)])
    needed, pairs = np.zeros(1_000, np.int64), 0
    for i in range(0, len(x), block):
        near = x[i:i + block] @ x.T >= threshold
        pairs += int(near.sum()) - len(near)
        a, b = np.nonzero(near & (home[i:i + block, None] > home))
        way = distances(x[i:i + block], centres)[1][a, home[b]]
        needed += np.histogram(np.minimum(way, farthest), 1_000, (0, farthest))[0]
    parted = np.append(np.cumsum(needed[::-1])[::-1], 0)  # pairs that need at least so many thousandths of the farthest
    enough = np.argmax(parted <= PARTED * pairs / 2) / 1_000 * farthest
    return min(farthest, max(enough, 3 * farthest / x.shape[1] ** 0.5))


def joins(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Joins the groups of rows ``a`` and ``b`` pair by pair in ``root``; gives a link for each two groups joined."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        a, b, high, low = a[apart], b[apart], high[apart], low[apart]
        high, first = np.unique(high, return_index=True)
        parent = np.arange(len(root))
        parent[high] = low[first]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root[:] = parent[root]
        yield high, low[first]


def compare_cell(x: np.ndarray, size: np.ndarray, at_home: np.ndarray, own: np.ndarray, other: np.ndarray, threshold: float,
                 block: int = 128) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Linked vectors per row, and links that join linked rows, among rows ``own`` against rows ``other``.

    Two visitors of a cell meet elsewhere, in the home of one of them.
    """
    linked, root, u, v = np.zeros(len(x), np.int64), np.arange(len(x)), [], []
    same = own is other
    home, away = own[at_home[own]], own[~at_home[own]]
    for rows, others in ((home, other), (away, [][:0] if same else other[at_home[other]])):
        for at in range(0, len(rows) if len(others) else 0, block):
            part = rows[at:at + block]
            a, b = np.nonzero(x[part] @ x[others].T >= threshold)
            a, b = part[a], others[b]
            if same:
                once = (a < b) | ~at_home[b]
                a, b = a[once], b[once]
            linked += np.bincount(a, size[b], len(x)).astype(np.int64) + np.bincount(b, size[a], len(x)).astype(np.int64)
            for high, low in joins(root, a, b):
                u.append(high)
                v.append(low)
    return linked, u, v


def near_vectors(embeddings: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", fit_rows: int = 20_000, cell_rows: int = CELL_ROWS, cells: int | None = None) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``embeddings``.

    Vectors of one label and length are linked if their cosine is at least
    ``threshold``; ``n_links`` counts the others linked directly, and
    ``component_id`` is the smallest id reached over links. One vector per
    component is kept, the one with that id. Vectors that are null, zero or hold
    null or non-finite components, and those without a label, link with nothing.
    Equal vectors are compared once and counted as often as they occur. A row
    with a null id is linked too; if it reaches no id, its component is null and
    it is kept.

    Each vector has a home, the cell of its nearest centre, and visits every
    other cell of lower number that may hold a partner (see :func:`reach`),
    however many these are. A dense group may span many cells; its vectors then
    visit all of them. ``cells``, by default the root of a fiftieth of the
    vectors, and the reach are fitted to at most ``fit_rows`` vectors.
    """
    spark = embeddings.sparkSession
    vector = column(vector_col)
    usable = F.coalesce(column(label_col).isNotNull() & F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = embeddings.select(column(id_col).alias("id"), column(label_col).alias("label"), vector.alias("vector"),
                             usable.alias("usable"))
    key = ["label", "h1", "h2"]
    keyed = rows.withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), F.reverse("vector"))})
    classes = keyed.where("usable").groupBy(*key).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("size"), F.any_value("vector").alias("vector")).withColumn(
        "class", F.monotonically_increasing_id()).checkpoint()
    n = classes.count()
    share = min(1.0, fit_rows / max(n, 1))
    sample = classes.where(F.pmod("h1", F.lit(1_000_003)) < share * 1_000_003).select("h1", "vector").toPandas().sort_values("h1")
    fitted = {}
    for length, part in sample.groupby(sample["vector"].map(len)):
        x = unit(np.stack(part["vector"].to_numpy()))
        centres = spherical_centres(x, min(len(x), cells or max(1, round((n / 50) ** 0.5))))
        fitted[length] = centres, reach(x, centres, threshold)

    def cells_of(batches):
        for batch in batches:
            vectors = batch.column(batch.num_columns - 1)
            lengths = vectors.value_lengths().to_numpy()
            for start in range(0, batch.num_rows, 1_000):
                own = np.arange(start, min(start + 1_000, batch.num_rows))
                for length in np.unique(lengths[own]):
                    rows = own[lengths[own] == length]
                    home, row, cell = np.zeros(len(rows), int), np.arange(len(rows)), np.zeros(len(rows), int)
                    if length in fitted:  # a rare length may be missing in the sample; it has one cell
                        centres, far = fitted[length]
                        home, way = distances(unit(vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, length)), centres)
                        row, cell = np.nonzero((way <= far) & (np.arange(len(centres)) <= home[:, None]))
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows[row])).columns, pa.array(cell.astype(np.int32)),
                                                      pa.array(cell == home[row])], names=[*batch.schema.names, "cell", "at_home"])

    plain = numbered(classes.select("class", "label", "size", "vector"))
    spread = plain.mapInArrow(cells_of, StructType([*plain.schema, StructField("cell", IntegerType()), StructField("at_home", BooleanType())])).toDF(
        "class", "label", "size", "vector", "cell", "at_home").withColumn("length", F.size("vector")).checkpoint()
    met = meeting_cells(spread, ["label", "length", "cell"], F.col("class"), cell_rows)

    def compare(group: pa.Table) -> pa.Table:
        ids, size, side, at_home = (group.column(c).to_numpy() for c in ("class", "size", "side", "at_home"))
        i, j = (group.column(c)[0].as_py() for c in ("i", "j"))
        x = unit(group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        own = np.flatnonzero(side == i)
        linked, u, v = compare_cell(x, size, at_home, own, own if i == j else np.flatnonzero(side == j), threshold)
        some, u, v = np.flatnonzero(linked), np.concatenate([*u, [0][:0]]).astype(int), np.concatenate([*v, [0][:0]]).astype(int)
        # Counts have no partner, links have no count.
        return pa.table({"u": np.concatenate([ids[some], ids[u]]),
                         "v": pa.array([None] * len(some) + ids[v].tolist(), pa.int64()),
                         "linked": np.concatenate([linked[some], np.zeros(len(u), np.int64)])})

    found = met.groupBy("label", "length", "cell", "i", "j").applyInArrow(compare, "u long, v long, linked long").checkpoint()
    counts = found.where("v is null").groupBy(F.col("u").alias("class")).agg(F.sum("linked").alias("linked"))
    roots = component_roots(found.where("v is not null").select("u", "v"))
    reached = classes.select("class", "first_id").join(
        roots.select(F.col("u").alias("class"), F.col("v").alias("root")), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = reached.groupBy("root").agg(F.min("first_id").alias("component_id"))
    facts = classes.select("class", *key, "size").join(reached.join(smallest, "root").select("class", "component_id"), "class").join(
        counts, "class", "left").select(*key, (F.col("size") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    alone = keyed.where(~F.col("usable")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    both = keyed.where("usable").join(facts, key).select("id", "n_links", "component_id").unionByName(alone)
    return both.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
