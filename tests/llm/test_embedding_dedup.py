"""Vector groups against brute force, with copies, ties, odd vectors and groups larger than one task takes."""

import numpy as np
import pytest

from kinrank.llm.embedding_dedup import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string, class int"


def brute_force(rows, threshold=0.93):
    ok = [k for k, r in enumerate(rows) if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    links = {k: set() for k in range(len(rows))}
    for group in {(rows[k][2], len(rows[k][1])) for k in ok}:
        own = np.array([k for k in ok if (rows[k][2], len(rows[k][1])) == group])
        x = np.array([rows[k][1] for k in own], np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(x @ x.T >= threshold), strict=True):
            if a != b:
                links[own[a]].add(own[b])
    component = {}
    for k in links:
        if k not in component:
            group, todo = {k}, [k]
            while todo:
                new = links[todo.pop()] - group
                group |= new
                todo += new
            component |= dict.fromkeys(group, min((rows[g][0] for g in group if rows[g][0] is not None), default=None))
    return sorted((str(rows[k][0]), len(links[k]), str(component[k]), rows[k][0] == component[k]) for k in links)


def found(frame, **options):
    return sorted((str(r["vec_id"]), r["n_links"], str(r["component_id"]), r["kept"]) for r in near_vectors(frame, **options).collect())


@pytest.mark.parametrize("cell_rows", [4_000, 50])
def test_groups_equal_brute_force(spark, cell_rows):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    x = centres[rng.integers(12, size=500)] + rng.standard_normal((500, 16)) * rng.choice([0.1, 0.25, 1], size=(500, 1))
    rows = [(i, v.tolist(), int(i % 3), "x", 1) for i, v in enumerate(x.astype(np.float32))]
    rows += [(1_000 + i, rows[7][1], 1, "x", 1) for i in range(150)] + rows[5:8]
    nan, inf = float("nan"), float("inf")
    for i, v in enumerate([None, [], [0.0] * 16, [None] * 16, [nan] * 16, [inf] * 16, [1e-30] * 16, [3e38] * 16, [2.0], [1.0]]):
        rows += [(2_000 + i, v, 1, "x", 1), (None, v, 1, "x", 1), (3_000 + i, v, None, "x", 1)]
    assert found(spark.createDataFrame(rows, SCHEMA), cell_rows=cell_rows) == brute_force(rows)


def recall(spark, rows, **options) -> float:
    mine, all_links = found(spark.createDataFrame(rows, SCHEMA), **options), brute_force(rows)
    assert all(a[1] <= b[1] for a, b in zip(mine, all_links, strict=True))
    assert sum(b[1] for b in all_links) > 10_000
    return sum(a[1] for a in mine) / sum(b[1] for b in all_links)


@pytest.mark.parametrize("spread, dimensions", [(0.25, 64), (0.33, 64), (0.33, 6)])
def test_a_dense_group_may_span_hundreds_of_cells(spark, spread, dimensions):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((6_000, 64))
    noise = np.zeros((2_000, 64))
    noise[:, :dimensions] = rng.standard_normal((2_000, dimensions)) * (64 / dimensions) ** 0.5
    x[:2_000] = x[0] + spread * noise
    assert recall(spark, [(i, v, 1, "x", 1) for i, v in enumerate(x.astype(np.float32).tolist())], cells=400) >= 0.99


def test_recall_of_links_planted_among_the_sample_vectors(spark, data_root):
    rng, rows = np.random.default_rng(6), []
    for r in spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect():
        x = np.array(r["embedding"])
        step = 0.3 * np.linalg.norm(x) / len(x) ** 0.5
        rows += [(10 * r["vec_id"] + i, (x + i * step * rng.standard_normal(len(x)) / 3).astype(np.float32).tolist(), r["label"], "x", 1)
                 for i in range(4)]
    assert recall(spark, rows) >= 0.99


def test_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
