"""Whitening and near-duplicate vectors against brute force; all vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spatialep.llm.jobs import near_embeddings, whitened_embeddings
from spatialep.llm.near_vectors import find_near_vectors
from spatialep.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, id string, n string, centre string"


def table(spark, rows):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], g, "x", "y", "z")
                                  for k, v, g in rows], SCHEMA)


@pytest.mark.parametrize("values", [np.linspace(9, 1, 12), [5, 5, 5, 5, 1, 1], [7, 7 - 1e-9, 3, 0, 0], [2], [1, 1], np.ones(9)])
def test_eigenvectors_of_known_matrices(values):
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = basis * values @ basis.T
    found, vectors = leading_eigenvectors(matrix, 5)
    assert found == pytest.approx(sorted(values, reverse=True)[:5], abs=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11


def test_diagonal_matrices_keep_their_axes():
    values, vectors = leading_eigenvectors(np.diag([1.0, 4.0, 0.0, 2.0]), 2)
    assert values == pytest.approx([4, 2]) and np.abs(vectors) == pytest.approx(np.eye(4)[[1, 3]].T, abs=1e-12)


def test_whitened_vectors_match_a_dense_solution(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype("f4")
    rows = [(k, v, 1) for k, v in enumerate(vectors)] + [(0, vectors[0], None), (901, None, 1), (902, [1, None, 1, 1, 1, 1], 1),
                                                         (903, [np.nan] * 6, 1), (904, [np.inf] * 6, 1), (905, [], 1), (906, [1, 2], 1)]
    got = whiten(table(spark, rows).repartition(5), components=4).orderBy("vec_id", "deviation").collect()
    x = np.floor(np.vstack([vectors[:1], vectors]).astype("f8") * 1024).astype("i8") + 100_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in got])
    assert [r.vec_id for r in got] == [0, *range(300)] and {r.n for r in got} == {n}
    assert [r.deviation for r in got] == ((n * x - total) ** 2).sum(1).tolist()
    assert found * np.sign((found * want).sum(0)) == pytest.approx(want, abs=1e-9)
    assert got[0].explained == pytest.approx(values[::-1][:4] / values.sum()) and got[0].identity_error < 1e-9


def test_whitening_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    same = whiten(table(spark, [(k, [1, 2, 3], 1) for k in range(3)])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(3, 0, [], [], None)] * 3


def linked(rows, threshold):
    """Links and smallest reachable ids by comparing all rows."""
    good = [k for k, (_, v, g) in enumerate(rows) if g is not None and v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = {k: set() for k in range(len(rows))}
    units = {k: np.array(rows[k][1], "f4").astype("f8") for k in good}
    units = {k: v / np.linalg.norm(v) for k, v in units.items()}
    for a in good:
        near[a] = {b for b in good if a != b and rows[a][2] == rows[b][2] and len(units[a]) == len(units[b]) and units[a] @ units[b] >= threshold}
    low = [r[0] for r in rows]
    while True:
        new = [min([low[k], *(low[j] for j in near[k])]) for k in near]
        if new == low:
            return sorted((rows[k][0], len(near[k]), low[k]) for k in near)
        low = new


def test_links_of_chains_copies_and_odd_vectors(spark):
    rng, rows = np.random.default_rng(5), []
    for group in range(3):
        centre = rng.standard_normal(8)
        rows += [(len(rows) + k, centre + rng.standard_normal(8) * spread, group) for spread in (0.05, 0.2, 0.45) for k in range(60)]
        rows += [(2000 + 100 * group + k, [np.cos(k / 5), np.sin(k / 5), 0, 0, 0, 0, 0, 0], group) for k in range(25)]
        rows += [(3000 + 100 * group + k, centre, group) for k in range(30)]
    rows += [(k, v, 1) for k, v in enumerate([None, [], [0] * 8, [np.nan] * 8, [None] * 8, [1, 1], [2, 2]], 4000)]
    rows += [(5000, [1] * 8, None), (5001, [1] * 8, None), rows[0], rows[0]]
    found = find_near_vectors(table(spark, rows), 0.93, block=64, neighbours=4, sample=1000, recall=1)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == linked(rows, 0.93)


def test_embedding_queries(spark, scratch):
    folder = f"{scratch}/data"
    rows = [(k, np.eye(9)[k % 9] + 0.01 * k, k % 2) for k in range(40)] + [(99, None, None)]
    table(spark, rows).write.parquet(f"{folder}/embeddings.parquet")
    near = near_embeddings(spark, folder)
    assert near.columns[:4] == ["vec_id", "n_links", "component_id", "kept"] and near.count() == 41
    assert near.where(F.col("kept") != (F.col("vec_id") == F.col("component_id"))).isEmpty()
    white = whitened_embeddings(spark, folder)
    assert white.columns[:7] == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.count() == 40 * 8 and {r[0] for r in white.select("component").distinct().collect()} == set(range(1, 9))
    table(spark, []).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert near_embeddings(spark, f"{scratch}/none").isEmpty() and whitened_embeddings(spark, f"{scratch}/none").isEmpty()
