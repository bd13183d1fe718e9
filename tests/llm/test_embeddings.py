"""Whitening and hard negatives against direct computations on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from frayscope.llm.hard_negatives import build_tree, mine_hard_negatives
from frayscope.llm.vectors import grid_vector, usable
from frayscope.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, n long"


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(900, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 40
    return np.vstack([spread, np.repeat(spread[:1], 100, axis=0)]).astype(np.float32)


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    rows = [(k, v.tolist(), k % 3, 7) for k, v in enumerate(vectors)]
    odd = [(2000, None, 1, 7), (2001, [None] * 6, 1, 7), (2002, [float("nan")] * 6, 2, 7), (2003, [float("inf")] * 6, None, 7)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_whitening_equals_the_eigenvectors_of_the_covariance(embeddings, vectors):
    rows = whiten_embeddings(embeddings).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(vectors.astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - fit.mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])
    got = rows["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(rows["explained"][:4], values[:4] / values.sum())
    assert rows["identity_error"].max() < 1e-9 and set(rows["n"]) == {900}
    deviation = ((900 * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert np.array_equal(rows["deviation"].to_numpy()[::4], deviation.astype(np.int64))


def test_whitening_of_flat_short_and_missing_vectors(spark):
    def whitened(rows):
        return whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id", "component").collect()

    assert whitened([]) == [] and whitened([(1, None, 0, 0)]) == [] and whitened([(1, [], 0, 0)]) == []
    same = whitened([(k, [1.0, 2.0], 0, 0) for k in range(5)])
    assert [r["whitened"] for r in same] == [None] * 10 and {r["deviation"] for r in same} == {0}
    line = whitened([(1, [1.0], 0, 0), (2, [3.0, 0.0], 0, 0)])
    assert [None if r["whitened"] is None else round(abs(r["whitened"]), 9) for r in line] == [1, None, 1, None]


def grid(frame):
    return frame.where(usable(F.col("embedding"))).select("vec_id", "label", grid_vector(F.col("embedding")).alias("x"))


def brute_force(ids, labels, x, anchors):
    out = set()
    for a in np.nonzero(anchors)[0]:
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            near = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out |= {(ids[a], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(near[:3], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    x = rng.integers(-300, 300, size=(1500, 5))
    x[200:700] = x[200]  # one vector that a third of the rows share
    labels = rng.integers(0, 4, size=len(x))
    ids = rng.permutation(len(x)) * 3
    frame = spark.createDataFrame([(int(i), int(c), v.tolist()) for i, c, v in zip(ids, labels, x, strict=True)], "vec_id long, label int, x array<long>")
    found = mine_hard_negatives(frame.repartition(7), F.col("vec_id") % 50 == 0).collect()
    want = brute_force(ids, labels, x, ids % 50 == 0)
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 0


def test_hard_negatives_of_odd_rows(spark):
    def mined(rows):
        return [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, x array<long>"), F.col("vec_id") == 0).collect()]

    assert mined([]) == [] and mined([(0, 1, [1, 2])]) == [] and mined([(1, 1, [1]), (2, 1, [1])]) == []
    rows = [(0, 1, [10, 0]), (1, 1, [10]), (2, 2, [7, 5]), (3, 2, [9, 9]), (4, None, [9, 0]), (5, 2, None), (None, 2, [9, 0])]
    want = [(0, 1, 1, 3, 100, 90), (0, 1, 2, 2, 100, 70)]
    assert sorted(mined(rows)) == want and sorted(mined(rows + rows)) == want
    assert mined([(0, 1, [10]), (1, 1, [-10]), (2, 2, [-7])]) == []


def test_nodes_cover_their_points_and_separate_their_children():
    rng = np.random.default_rng(2)
    points = rng.integers(-99, 99, size=(3000, 3))
    tree = build_tree(np.arange(3000), np.zeros(3000, int), points)
    lifted = np.column_stack([tree.points.astype(float), np.zeros(3000)])
    norms = (lifted**2).sum(axis=1)
    lifted[:, -1] = np.sqrt(norms.max() - norms)
    for k in range(len(tree.centre)):
        inside = lifted[tree.start[k] : tree.end[k]]
        assert np.linalg.norm(inside - tree.centre[k], axis=1).max() <= tree.radius[k] + 1e-6
        children = range(tree.child[k], tree.child[k + 1])
        assert not children or sum(tree.end[c] - tree.start[c] for c in children) == len(inside)
        gaps = [np.linalg.norm(tree.centre[a] - tree.centre[b]) for a in children for b in children if a < b]
        assert not gaps or min(gaps) >= max(tree.radius[c] for c in children) - 1e-6
