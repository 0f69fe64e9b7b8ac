"""Neighbour search along curves against brute force."""

from itertools import product

import numpy as np
import pytest

from clickwise.llm.curve_neighbours import CurveSettings, curve_keys, hilbert_keys, nearest_by_curves


def brute_force(rows, asked, k=5):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return {
        i: [j for _, j in sorted((-round(float(x[at] @ x[b]), 12), int(ids[b])) for b in range(len(ids)) if b != at)][:k]
        for at, i in enumerate(ids.tolist())
        if i in asked
    }


def test_curve_visits_every_cell_by_single_steps():
    grid = np.array(list(product(range(8), repeat=3)))
    path = grid[np.argsort(hilbert_keys(grid, 3))]
    assert len(set(hilbert_keys(grid, 3).tolist())) == 512
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_each_curve_is_shifted_by_a_share_of_the_grid():
    vectors = np.random.default_rng(2).normal(size=(500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    settings = CurveSettings(dimensions=1)
    middles = np.median(curve_keys(vectors, settings), axis=0)
    assert np.ptp(middles) > (1 << settings.bits) / 2


def test_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=32).tolist()) for i in range(1500)]
    odd = [(5000, None), (5050, [0.0] * 32), (5100, [1.0]), (5150, [None] * 32), (5200, [float("nan")] * 32), (5250, []), rows[3]]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest_by_curves(vectors, lambda i: i % 50 == 0, settings=CurveSettings(piece_rows=10)).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    wanted = brute_force(rows, set(range(0, 1500, 50)))
    assert set(found) == set(wanted)
    assert all(sorted(best) == [1, 2, 3, 4, 5] for best in found.values())
    assert np.mean([i in {v for v, _ in found[q].values()} for q, best in wanted.items() for i in best]) >= 0.9


@pytest.mark.parametrize("share", [0.33, 0.6])
def test_vectors_outside_a_dense_group_find_their_neighbours_in_it(spark, share):
    draw = np.random.default_rng(5)
    common = draw.normal(size=64)
    dense = np.arange(6000) % 100 < 100 * share
    vectors = common + draw.normal(size=(6000, 64)) * np.where(dense, 0.05, 1)[:, None]
    order = draw.permutation(6000)
    rows, outside = list(enumerate(vectors[order].tolist())), np.flatnonzero(~dense[order])
    asked = set(outside[outside % 50 == 0].tolist())
    found = {}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for r in nearest_by_curves(table, lambda i: i % 50 == 0).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    recall = np.mean([i in found[q] for q, best in brute_force(rows, asked).items() for i in best])
    assert recall >= 0.9, recall


def test_copies_give_their_smallest_ids(spark):
    rows = [(i, [1.0, 2.0, 2.0]) for i in range(400)] + [(1000, [1.0, 2.0, 2.1]), (1001, [-1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_by_curves(vectors, lambda i: i % 100 == 0, k=3).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    assert sorted(found[0]) == [(1, 1), (2, 2), (3, 3)]
    assert sorted(found[300]) == sorted(found[1000]) == [(1, 0), (2, 1), (3, 2)]


def test_fewer_candidates_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (7, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_by_curves(vectors, lambda i: i == 0).collect()] == [(0, 1, 7, 0.0)]
    assert nearest_by_curves(vectors.limit(0), lambda i: i == 0).count() == 0
