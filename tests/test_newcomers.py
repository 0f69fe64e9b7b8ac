"""Factors of users and products that are new since training, against every possible set of zeros."""

from __future__ import annotations

import os
from itertools import product

import numpy as np

from clickwise.config import AlsSettings
from clickwise.operators.folding import factors_of_newcomers, least_nonnegative
from clickwise.plans import reports
from clickwise.plans.extending import write_extended_factors
from clickwise.sources.tables import new_run_dir

from .conftest import table_dir

FACTORS = "{} bigint, features array<float>"
PAIRS = "user_id int, product_id int, interaction double"


def best_of_all_zero_sets(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least x'ax / 2 - b'x without negative values, by solving for every choice of zeros."""
    found = []
    for chosen in product([False, True], repeat=len(b)):
        free, x = np.array(chosen), np.zeros(len(b))
        if free.any():
            x[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
        if (x >= 0).all():
            found.append((x @ a @ x / 2 - b @ x, tuple(x)))
    return np.array(min(found)[1])


def exact_factors(interactions: np.ndarray, others: np.ndarray, reg: float) -> np.ndarray:
    weight, wanted = 1 + interactions, interactions > 0
    a = (others * weight[:, None]).T @ others + reg * wanted.sum() * np.eye(others.shape[1])
    return best_of_all_zero_sets(a, (others * (weight * wanted)[:, None]).sum(axis=0))


def test_least_nonnegative_values_equal_the_best_of_all_zero_sets():
    rng = np.random.default_rng(5)
    for _ in range(300):
        rows = rng.random((6, 5)) * (rng.random((6, 5)) < 0.6)
        a, b = rows.T @ rows + 0.005 * np.eye(5), rng.normal(size=5)
        np.testing.assert_allclose(least_nonnegative(a, b), best_of_all_zero_sets(a, b), atol=1e-6, rtol=1e-6)
    assert not least_nonnegative(np.eye(3), np.zeros(3)).any()


def test_newcomers_get_the_factors_that_training_would_give_them(spark):
    rng = np.random.default_rng(7)
    als = AlsSettings(rank=4)
    items = {i: rng.random(4).astype(np.float32) for i in range(1, 13)} | {13: np.zeros(4, np.float32)}
    users = {u: rng.random(4).astype(np.float32) for u in range(1, 6)}
    strengths = {(9, i): float(rng.random()) for i in range(1, 8)} | {(3, 50): 0.7, (5, 50): 1.4}
    # A pair without strength, a user of new products only, and one whose only product has no factors above zero.
    strengths |= {(9, 8): 0.0, (10, 50): 1.0, (11, 1): 0.0, (12, 13): 0.5, (1, 1): 0.5}
    matrix = spark.createDataFrame([(*pair, r) for pair, r in strengths.items()], PAIRS)
    tables = [
        spark.createDataFrame([(i, list(map(float, f))) for i, f in rows.items()], FACTORS.format(key))
        for rows, key in ((users, "user_id"), (items, "product_id"))
    ]
    found = {(r.kind, r.id): r.features for r in factors_of_newcomers(matrix, *tables, als).collect()}
    assert set(found) == {("user", 9), ("user", 12), ("item", 50)}

    def expected(rows, strength):
        values = np.array([strength(other) for other in rows])
        return exact_factors(values, np.array([*rows.values()], dtype=float), als.reg_param)

    np.testing.assert_allclose(found["user", 9], expected(items, lambda i: strengths.get((9, i), 0.0)), atol=1e-5)
    np.testing.assert_allclose(found["item", 50], expected(users, lambda u: strengths.get((u, 50), 0.0)), atol=1e-5)
    assert not any(found["user", 12])

    folder = new_run_dir(spark, "newcomers")
    write_extended_factors(matrix, *tables, folder, als)
    written = {r.user_id: r.features for r in spark.read.parquet(os.path.join(folder, "user_factors")).collect()}
    assert set(written) == {*users, 9, 12} and all(written[u] == users[u].tolist() for u in users)


def test_no_newcomers_without_known_rows(spark):
    matrix = spark.createDataFrame([(1, 2, 1.0)], PAIRS)
    tables = [spark.createDataFrame([], FACTORS.format(key)) for key in ("user_id", "product_id")]
    assert factors_of_newcomers(matrix, *tables).count() == 0


def test_new_rows_of_the_whole_log_are_unknown_to_the_model(spark):
    new = reports.extend_model(spark, table_dir("odd"))
    users = spark.read.parquet(os.path.join(table_dir("odd"), "user_factors.parquet"))
    rows = new.where("kind = 'user'")
    assert rows.count() > 0 and rows.join(users, rows["id"] == users["user_id"]).count() == 0
    assert new.where("exists(features, x -> x < 0) or size(features) <> 15").count() == 0
