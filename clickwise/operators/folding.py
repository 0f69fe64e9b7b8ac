"""Factors for users and products that appeared after training.

With the other side's factors fixed, each new row's factors are the solution
of a small least-squares problem, the one that training solves in turn for
every row. Its matrix is a sum over the row's interactions, which Spark adds up
in parts before the shuffle, so a new product that everyone visits is no
burden to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.config import AlsSettings
from clickwise.functions.vectors import as_doubles


def _products(rank: int, weight: Column | None = None) -> Column:
    """Sums of products of every two factors ``y``, as the rows of one half of a symmetric matrix."""
    pairs = [F.col("y")[i] * F.col("y")[j] for i in range(rank) for j in range(i + 1)]
    return F.array(*(F.coalesce(F.sum(p if weight is None else weight * p), F.lit(0.0)) for p in pairs))


def least_nonnegative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x without negative values that minimises x'ax / 2 - b'x, for a positive definite ``a``.

    Values join the free set one at a time, steepest first, and leave it when
    they would turn negative.
    """
    x, free = np.zeros(len(b)), np.zeros(len(b), dtype=bool)
    least_slope = 1e-12 * np.abs(b).max(initial=0.0)
    while True:
        slope = np.where(free, 0.0, b - a @ x)
        if slope.max(initial=0.0) <= least_slope:
            return x
        entering = slope.argmax()
        free[entering] = True
        while True:
            target = np.zeros(len(b))
            target[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
            negative = free & (target <= 0)
            if not negative.any():
                break
            if negative[entering] and x[entering] == 0:
                return x  # the slope was only rounding
            places = np.flatnonzero(negative)
            steps = x[places] / (x[places] - target[places])
            x = x + steps.min() * (target - x)
            leaving = places[steps <= steps.min()]
            free[leaving], x[leaving] = False, 0.0
        x = target


def _solve(rank: int):
    lower = np.tril_indices(rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            everyone, own, wanted = (
                batch.column(c).flatten().to_numpy().reshape(len(ids), -1) for c in ("everyone", "own", "b")
            )
            matrices = np.zeros((len(ids), rank, rank))
            matrices[:, *lower] = everyone + own
            matrices[:, lower[1], lower[0]] = matrices[:, *lower]
            matrices[:, np.arange(rank), np.arange(rank)] += batch.column("ridge").to_numpy()[:, None]
            found = [least_nonnegative(a, b).astype(np.float32) for a, b in zip(matrices, wanted)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.list_(pa.float32()))], ["id", "features"])

    return run


def new_factors(pairs: DataFrame, known: DataFrame, other: DataFrame, als: AlsSettings = AlsSettings()) -> DataFrame:
    """``id, features`` of every id of ``pairs`` that isn't ``known`` and interacted with a row of ``other``.

    ``pairs`` has columns ``id, other_id, interaction``, ``known`` an ``id``,
    and ``other`` ``other_id, features``. New rows don't influence each other.
    """
    vectors = other.select("other_id", as_doubles("features").alias("y"))
    everyone = vectors.agg(_products(als.rank)).scalar()
    r = F.lit(als.alpha) * F.col("interaction")
    fresh = pairs.where(F.col("interaction") > 0).join(known, "id", "left_anti").join(vectors, "other_id")
    sums = fresh.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        _products(als.rank, r).alias("own"),
        F.array(*(F.sum((r + 1) * F.col("y")[i]) for i in range(als.rank))).alias("b"),
        (F.count(F.lit(1)) * F.lit(als.reg_param)).alias("ridge"),
    )
    return sums.select("id", everyone.alias("everyone"), "own", "b", "ridge").mapInArrow(_solve(als.rank), "id bigint, features array<float>")


def factors_of_newcomers(
    matrix: DataFrame, user_factors: DataFrame, item_factors: DataFrame, als: AlsSettings = AlsSettings()
) -> DataFrame:
    """``kind, id, features`` of users and products of the matrix that the model doesn't know yet.

    Those whose interactions are all with others that are new get no row.
    """
    users = user_factors.select(F.col("user_id").alias("id"), "features")
    items = item_factors.select(F.col("product_id").alias("id"), "features")
    by_user = matrix.select(F.col("user_id").alias("id"), F.col("product_id").alias("other_id"), "interaction")
    by_item = matrix.select(F.col("product_id").alias("id"), F.col("user_id").alias("other_id"), "interaction")
    found = {
        "user": new_factors(by_user, users.select("id"), items.withColumnRenamed("id", "other_id"), als),
        "item": new_factors(by_item, items.select("id"), users.withColumnRenamed("id", "other_id"), als),
    }
    user_rows, item_rows = (rows.select(F.lit(kind).alias("kind"), "id", "features") for kind, rows in found.items())
    return user_rows.unionByName(item_rows)
