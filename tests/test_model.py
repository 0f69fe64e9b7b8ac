"""Factor model and neighbour index properties on the whole sf0.01 log."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickwise.operators import interactions, neighbours
from clickwise.plans.derived import ShopTables

from .conftest import table_dir


@pytest.fixture(scope="module")
def split(spark):
    t = ShopTables(spark, table_dir("sf0.01"))
    return interactions.train_test_split(t.matrix).persist()


def test_split_is_reproducible_and_near_share(spark, split):
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert total >= 10_000
    assert abs(counts["train"] / total - 0.8) <= 0.01
    again = interactions.train_test_split(split.drop("split").repartition(7)).withColumnRenamed("split", "again")
    diff = again.join(split, ["user_id", "product_id"]).where("again <> split")
    assert diff.count() == 0


def test_lsh_distances_exact_and_recall(spark):
    t = ShopTables(spark, table_dir("sf0.01"))
    exact = neighbours.nearest_products_exact(t.vectors, t.requests)
    approx = neighbours.similar_products_lsh(t.vectors, t.requests)
    recall = neighbours.neighbour_recall(exact, approx).agg(F.avg("recall")).first()[0]
    assert recall >= 0.75
    both = approx.join(exact, ["anchor_id", "product_id"]).where(F.abs(approx["dist_col"] - exact["dist_col"]) > 1e-9)
    assert both.count() == 0
    assert approx.groupBy("anchor_id").count().where("count > 50").count() == 0


def test_item_vectors_are_unit_or_zero(spark):
    v = ShopTables(spark, table_dir("sf0.01")).vectors
    norms = v.select(F.aggregate("norm_vector", F.lit(0.0), lambda a, x: a + x * x).alias("n")).collect()
    assert all(abs(r.n - 1) < 1e-9 or r.n == 0 for r in norms)
