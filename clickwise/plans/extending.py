"""Between two trainings: let serving cover users and products that are new."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.config import AlsSettings
from clickwise.operators.folding import factors_of_newcomers
from clickwise.operators.neighbours import item_vectors
from clickwise.plans.serving import ServingBundle
from clickwise.sources.tables import read_table, write_table


def write_extended_factors(
    matrix: DataFrame, user_factors: DataFrame, item_factors: DataFrame, folder: str, als: AlsSettings = AlsSettings()
) -> DataFrame:
    """Write ``user_factors`` and ``item_factors`` with new rows added to ``folder``; returns the new rows."""
    spark = matrix.sparkSession
    path = os.path.join(folder, "new_factors")
    write_table(factors_of_newcomers(matrix, user_factors, item_factors, als), path)
    new = read_table(spark, path)
    for name, kind, key, old in (
        ("user_factors", "user", "user_id", user_factors),
        ("item_factors", "item", "product_id", item_factors),
    ):
        added = new.where(F.col("kind") == kind).select(F.col("id").alias(key), "features")
        write_table(old.select(key, "features").unionByName(added), os.path.join(folder, name))
    return new


def with_newcomers(bundle: ServingBundle, matrix: DataFrame, folder: str, als: AlsSettings = AlsSettings()) -> ServingBundle:
    """The bundle with factors for newcomers of a current interaction matrix, written to ``folder``.

    A stored neighbour index lacks the new products, so neighbours are searched exactly.
    """
    write_extended_factors(matrix, bundle.user_factors, bundle.item_factors, folder, als)
    users, items = (read_table(matrix.sparkSession, os.path.join(folder, n)) for n in ("user_factors", "item_factors"))
    return replace(bundle, matrix=matrix, user_factors=users, item_factors=items, vectors=item_vectors(items), index=None)
