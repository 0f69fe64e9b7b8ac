"""Explaining a few answers of a saved training run without reading its whole log.

``write_histories`` lays the run's events and pairs out by user and by
product, in hash buckets that are folders of their own. A request then reads
only the buckets of the users or products it names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import explain, interactions
from clickwise.sources.tables import read_table, write_table

#: Each history: the table of the run it comes from, its key, and the columns it keeps (None: all).
HISTORIES = {
    "pairs_by_user": ("interactions", "user_id", None),
    "events_by_user": ("enriched_events", "user_id", ["user_id", "product_id", "user_session", "category_code"]),
    "events_by_product": ("enriched_events", "product_id", ["product_id", "category_code"]),
}


def _source(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    table, _, columns = HISTORIES[name]
    return read_table(spark, os.path.join(run_dir, table)).select(columns or "*")


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.hash(F.col(key).cast("bigint")), F.lit(buckets))


def write_histories(spark: SparkSession, run_dir: str, buckets: int = 64) -> None:
    """Write all histories of a run to its folder ``histories``.

    Choose ``buckets`` so that one bucket is quickly read: their number is
    stored with the table. A large bucket, as of a very busy user, is written by several tasks.
    """
    for name, (_, key, _) in HISTORIES.items():
        rows = _source(spark, run_dir, name).withColumns({"buckets": F.lit(buckets), "bucket": _bucket(key, buckets)})
        path = os.path.join(run_dir, "histories", name)
        write_table(rows, path, partition_by=["buckets", "bucket"], sort_within=["buckets", "bucket", key])


def bucket_rows(spark: SparkSession, run_dir: str, name: str, wanted: DataFrame) -> DataFrame:
    """The rows of a history in all buckets that hold a key of ``wanted``, a table of distinct keys."""
    key = HISTORIES[name][1]
    schema = _source(spark, run_dir, name).schema.add("buckets", "integer").add("bucket", "integer")
    stored = spark.read.schema(schema).parquet(os.path.join(run_dir, "histories", name))
    first = stored.select("buckets").first()
    # At most as many numbers as there are buckets come to the driver.
    asked = wanted.select(_bucket(key, first["buckets"]).alias("bucket")).distinct().collect() if first else []
    return stored.where(F.col("bucket").isin([r["bucket"] for r in asked])).drop("buckets", "bucket")


def user_history(spark: SparkSession, run_dir: str, requests: DataFrame) -> DataFrame:
    """The pairs of each requesting user, most purchased first."""
    rows = bucket_rows(spark, run_dir, "pairs_by_user", interactions.requested_users(requests))
    return interactions.user_history(rows, requests)


def user_trail(spark: SparkSession, run_dir: str, requests: DataFrame) -> DataFrame:
    """Every sessioned event of each requesting user."""
    rows = bucket_rows(spark, run_dir, "events_by_user", interactions.requested_users(requests))
    return explain.user_trail(rows, requests)


def product_codes(spark: SparkSession, run_dir: str, requests: DataFrame) -> DataFrame:
    """The category code of every event of each requested product."""
    rows = bucket_rows(spark, run_dir, "events_by_product", explain.requested_products(requests))
    return explain.product_codes(rows, requests)


def explain_answers(spark: SparkSession, run_dir: str, answers: DataFrame, requests: DataFrame) -> DataFrame:
    """For every product served to a user, the part of the user's history in its category code."""
    profiles = read_table(spark, os.path.join(run_dir, "product_profiles"))
    return explain.explain_recommendations(answers, requests, user_trail(spark, run_dir, requests), profiles)
