"""Approximate popularity of any period from sketches stored per day.

A sketch stands for the distinct (user, session) visits of one product on one
UTC day. Sketches merge without counting a visit twice, so a new day costs one
day's work, late events are just added to their day, and adding the same events
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.config import ServingSettings
from clickwise.functions.parsing import utc_date_string
from clickwise.operators.popularity import top_n_with_rank

#: Binary logarithm of a sketch's slots. Estimates have a standard error of 1.15 %; a sketch takes at most
#: 8 KB, and far less for a product with few visits.
SKETCH_BITS = 13


def visit_sketches(enriched: DataFrame) -> DataFrame:
    """``event_date, product_id, visits``: a sketch per UTC day and product; events without a session add nothing."""
    visit = F.when(F.col("user_session").isNotNull(), F.xxhash64("user_id", "user_session"))
    day = utc_date_string("event_time").cast("date").alias("event_date")
    return enriched.groupBy(day, "product_id").agg(F.hll_sketch_agg(visit, F.lit(SKETCH_BITS)).alias("visits"))


def add_visits(enriched: DataFrame, path: str) -> None:
    """Add the sketches of new events to the table at ``path``, which is partitioned by day."""
    sketches = visit_sketches(enriched).hint("rebalance", "event_date")
    sketches.write.mode("append").partitionBy("event_date").parquet(path)


def _merged(sketches: DataFrame, *keys: str | Column) -> DataFrame:
    visits = F.hll_sketch_estimate(F.hll_union_agg("visits")).cast("double")
    return sketches.groupBy(*keys).agg(visits.alias("unique_combinations"))


def approx_popular_products(
    sketches: DataFrame,
    first_day: str | None = None,
    last_day: str | None = None,
    n: int = ServingSettings.popular_size,
) -> DataFrame:
    """The n products with most visits from ``first_day`` to ``last_day``, both included (ties: smaller id).

    Only the partitions of these days are read.
    """
    if first_day:
        sketches = sketches.where(F.col("event_date") >= F.lit(first_day).cast("date"))
    if last_day:
        sketches = sketches.where(F.col("event_date") <= F.lit(last_day).cast("date"))
    return top_n_with_rank(
        _merged(sketches, "product_id"), n, F.col("unique_combinations").desc(), F.col("product_id").asc()
    )


def approx_popular_by_week(sketches: DataFrame, n: int = ServingSettings.popular_size) -> DataFrame:
    """The n products with most visits of every week from Monday to Sunday, ranked 1..n (ties: smaller id)."""
    week = F.date_sub("event_date", F.weekday("event_date")).alias("week_start")
    order = Window.partitionBy("week_start").orderBy(F.col("unique_combinations").desc(), "product_id")
    ranked = _merged(sketches, week, "product_id").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n)
