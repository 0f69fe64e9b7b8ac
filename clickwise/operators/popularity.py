"""Popularity lists: the cold-start answers and best sellers.

Popularity is the number of distinct (user, session) visits of a product.
Spark plans the distinct count as a map-side deduplication of
(product, user, session) followed by a count per product, so a product
holding a large share of all events costs one partial count per task, not a
hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.config import ServingSettings
from clickwise.operators.features import ENRICH_EVENTS_SQL, PRODUCT_PROFILES_SQL


def visit_counts(enriched: DataFrame, *keys: str) -> DataFrame:
    """Distinct (user, session) visits per key; events without a session count as none."""
    return enriched.groupBy(*keys).agg(F.count_distinct("user_id", "user_session").alias("unique_combinations"))


def visits_by_category(events: DataFrame) -> DataFrame:
    """Visits of each product, in each category its events name and altogether, from one shuffle of the events.

    ``unique_combinations`` are the distinct visits in the category. A visit that
    names several categories is only in the ``first_visits`` of one, so these add up to the product's visits.
    """
    visit = ["product_id", "user_id", "user_session"]
    named = events.select(*visit, "category_id").repartition(*visit).distinct()
    first = F.row_number().over(Window.partitionBy(*visit).orderBy("category_id")) == 1
    in_session = F.col("user_session").isNotNull()
    return named.withColumn("_first", first).groupBy("category_id", "product_id").agg(
        F.count_if(in_session).alias("unique_combinations"), F.count_if(in_session & F.col("_first")).alias("first_visits")
    )


def top_n_with_rank(df: DataFrame, n: int, *order) -> DataFrame:
    """The first n rows in the given order, numbered 1..n in a ``rank`` column.

    The limit runs as a distributed top-k (each task keeps its n best), and
    the numbering only ever sees those n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(*df.columns, F.row_number().over(Window.orderBy(*order)).alias("rank"))


def popular_products(enriched: DataFrame, n: int = ServingSettings.popular_size) -> DataFrame:
    """The n products with most distinct (user, session) visits, ranked 1..n (ties: smaller id)."""
    return most_visited(visit_counts(enriched, "product_id"), n)


def most_visited(visits: DataFrame, n: int = ServingSettings.popular_size) -> DataFrame:
    """The popular products, given every product's visits."""
    return top_n_with_rank(visits, n, F.col("unique_combinations").desc(), F.col("product_id").asc())


def popular_per_category(enriched: DataFrame, top: int = ServingSettings.per_category_rank) -> DataFrame:
    """Products with visit rank <= top within each category; ties share a rank (gaps follow).

    Spark runs ``rank() <= top`` as a window group limit, cutting each
    category to its leaders before and after the shuffle.
    """
    return category_leaders(visit_counts(enriched, "category_id", "product_id"), top)


def category_leaders(visits: DataFrame, top: int = ServingSettings.per_category_rank) -> DataFrame:
    """The leaders of every category, given the visits of every category and product."""
    w = Window.partitionBy("category_id").orderBy(F.col("unique_combinations").desc())
    ranked = visits.select("category_id", "product_id", "unique_combinations", F.rank().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= top)


def top_purchased_products(profiles: DataFrame, n: int = 50) -> DataFrame:
    """The n best-selling products with their whole profile rows (ties: smaller id)."""
    return profiles.orderBy(F.col("purchases").desc(), F.col("product_id").asc()).limit(n)


# --- reference SQL (DuckDB) -------------------------------------------------

POPULAR_PRODUCTS_SQL = f"""
SELECT product_id, unique_combinations,
       CAST(row_number() OVER (ORDER BY unique_combinations DESC, product_id) AS INTEGER) AS rank
FROM (SELECT product_id, count(DISTINCT (user_id, user_session)) FILTER (WHERE user_session IS NOT NULL)
               AS unique_combinations
      FROM ({ENRICH_EVENTS_SQL}) GROUP BY product_id)
ORDER BY unique_combinations DESC, product_id LIMIT 50
"""

POPULAR_PER_CATEGORY_SQL = f"""
SELECT * FROM (
  SELECT category_id, product_id, unique_combinations,
         CAST(rank() OVER (PARTITION BY category_id ORDER BY unique_combinations DESC) AS INTEGER) AS rank
  FROM (SELECT category_id, product_id,
               count(DISTINCT (user_id, user_session)) FILTER (WHERE user_session IS NOT NULL) AS unique_combinations
        FROM ({ENRICH_EVENTS_SQL}) GROUP BY category_id, product_id))
WHERE rank <= 5
"""

TOP_PURCHASED_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_PROFILES_SQL}) ORDER BY purchases DESC, product_id LIMIT 50
"""
