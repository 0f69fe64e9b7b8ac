"""Products seen in the same visits.

A similar-items list from behaviour alone: it needs no trained vectors, so it
also covers products that are newer than the model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.features import ENRICH_EVENTS_SQL


def product_visits(enriched: DataFrame) -> DataFrame:
    """The distinct ``products`` of every visit, a user's session, as one list."""
    rows = enriched.where(F.col("user_session").isNotNull())
    visits = rows.groupBy("user_id", "user_session").agg(F.collect_set("product_id").alias("products"))
    return visits.select("products")


def viewed_together(visits: DataFrame, k: int = 50, task_pairs: int = 2_000_000) -> DataFrame:
    """The k products that share most of their visits with each product.

    ``overlap`` is the number of shared visits over the visits that hold either
    product. Visits are dealt out by product as lists, which are far smaller than
    the pairs they stand for, so the number of tasks follows the number of pairs:
    each has at most about ``task_pairs``.
    """
    size = F.size("products").cast("bigint")
    tasks = math.ceil((visits.agg(F.sum(size * size)).first()[0] or 1) / task_pairs)
    # With fewer partitions than usual, the joins below would deal out all pairs again.
    tasks = max(tasks, int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    totals = visits.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("_a"))
    other_totals = totals.select(F.col("product_id").alias("other_id"), F.col("_a").alias("_b"))
    shared = (
        visits.where(size > 1)
        .select(F.explode("products").alias("other_id"), "products")
        .repartition(tasks, "other_id")
        .select("other_id", F.explode("products").alias("product_id"))
        .where(F.col("product_id") != F.col("other_id"))
        .groupBy("other_id", "product_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    counted = shared.join(other_totals.hint("shuffle_hash"), "other_id").repartition(tasks, "product_id")
    scored = counted.join(totals.hint("shuffle_hash"), "product_id").select(
        "product_id", "other_id", "visits", (F.col("visits") / (F.col("_a") + F.col("_b") - F.col("visits"))).alias("overlap")
    )
    order = Window.partitionBy("product_id").orderBy(
        F.col("overlap").desc(), F.col("visits").desc(), F.col("other_id").asc()
    )
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


# --- reference SQL (DuckDB) -------------------------------------------------

VIEWED_TOGETHER_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, user_session, product_id FROM ({ENRICH_EVENTS_SQL}) WHERE user_session IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM v GROUP BY product_id),
s AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS visits
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.user_session = b.user_session AND a.product_id <> b.product_id
      GROUP BY ALL),
o AS (SELECT s.product_id, s.other_id, s.visits, s.visits / (a.n + b.n - s.visits) AS overlap
      FROM s JOIN n a ON a.product_id = s.product_id JOIN n b ON b.product_id = s.other_id)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY overlap DESC, visits DESC, other_id) AS INTEGER)
              AS rank FROM o)
WHERE rank <= 50
"""
