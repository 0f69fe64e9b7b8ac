"""Explanations: what a requesting user did and what a requested product carries.

Requests select users or products with a left semi join, so each history is
read once however many requests name it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.features import ENRICH_EVENTS_SQL
from clickwise.operators.interactions import requested_users


def requested_products(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL product ids of a request log."""
    return requests.where(F.col("product_id").isNotNull()).select("product_id").distinct()


def user_trail(enriched: DataFrame, requests: DataFrame) -> DataFrame:
    """Every sessioned event of each requesting user: product, session, category code."""
    users = requested_users(requests)
    rows = enriched.where(F.col("user_session").isNotNull()).join(
        users, enriched["user_id"] == users["user_id"], "left_semi"
    )
    return rows.select(
        F.col("user_id").cast("bigint").alias("user_id"), "product_id", "user_session", "category_code"
    )


def user_category_counts(trail: DataFrame) -> DataFrame:
    """Events per (user, category code) of a trail; the NULL code is its own group."""
    return trail.groupBy("user_id", "category_code").agg(F.count(F.lit(1)).alias("events"))


def product_codes(enriched: DataFrame, requests: DataFrame) -> DataFrame:
    """The category code of every event of each requested product."""
    products = requested_products(requests)
    rows = enriched.join(products, enriched["product_id"] == products["product_id"], "left_semi")
    return rows.select(F.col("product_id").cast("bigint").alias("product_id"), "category_code")


def explain_recommendations(
    answers: DataFrame, requests: DataFrame, trail: DataFrame, profiles: DataFrame
) -> DataFrame:
    """For every product served to a user, the part of the user's history in that product's category code.

    Codes match whole, regardless of case and of spaces around them. The share is
    NULL for a product without a code and for a user without history.
    """

    def plain(code: str):
        return F.trim(F.lower(code))

    by_code = trail.groupBy("user_id", plain("category_code").alias("_code")).agg(F.count(F.lit(1)).alias("_matching"))
    counted = F.when(F.col("_code").isNotNull(), F.struct("_code", "_matching"))
    histories = by_code.groupBy("user_id").agg(
        F.sum("_matching").alias("_events"), F.map_from_entries(F.collect_list(counted)).alias("_by_code")
    )
    # A user's few counts go with each request, so served products, which are many, are only joined twice.
    asked = requests.where(F.col("user_id").isNotNull()).select("request_id", "user_id").distinct().join(histories, "user_id", "left")
    codes = profiles.select(F.col("product_id").cast("bigint").alias("product_id"), "category_code")
    rows = answers.select("request_id", "product_id", "rank").join(codes, "product_id", "left").join(asked, "request_id")
    found = F.coalesce(F.try_element_at("_by_code", plain("category_code")), F.lit(0))
    matching = F.when(F.col("category_code").isNotNull(), found)
    return rows.select(
        "request_id",
        "user_id",
        "product_id",
        "rank",
        "category_code",
        F.coalesce("_events", F.lit(0)).alias("user_events"),
        matching.alias("matching_events"),
        (matching / F.col("_events")).alias("share"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------

USER_TRAIL_SQL = f"""
SELECT CAST(user_id AS BIGINT) AS user_id, product_id, user_session, category_code
FROM ({ENRICH_EVENTS_SQL})
WHERE user_session IS NOT NULL
  AND user_id IN (SELECT user_id FROM serve_requests WHERE user_id IS NOT NULL)
"""

USER_CATEGORY_COUNTS_SQL = f"""
SELECT user_id, category_code, count(*) AS events FROM ({USER_TRAIL_SQL}) GROUP BY user_id, category_code
"""

PRODUCT_CODES_SQL = f"""
SELECT CAST(product_id AS BIGINT) AS product_id, category_code FROM ({ENRICH_EVENTS_SQL})
WHERE product_id IN (SELECT product_id FROM serve_requests WHERE product_id IS NOT NULL)
"""
