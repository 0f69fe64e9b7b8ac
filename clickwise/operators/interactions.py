"""The time-decayed implicit-feedback matrix and what is read from it.

Each enriched event's weight halves every ``half_life_days`` before the
newest event; a user-product pair's interaction is the log-compressed,
capped, weighted sum of its decayed views, carts and purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.config import CART, PURCHASE, VIEW, InteractionSettings
from clickwise.operators.features import ENRICH_EVENTS_SQL

PAIR_KEY = ("user_id", "product_id")
MATRIX_COLUMNS = ("user_id", "product_id", "views", "carts", "purchases", "interaction")


def event_decay(enriched: DataFrame, settings: InteractionSettings = InteractionSettings()) -> DataFrame:
    """Age in days before the newest event and its half-life weight, for every event.

    The newest timestamp enters as a scalar subquery, so it is computed once
    by an ungrouped aggregation and never collected to the driver.
    """
    newest = enriched.select(F.unix_micros(F.max("event_time"))).scalar()
    recency = (newest - F.unix_micros("event_time")).cast("double") / F.lit(1e6 * 86400.0)
    return enriched.select(
        *enriched.columns,
        recency.alias("recency"),
        F.pow(F.lit(0.5), recency / F.lit(settings.half_life_days)).alias("recency_coef"),
    )


def decayed_interactions(decayed: DataFrame) -> DataFrame:
    """Sum of decay weights per (user, product) and event type; 0 when a type is absent."""

    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("event_type") == kind, F.col("recency_coef"))), F.lit(0.0))

    return decayed.groupBy(*PAIR_KEY).agg(
        total(VIEW).alias("views"), total(CART).alias("carts"), total(PURCHASE).alias("purchases")
    )


def interaction_strength(settings: InteractionSettings = InteractionSettings()):
    """min(log10(1 + wv * views + wc * carts + wp * purchases), cap)."""
    raw = F.log10(
        F.lit(1.0)
        + F.lit(settings.view_weight) * F.col("views")
        + F.lit(settings.cart_weight) * F.col("carts")
        + F.lit(settings.purchase_weight) * F.col("purchases")
    )
    return F.when(raw > F.lit(settings.cap), F.lit(settings.cap)).otherwise(raw)


def interaction_matrix(decayed_pairs: DataFrame, settings: InteractionSettings = InteractionSettings()) -> DataFrame:
    """Decayed pair totals plus the interaction strength; zero-strength pairs stay (they are seen)."""
    return decayed_pairs.select(*decayed_pairs.columns, interaction_strength(settings).alias("interaction"))


def strongest_interactions(matrix: DataFrame, n: int = 20) -> DataFrame:
    """The n strongest pairs (ties: smaller user, then product)."""
    return matrix.orderBy(F.col("interaction").desc(), "user_id", "product_id").limit(n)


def requested_users(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL user ids of a request log."""
    return requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def of_requesting_users(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows whose user is in the request log."""
    users = requested_users(requests)
    return rows.join(users, rows["user_id"] == users["user_id"], "left_semi")


def user_history(matrix: DataFrame, requests: DataFrame) -> DataFrame:
    """Each requesting user's matrix rows, most purchased first, numbered by position."""
    rows = of_requesting_users(matrix, requests)
    w = Window.partitionBy("user_id").orderBy(
        F.col("purchases").desc(), F.col("interaction").desc(), F.col("product_id").asc()
    )
    return rows.select(*matrix.columns, F.row_number().over(w).alias("position"))


def train_test_split(matrix: DataFrame, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Label every pair 'train' or 'test' by a seeded hash of its key.

    The label depends only on (user_id, product_id) and the seed, never on
    partitioning, row order or the pair's values.
    """
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in PAIR_KEY]), F.lit(buckets))
    split = F.when(u < F.lit(int(round(train_share * buckets))), F.lit("train")).otherwise(F.lit("test"))
    return matrix.select(*matrix.columns, split.alias("split"))


# --- reference SQL (DuckDB) -------------------------------------------------

EVENT_DECAY_SQL = f"""
WITH e AS ({ENRICH_EVENTS_SQL}), t AS (SELECT max(event_time) AS newest FROM e),
d AS (SELECT e.*, (epoch_us(t.newest) - epoch_us(e.event_time)) / 1e6 / 86400.0 AS recency FROM e, t)
SELECT *, pow(0.5, recency / 20.0) AS recency_coef FROM d
"""

DECAYED_INTERACTIONS_SQL = f"""
SELECT user_id, product_id,
       coalesce(sum(recency_coef) FILTER (WHERE event_type = 'view'), 0.0) AS views,
       coalesce(sum(recency_coef) FILTER (WHERE event_type = 'cart'), 0.0) AS carts,
       coalesce(sum(recency_coef) FILTER (WHERE event_type = 'purchase'), 0.0) AS purchases
FROM ({EVENT_DECAY_SQL}) GROUP BY user_id, product_id
"""

INTERACTION_MATRIX_SQL = f"""
SELECT *, least(log10(1 + 0.1 * views + 0.3 * carts + 1.0 * purchases), 2.0) AS interaction
FROM ({DECAYED_INTERACTIONS_SQL})
"""

STRONGEST_INTERACTIONS_SQL = f"""
SELECT * FROM ({INTERACTION_MATRIX_SQL}) ORDER BY interaction DESC, user_id, product_id LIMIT 20
"""

USER_HISTORY_SQL = f"""
SELECT m.*, CAST(row_number() OVER (PARTITION BY m.user_id
                                    ORDER BY purchases DESC, interaction DESC, product_id) AS INTEGER) AS position
FROM ({INTERACTION_MATRIX_SQL}) m
WHERE m.user_id IN (SELECT user_id FROM serve_requests WHERE user_id IS NOT NULL)
"""
