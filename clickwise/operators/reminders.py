"""Products left in the cart, for reminder messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.config import CART, PURCHASE, REMOVE_FROM_CART
from clickwise.operators.cleaning import ACCEPTED_EVENTS_SQL

PAIR = ["user_id", "product_id"]


def _latest_price(at: str) -> F.Column:
    """The time and price of the latest row; of equal times the smallest price, and a NULL price only if alone."""
    return F.max(F.when(F.col(at).isNotNull(), F.struct(F.col(at).alias("at"), (-F.col("price")).alias("minus_price"))))


def current_prices(events: DataFrame) -> DataFrame:
    """Every product's price on its latest event that has one.

    A product has few different prices, so the first aggregation leaves little to order.
    """
    priced = events.where(F.col("price").isNotNull()).groupBy("product_id", "price")
    latest = priced.agg(F.max("event_time").alias("_at")).groupBy("product_id").agg(_latest_price("_at").alias("_last"))
    return latest.select("product_id", (-F.col("_last.minus_price")).alias("price_now"))


def cart_reminders(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Products whose last cart event was followed by neither a purchase nor a removal, with the price then and now.

    ``events`` are all usable events, repeated carts included. ``purchases``
    are sales recorded outside the log; they end a cart like a logged purchase.
    """
    kind = F.col("event_type")
    logged = (
        events.where(kind.isin(CART, PURCHASE, REMOVE_FROM_CART))
        .groupBy(*PAIR, "price")
        .agg(
            F.max(F.when(kind == CART, F.col("event_time"))).alias("carted"),
            F.max(F.when(kind != CART, F.col("event_time"))).alias("ended"),
        )
    )
    sold = purchases.groupBy(*PAIR).agg(F.max("purchased_at").alias("ended"))
    pairs = (
        logged.unionByName(sold, allowMissingColumns=True)
        .groupBy(*PAIR)
        .agg(_latest_price("carted").alias("_cart"), F.max("ended").alias("_ended"))
    )
    left = pairs.where(F.col("_cart").isNotNull() & (F.col("_ended").isNull() | (F.col("_ended") < F.col("_cart.at"))))
    return left.join(current_prices(events), "product_id", "left").select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("product_id").cast("int").alias("product_id"),
        F.col("_cart.at").alias("carted_at"),
        (-F.col("_cart.minus_price")).alias("price_carted"),
        "price_now",
    )


# --- reference SQL (DuckDB) -------------------------------------------------

CART_REMINDERS_SQL = f"""
WITH e AS ({ACCEPTED_EVENTS_SQL}),
c AS (SELECT user_id, product_id, max(event_time) AS carted_at FROM e WHERE event_type = 'cart' GROUP BY ALL),
n AS (SELECT product_id, max(event_time) AS t FROM e WHERE price IS NOT NULL GROUP BY ALL)
SELECT c.user_id, c.product_id, c.carted_at,
       (SELECT min(price) FROM e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
          AND e.event_type = 'cart' AND e.event_time = c.carted_at) AS price_carted,
       (SELECT min(price) FROM e JOIN n ON n.product_id = e.product_id AND n.t = e.event_time
        WHERE e.product_id = c.product_id) AS price_now
FROM c
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
                    AND e.event_type IN ('purchase', 'remove_from_cart') AND e.event_time >= c.carted_at)
  AND NOT EXISTS (SELECT 1 FROM store_purchases p WHERE p.user_id = c.user_id AND p.product_id = c.product_id
                    AND p.purchased_at >= c.carted_at)
"""
