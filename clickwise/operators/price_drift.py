"""How category prices moved between two months.

Relative prices compare a product with its category's median and spread. Once
those have moved, stored relative prices describe last month's shop and need
computing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.config import RelativePriceSettings
from clickwise.functions.parsing import utc_date_string
from clickwise.operators.cleaning import CLEAN_EVENTS_SQL
from clickwise.operators.features import PRODUCT_FEATURES_SQL, price_quartiles

#: Changes are rounded so that sums taken in another order don't show as movement.
CHANGE_DECIMALS = 8


def category_price_drift(
    clean: DataFrame,
    products: DataFrame,
    old_month: str = "2025-10",
    new_month: str = "2025-11",
    settings: RelativePriceSettings = RelativePriceSettings(),
) -> DataFrame:
    """Median and quartiles of product prices per category in two UTC months, and their change.

    A product's price in a month is the mean of its priced events. ``median_shift``
    is the median's change in units of relative price: over the old spread between
    quartiles, or over 1 where that is smaller.
    """
    month = F.substring(utc_date_string("event_time"), 1, 7)
    monthly = (
        clean.where(F.col("price").isNotNull() & month.isin(old_month, new_month))
        .groupBy("product_id", month.alias("month"))
        .agg(F.avg("price").alias("price"))
    )
    categories = products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")
    quartiles = price_quartiles(monthly.join(categories, "product_id"), "category_id", "month")

    def of(name: str, wanted: str):
        return F.max(F.when(F.col("month") == wanted, F.col(name)))

    sides = quartiles.groupBy("category_id").agg(
        *(of(name, old_month).alias(f"{name}_old") for name in ("n", "q1", "median", "q3")),
        *(of(name, new_month).alias(f"{name}_new") for name in ("n", "q1", "median", "q3")),
    )

    def change(name: str):
        return F.col(f"{name}_new") - F.col(f"{name}_old")

    spread = F.greatest(F.col("q3_old") - F.col("q1_old"), F.lit(settings.min_iqr))
    return sides.select(
        "category_id",
        F.coalesce("n_old", F.lit(0)).alias("products_old"),
        F.coalesce("n_new", F.lit(0)).alias("products_new"),
        "median_old",
        "median_new",
        *(F.round(change(name), CHANGE_DECIMALS).alias(f"{name}_change") for name in ("q1", "median", "q3")),
        F.round(change("median") / spread, CHANGE_DECIMALS).alias("median_shift"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------

_MONTH_QUARTILES_SQL = """
SELECT category_id, count(*) AS n, min(price) FILTER (WHERE rn >= ceil(0.25 * k)) AS q1,
       min(price) FILTER (WHERE rn >= ceil(0.5 * k)) AS median, min(price) FILTER (WHERE rn >= ceil(0.75 * k)) AS q3
FROM (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY price) AS rn,
             count(*) OVER (PARTITION BY category_id) AS k FROM m WHERE month = {month})
GROUP BY category_id"""

CATEGORY_PRICE_DRIFT_SQL = f"""
WITH e AS (SELECT product_id, month(event_time) AS month, avg(price) AS price
           FROM ({CLEAN_EVENTS_SQL}) WHERE price IS NOT NULL GROUP BY ALL),
m AS (SELECT e.month, p.category_id, e.price
      FROM e JOIN ({PRODUCT_FEATURES_SQL}) p ON p.product_id = e.product_id WHERE p.category_id IS NOT NULL),
o AS ({_MONTH_QUARTILES_SQL.format(month=10)}), n AS ({_MONTH_QUARTILES_SQL.format(month=11)})
SELECT category_id, coalesce(o.n, 0) AS products_old, coalesce(n.n, 0) AS products_new,
       o.median AS median_old, n.median AS median_new, round(n.q1 - o.q1, 8) AS q1_change,
       round(n.median - o.median, 8) AS median_change, round(n.q3 - o.q3, 8) AS q3_change,
       round((n.median - o.median) / greatest(o.q3 - o.q1, 1.0), 8) AS median_shift
FROM o FULL JOIN n USING (category_id)
"""
