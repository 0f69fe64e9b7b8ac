"""Product, category and user features, global priors, relative prices, smoothing.

Inputs are the cleaned (or enriched) event log; outputs are one row per
entity. Aggregations over events are split in two where a distinct count is
needed: first per (entity, product), which Spark reduces map-side, then per
entity. That avoids the row-multiplying ``Expand`` of several
``count(DISTINCT ...)`` and keeps a hot product's rows out of any one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.config import (
    CART,
    CATEGORY_SMOOTHING,
    PRODUCT_SMOOTHING,
    PURCHASE,
    VIEW,
    RelativePriceSettings,
    SmoothingSizes,
)
from clickwise.functions.rates import catalogue_rates, ratio_or_zero, smoothed, user_rates
from clickwise.operators.cleaning import CLEAN_EVENTS_SQL

# price ranges per e-fold of the price in which quartiles are searched
PRICE_RANGES = 64
RATE_COLUMNS = ("purchase_per_view", "cart_per_view", "purchase_per_cart")


def _is(kind: str):
    return F.col("event_type") == F.lit(kind)


def funnel_counts() -> list:
    """views, carts, purchases: rows whose type is exactly that type."""
    return [
        F.count_if(_is(VIEW)).alias("views"),
        F.count_if(_is(CART)).alias("carts"),
        F.count_if(_is(PURCHASE)).alias("purchases"),
    ]


def product_features(clean: DataFrame) -> DataFrame:
    """Per product: category, funnel counts, mean price, first and last event, rates.

    The category is the one of the product's earliest event that has a
    category id (ties: smaller id, then smaller code, NULL code last).

    Events are first reduced per (product, category, code) with numeric
    buffers only, which Spark runs as a map-side hash aggregation; the
    category choice, whose ordering mixes time and text, then runs on that
    product-sized table instead of sorting every event.
    """
    groups = clean.groupBy("product_id", "category_id", "category_code").agg(
        *funnel_counts(),
        F.sum("price").alias("_ps"),
        F.count("price").alias("_pn"),
        F.min("event_time").alias("first_date"),
        F.max("event_time").alias("last_date"),
    )
    category_order = F.when(
        F.col("category_id").isNotNull(),
        F.struct(
            F.col("first_date"),
            F.col("category_id"),
            F.col("category_code").isNull(),
            F.col("category_code"),
        ),
    )
    per_product = groups.groupBy("product_id").agg(
        F.min_by(F.struct("category_id", "category_code"), category_order).alias("_cat"),
        F.sum("views").alias("views"),
        F.sum("carts").alias("carts"),
        F.sum("purchases").alias("purchases"),
        F.try_divide(F.sum("_ps"), F.when(F.sum("_pn") > 0, F.sum("_pn").cast("double"))).alias("price"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return per_product.select(
        "product_id",
        F.col("_cat.category_id").alias("category_id"),
        F.col("_cat.category_code").alias("category_code"),
        "views",
        "carts",
        "purchases",
        "price",
        "first_date",
        "last_date",
        *catalogue_rates(),
    )


def category_features(clean: DataFrame) -> DataFrame:
    """Per category: code, product count, funnel counts, rates and average product price.

    ``average_price`` is the mean price of each product's earliest event
    (smallest non-NULL price on ties), counted in that event's category.

    The log is read once: events are counted per (category, product, code,
    price) with the time of the first one, in numeric buffers that Spark reduces
    map-side by hashing. Prices of a product are few, so what follows is
    product-sized, also the search for the product's earliest event.
    """
    groups = clean.where(F.col("category_id").isNotNull()).groupBy(
        "category_id", "product_id", "category_code", "price"
    ).agg(*funnel_counts(), F.min("event_time").alias("first"))
    by_age = Window.partitionBy("product_id").orderBy(
        "first", F.col("price").isNull(), "price", "category_id", "category_code"
    )
    aged = groups.withColumn("earliest", F.row_number().over(by_age) == 1)
    per_category = aged.groupBy("category_id").agg(
        F.min("category_code").alias("category_code"),
        F.count_distinct("product_id").alias("number_of_products"),
        F.sum("views").alias("views"),
        F.sum("carts").alias("carts"),
        F.sum("purchases").alias("purchases"),
        F.avg(F.when(F.col("earliest"), F.col("price"))).alias("average_price"),
        F.count_if("earliest").alias("first_seen"),
    )
    return per_category.where(F.col("first_seen") > 0).select(
        "category_id",
        "category_code",
        "number_of_products",
        "views",
        "carts",
        "purchases",
        *catalogue_rates(),
        "average_price",
    )


def user_features(enriched: DataFrame) -> DataFrame:
    """Per user: funnel counts, distinct products per type, price habits, dates, rates."""

    def when_type(kind, value):
        return F.when(_is(kind), F.col(value))

    pairs = enriched.groupBy("user_id", "product_id").agg(
        *funnel_counts(),
        F.sum(when_type(VIEW, "price")).alias("pv_s"),
        F.count(when_type(VIEW, "price")).alias("pv_n"),
        F.sum(when_type(PURCHASE, "price")).alias("pp_s"),
        F.count(when_type(PURCHASE, "price")).alias("pp_n"),
        F.sum(when_type(VIEW, "relative_price")).alias("rv_s"),
        F.count(when_type(VIEW, "relative_price")).alias("rv_n"),
        F.sum(when_type(PURCHASE, "relative_price")).alias("rp_s"),
        F.count(when_type(PURCHASE, "relative_price")).alias("rp_n"),
        F.min("event_time").alias("first_date"),
        F.max("event_time").alias("last_date"),
    )

    def mean(s, n):
        return F.try_divide(F.sum(s), F.when(F.sum(n) > 0, F.sum(n).cast("double")))

    users = pairs.groupBy("user_id").agg(
        F.sum("views").alias("views"),
        F.sum("carts").alias("carts"),
        F.sum("purchases").alias("purchases"),
        F.count_if(F.col("views") > 0).alias("distinct_products_viewed"),
        F.count_if(F.col("carts") > 0).alias("distinct_products_carted"),
        F.count_if(F.col("purchases") > 0).alias("distinct_products_purchased"),
        mean("pv_s", "pv_n").alias("average_price_viewed"),
        mean("pp_s", "pp_n").alias("average_price_purchased"),
        mean("rv_s", "rv_n").alias("avg_relative_price_viewed"),
        mean("rp_s", "rp_n").alias("avg_relative_price_purchased"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return users.select(
        "user_id",
        "views",
        "carts",
        "purchases",
        "distinct_products_viewed",
        "distinct_products_carted",
        "distinct_products_purchased",
        "average_price_viewed",
        "average_price_purchased",
        "avg_relative_price_viewed",
        "avg_relative_price_purchased",
        "first_date",
        "last_date",
        *user_rates(),
    )


def global_rates(raw: DataFrame) -> DataFrame:
    """Store-wide rates over the raw log (every row, before cleaning): the smoothing priors."""
    totals = raw.agg(*funnel_counts())
    return totals.select(
        "views",
        "carts",
        "purchases",
        ratio_or_zero("purchases", "views").alias("purchase_per_view"),
        ratio_or_zero("carts", "views").alias("cart_per_view"),
        ratio_or_zero("purchases", "carts").alias("purchase_per_cart"),
    )


def _priced_products(products: DataFrame) -> DataFrame:
    return products.where(F.col("category_id").isNotNull() & F.col("price").isNotNull()).select(
        "category_id", "product_id", "price"
    )


def _with_iqr(quartiles: DataFrame, settings: RelativePriceSettings) -> DataFrame:
    return quartiles.select(
        "category_id",
        "q1",
        "median",
        "q3",
        F.greatest(F.col("q3") - F.col("q1"), F.lit(settings.min_iqr)).alias("iqr"),
    )


def category_price_quartiles(
    products: DataFrame, settings: RelativePriceSettings = RelativePriceSettings()
) -> DataFrame:
    """Exact quartiles of product prices per category: the ceil(p * n)-th smallest price.

    ``approx_category_price_quartiles`` gives them in one pass, within an error.
    """
    return _with_iqr(price_quartiles(_priced_products(products), "category_id"), settings)


def price_quartiles(prices: DataFrame, *keys: str) -> DataFrame:
    """Exact quartiles of ``price`` within each group of ``keys``, with the number of prices as ``n``.

    Prices are counted in narrow ranges first. Their totals tell which range
    holds each quartile, and only the distinct prices of those ranges are put in
    order, each range by itself. So no task sorts a whole group.
    """
    size = F.signum("price") * F.log1p(F.abs("price"))
    counted = prices.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("k"))
    ranged = counted.withColumn("range", F.floor(size * F.lit(PRICE_RANGES)))
    ranges = ranged.groupBy(*keys, "range").agg(F.sum("k").alias("held"))
    in_order = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.select(
        *keys,
        "range",
        (F.sum("held").over(in_order) - F.col("held")).alias("before"),
        "held",
        F.sum("held").over(Window.partitionBy(*keys)).alias("n"),
    )
    place = lambda p: F.ceil(F.lit(p) * F.col("n"))
    holds = lambda p: (place(p) > F.col("before")) & (place(p) <= F.col("before") + F.col("held"))
    chosen = placed.where(holds(0.25) | holds(0.5) | holds(0.75))
    running = Window.partitionBy(*keys, "range").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(chosen, [*keys, "range"]).withColumn("upto", F.col("before") + F.sum("k").over(running))
    nth = lambda p: F.min(F.when(holds(p) & (F.col("upto") >= place(p)), F.col("price")))
    return ranked.groupBy(*keys).agg(
        F.first("n").alias("n"), nth(0.25).alias("q1"), nth(0.5).alias("median"), nth(0.75).alias("q3")
    )


def approx_category_price_quartiles(
    products: DataFrame, settings: RelativePriceSettings = RelativePriceSettings()
) -> DataFrame:
    """Category price quartiles from Spark's quantile summary (``percentile_approx``)."""
    q = _priced_products(products).groupBy("category_id").agg(
        F.percentile_approx("price", [0.25, 0.5, 0.75], settings.approx_accuracy).alias("_q")
    )
    quartiles = q.select(
        "category_id", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    return _with_iqr(quartiles, settings)


def relative_prices(
    products: DataFrame, quartiles: DataFrame, settings: RelativePriceSettings = RelativePriceSettings()
) -> DataFrame:
    """Price as a robust z-score in its category, clipped to +-clip; NULL price stays NULL."""
    joined = products.where(F.col("category_id").isNotNull()).select("product_id", "category_id", "price").join(
        quartiles.select("category_id", "median", "iqr"), "category_id", "inner"
    )
    z = (F.col("price") - F.col("median")) / F.col("iqr")
    bound = F.lit(settings.clip)
    clipped = F.when(z > bound, bound).when(z < -bound, -bound).otherwise(z)
    return joined.select("product_id", clipped.alias("relative_price"))


def enrich_events(clean: DataFrame, prices: DataFrame) -> DataFrame:
    """Cleaned events of products that have a relative price, with that price attached."""
    return clean.join(prices.select("product_id", "relative_price"), "product_id", "inner").select(
        *clean.columns, "relative_price"
    )


def _smooth_rates(df: DataFrame, prior: dict, sizes: SmoothingSizes) -> list:
    return [
        smoothed("purchase_per_view", "views", prior["purchase_per_view"], sizes.per_view).alias(
            "purchase_per_view"
        ),
        smoothed("cart_per_view", "views", prior["cart_per_view"], sizes.per_view).alias("cart_per_view"),
        smoothed("purchase_per_cart", "carts", prior["purchase_per_cart"], sizes.per_cart).alias(
            "purchase_per_cart"
        ),
    ]


def smoothed_category_rates(
    categories: DataFrame, priors: DataFrame, sizes: SmoothingSizes = CATEGORY_SMOOTHING
) -> DataFrame:
    """Category rates shrunk toward the store-wide rates for low-traffic categories.

    The one-row priors enter as a single struct-valued scalar subquery,
    evaluated once per query.
    """
    packed = priors.select(F.struct(*RATE_COLUMNS).alias("p")).scalar()
    prior = {r: packed[r] for r in RATE_COLUMNS}
    kept = [c for c in categories.columns if c not in RATE_COLUMNS]
    rates = _smooth_rates(categories, prior, sizes)
    out = categories.select(*kept, *rates)
    return out.select(*categories.columns)


def product_profiles(
    products: DataFrame,
    prices: DataFrame,
    smoothed_categories: DataFrame,
    sizes: SmoothingSizes = PRODUCT_SMOOTHING,
) -> DataFrame:
    """Serving's product table: features, relative price, rates shrunk toward the category's."""
    cat = smoothed_categories.select(
        "category_id", *[F.col(r).alias(f"_prior_{r}") for r in RATE_COLUMNS]
    )
    joined = products.join(prices.select("product_id", "relative_price"), "product_id", "inner").join(
        cat, "category_id", "inner"
    )
    prior = {r: F.col(f"_prior_{r}") for r in RATE_COLUMNS}
    kept = [c for c in products.columns if c not in RATE_COLUMNS]
    out = joined.select(*kept, *_smooth_rates(joined, prior, sizes), "relative_price")
    return out.select(*products.columns, "relative_price")


# --- reference SQL (DuckDB) -------------------------------------------------
# Views: shop_events. Each constant is a whole statement over the raw log.

_RATES_SQL = """
  CASE WHEN views = 0 THEN NULL ELSE purchases / views END AS purchase_per_view,
  CASE WHEN views = 0 THEN NULL ELSE carts / views END AS cart_per_view,
  CASE WHEN carts = 0 THEN CAST(purchases AS DOUBLE) ELSE purchases / carts END AS purchase_per_cart"""

_FUNNEL_SQL = """
  count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases"""

PRODUCT_FEATURES_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
f AS (SELECT product_id, category_id, category_code,
             row_number() OVER (PARTITION BY product_id
                                ORDER BY event_time, category_id, category_code NULLS LAST) AS rn
      FROM c WHERE category_id IS NOT NULL),
a AS (SELECT product_id, {_FUNNEL_SQL}, avg(price) AS price,
             min(event_time) AS first_date, max(event_time) AS last_date
      FROM c GROUP BY product_id)
SELECT a.product_id, f.category_id, f.category_code, views, carts, purchases, price, first_date, last_date,
       {_RATES_SQL}
FROM a LEFT JOIN f ON a.product_id = f.product_id AND f.rn = 1
"""

CATEGORY_FEATURES_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE category_id IS NOT NULL),
agg AS (SELECT category_id, min(category_code) AS category_code,
               count(DISTINCT product_id) AS number_of_products, {_FUNNEL_SQL}
        FROM c GROUP BY category_id),
fe AS (SELECT category_id, price,
              row_number() OVER (PARTITION BY product_id ORDER BY event_time, price NULLS LAST, category_id) AS rn
       FROM c),
ap AS (SELECT category_id, avg(price) AS average_price FROM fe WHERE rn = 1 GROUP BY category_id)
SELECT category_id, category_code, number_of_products, views, carts, purchases, {_RATES_SQL}, average_price
FROM agg JOIN ap USING (category_id)
"""

GLOBAL_RATES_SQL = f"""
SELECT views, carts, purchases,
       CASE WHEN views = 0 THEN 0.0 ELSE purchases / views END AS purchase_per_view,
       CASE WHEN views = 0 THEN 0.0 ELSE carts / views END AS cart_per_view,
       CASE WHEN carts = 0 THEN 0.0 ELSE purchases / carts END AS purchase_per_cart
FROM (SELECT {_FUNNEL_SQL} FROM shop_events)
"""

CATEGORY_PRICE_QUARTILES_SQL = f"""
WITH p AS (SELECT category_id, price FROM ({PRODUCT_FEATURES_SQL})
           WHERE category_id IS NOT NULL AND price IS NOT NULL),
r AS (SELECT category_id, price, row_number() OVER (PARTITION BY category_id ORDER BY price) AS rn,
             count(*) OVER (PARTITION BY category_id) AS n FROM p),
q AS (SELECT category_id,
             min(price) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
             min(price) FILTER (WHERE rn >= ceil(0.5 * n)) AS median,
             min(price) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3
      FROM r GROUP BY category_id)
SELECT category_id, q1, median, q3, greatest(q3 - q1, 1.0) AS iqr FROM q
"""

RELATIVE_PRICES_SQL = f"""
WITH z AS (SELECT p.product_id, (p.price - q.median) / q.iqr AS z
           FROM ({PRODUCT_FEATURES_SQL}) p JOIN ({CATEGORY_PRICE_QUARTILES_SQL}) q USING (category_id))
SELECT product_id, CASE WHEN z > 5 THEN 5.0 WHEN z < -5 THEN -5.0 ELSE z END AS relative_price FROM z
"""

ENRICH_EVENTS_SQL = f"""
SELECT c.*, r.relative_price FROM ({CLEAN_EVENTS_SQL}) c JOIN ({RELATIVE_PRICES_SQL}) r USING (product_id)
"""

USER_FEATURES_SQL = f"""
WITH e AS ({ENRICH_EVENTS_SQL}),
u AS (SELECT user_id, {_FUNNEL_SQL},
             count(DISTINCT product_id) FILTER (WHERE event_type = 'view') AS distinct_products_viewed,
             count(DISTINCT product_id) FILTER (WHERE event_type = 'cart') AS distinct_products_carted,
             count(DISTINCT product_id) FILTER (WHERE event_type = 'purchase') AS distinct_products_purchased,
             avg(price) FILTER (WHERE event_type = 'view') AS average_price_viewed,
             avg(price) FILTER (WHERE event_type = 'purchase') AS average_price_purchased,
             avg(relative_price) FILTER (WHERE event_type = 'view') AS avg_relative_price_viewed,
             avg(relative_price) FILTER (WHERE event_type = 'purchase') AS avg_relative_price_purchased,
             min(event_time) AS first_date, max(event_time) AS last_date
      FROM e GROUP BY user_id)
SELECT * EXCLUDE (views, carts, purchases, distinct_products_viewed, distinct_products_carted,
                  distinct_products_purchased, average_price_viewed, average_price_purchased,
                  avg_relative_price_viewed, avg_relative_price_purchased, first_date, last_date),
       views, carts, purchases, distinct_products_viewed, distinct_products_carted, distinct_products_purchased,
       average_price_viewed, average_price_purchased, avg_relative_price_viewed, avg_relative_price_purchased,
       first_date, last_date,
       CASE WHEN views = 0 THEN CAST(purchases AS DOUBLE) ELSE purchases / views END AS purchase_per_view,
       CASE WHEN views = 0 THEN CAST(carts AS DOUBLE) ELSE carts / views END AS cart_per_view,
       CASE WHEN carts = 0 THEN CAST(purchases AS DOUBLE) ELSE purchases / carts END AS purchase_per_cart
FROM u
"""


def _smooth_sql(rate: str, n: str, prior: str, m: int) -> str:
    return (
        f"CASE WHEN {rate} IS NULL THEN {prior} WHEN {n} < {m} "
        f"THEN ({rate} * {n} + {prior} * ({m} - {n})) / {m} ELSE {rate} END"
    )


SMOOTHED_CATEGORY_RATES_SQL = f"""
WITH c AS ({CATEGORY_FEATURES_SQL}), g AS ({GLOBAL_RATES_SQL})
SELECT c.category_id, c.category_code, c.number_of_products, c.views, c.carts, c.purchases,
       {_smooth_sql('c.purchase_per_view', 'c.views', 'g.purchase_per_view', 2000)} AS purchase_per_view,
       {_smooth_sql('c.cart_per_view', 'c.views', 'g.cart_per_view', 2000)} AS cart_per_view,
       {_smooth_sql('c.purchase_per_cart', 'c.carts', 'g.purchase_per_cart', 200)} AS purchase_per_cart,
       c.average_price
FROM c, g
"""

PRODUCT_PROFILES_SQL = f"""
WITH p AS ({PRODUCT_FEATURES_SQL}), r AS ({RELATIVE_PRICES_SQL}), s AS ({SMOOTHED_CATEGORY_RATES_SQL})
SELECT p.product_id, p.category_id, p.category_code, p.views, p.carts, p.purchases, p.price,
       p.first_date, p.last_date,
       {_smooth_sql('p.purchase_per_view', 'p.views', 's.purchase_per_view', 1000)} AS purchase_per_view,
       {_smooth_sql('p.cart_per_view', 'p.views', 's.cart_per_view', 1000)} AS cart_per_view,
       {_smooth_sql('p.purchase_per_cart', 'p.carts', 's.purchase_per_cart', 100)} AS purchase_per_cart,
       r.relative_price
FROM p JOIN r USING (product_id) JOIN s ON p.category_id = s.category_id
"""
