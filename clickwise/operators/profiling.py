"""Profiling of the raw log before cleaning: NULLs, types, cardinalities, traffic.

All of these read the log as stored. Each is one aggregation, planned with
partial (map-side) aggregation so the shuffle carries per-group partials
rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.config import CART, PURCHASE, VIEW
from clickwise.functions.parsing import parse_event_time, utc_date_string
from clickwise.operators.cleaning import CLEAN_EVENTS_SQL, PARSE_EVENTS_SQL, parse_events


def null_profile(raw: DataFrame) -> DataFrame:
    """Number of NULLs in every column of the log, one output column per input column."""
    return raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])


def event_type_shares(raw: DataFrame) -> DataFrame:
    """Rows per raw event type (exact text, NULL as its own row) and percentage share."""
    counts = raw.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    # the grouped frame has one row per distinct type text; the total is taken over it
    total = F.sum("events").over(Window.partitionBy())
    return counts.select(
        "event_type",
        "events",
        (F.lit(100.0) * F.col("events") / total).alias("pct"),
    )


DISTINCT_COLUMNS = {
    "products": "product_id",
    "category_ids": "category_id",
    "category_codes": "category_code",
    "users": "user_id",
    "sessions": "user_session",
}


def distinct_counts(raw: DataFrame) -> DataFrame:
    """Exact distinct non-NULL raw texts of five id columns.

    Each count reads and shuffles its own column only; counted together, every
    row would be copied once for each column.
    """
    counts = [raw.select(c).distinct().agg(F.count(c)).scalar().alias(name) for name, c in DISTINCT_COLUMNS.items()]
    return raw.sparkSession.range(1).select(*counts)


def approx_distinct_counts(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the same five counts, as doubles.

    ``rsd`` is the relative standard deviation; 0.01 keeps the estimate well
    inside a 5% error bound while each sketch stays a few kilobytes.
    """
    return raw.agg(
        *[F.approx_count_distinct(c, rsd).cast("double").alias(name) for name, c in DISTINCT_COLUMNS.items()]
    )


def product_category_dependency(raw: DataFrame) -> DataFrame:
    """How many products carry exactly one, several or no category id."""
    per_product = (
        raw.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("category_id").alias("n"))
    )
    return per_product.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("n") == 1).alias("one_category"),
        F.count_if(F.col("n") >= 2).alias("several_categories"),
        F.count_if(F.col("n") == 0).alias("no_category"),
    )


def categories_with_code(raw: DataFrame) -> DataFrame:
    """Number of raw category id groups (NULL is a group) and how many carry a code."""
    groups = raw.groupBy("category_id").agg(F.max(F.col("category_code").isNotNull()).alias("has_code"))
    return groups.agg(
        F.count(F.lit(1)).alias("categories"),
        F.count_if(F.col("has_code")).alias("with_code"),
    )


def daily_sessions(raw: DataFrame) -> DataFrame:
    """Distinct sessions per UTC calendar day; a session over midnight counts on both days."""
    dated = raw.select(utc_date_string(parse_event_time("event_time")).alias("date"), "user_session")
    return (
        dated.groupBy("date")
        .agg(F.count_distinct("user_session").alias("sessions"))
        .orderBy(F.col("date").asc_nulls_last())
    )


def raw_pair_counts(raw: DataFrame, n: int = 20) -> DataFrame:
    """The n user-product pairs with most carts in the uncleaned log.

    Counts are NULL, not 0, when the pair has no event of that type.
    """
    typed = parse_events(raw).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())

    def count_of(kind: str):
        return F.sum(F.when(F.col("event_type") == kind, F.lit(1))).cast("bigint")

    pairs = typed.groupBy("user_id", "product_id").agg(
        count_of(VIEW).alias("views"), count_of(CART).alias("carts"), count_of(PURCHASE).alias("purchases")
    )
    return pairs.orderBy(
        F.col("carts").desc_nulls_last(), F.col("user_id").asc(), F.col("product_id").asc()
    ).limit(n)


# --- reference SQL (DuckDB) -------------------------------------------------

NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE event_time IS NULL) AS event_time,
       count(*) FILTER (WHERE event_type IS NULL) AS event_type,
       count(*) FILTER (WHERE product_id IS NULL) AS product_id,
       count(*) FILTER (WHERE category_id IS NULL) AS category_id,
       count(*) FILTER (WHERE category_code IS NULL) AS category_code,
       count(*) FILTER (WHERE brand IS NULL) AS brand,
       count(*) FILTER (WHERE price IS NULL) AS price,
       count(*) FILTER (WHERE user_id IS NULL) AS user_id,
       count(*) FILTER (WHERE user_session IS NULL) AS user_session
FROM shop_events
"""

EVENT_TYPE_SHARES_SQL = """
SELECT event_type, count(*) AS events, 100.0 * count(*) / (SELECT count(*) FROM shop_events) AS pct
FROM shop_events GROUP BY event_type
"""

DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT product_id) AS products, count(DISTINCT category_id) AS category_ids,
       count(DISTINCT category_code) AS category_codes, count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) AS sessions
FROM shop_events
"""

PRODUCT_CATEGORY_DEPENDENCY_SQL = """
SELECT count(*) AS products,
       count(*) FILTER (WHERE n = 1) AS one_category,
       count(*) FILTER (WHERE n >= 2) AS several_categories,
       count(*) FILTER (WHERE n = 0) AS no_category
FROM (SELECT product_id, count(DISTINCT category_id) AS n FROM shop_events
      WHERE product_id IS NOT NULL GROUP BY product_id)
"""

CATEGORIES_WITH_CODE_SQL = """
SELECT count(*) AS categories, count(*) FILTER (WHERE has_code) AS with_code
FROM (SELECT category_id, bool_or(category_code IS NOT NULL) AS has_code FROM shop_events GROUP BY category_id)
"""

DAILY_SESSIONS_SQL = f"""
SELECT strftime(event_time, '%Y-%m-%d') AS date, count(DISTINCT user_session) AS sessions
FROM ({PARSE_EVENTS_SQL}) GROUP BY 1 ORDER BY 1 NULLS LAST
"""

RAW_PAIR_COUNTS_SQL = f"""
SELECT user_id, product_id,
       CAST(sum(CASE WHEN event_type = 'view' THEN 1 END) AS BIGINT) AS views,
       CAST(sum(CASE WHEN event_type = 'cart' THEN 1 END) AS BIGINT) AS carts,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN 1 END) AS BIGINT) AS purchases
FROM ({PARSE_EVENTS_SQL}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id
ORDER BY carts DESC NULLS LAST, user_id, product_id LIMIT 20
"""


def session_funnel(clean: DataFrame) -> DataFrame:
    """Per UTC day: sessions, and how many viewed, carted and bought, with session conversion rates.

    A session (a non-NULL session id) belongs to the day of its first
    cleaned event. ``cart_rate`` is carting over viewing sessions and
    ``purchase_rate`` buying over carting sessions, NULL without a
    denominator. Sessions are reduced map-side before the per-day count.
    """
    per_session = (
        clean.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.min("event_time").alias("start"),
            F.max(F.col("event_type") == VIEW).alias("viewed"),
            F.max(F.col("event_type") == CART).alias("carted"),
            F.max(F.col("event_type") == PURCHASE).alias("bought"),
        )
    )
    per_day = per_session.groupBy(utc_date_string("start").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed").alias("viewing_sessions"),
        F.count_if("carted").alias("carting_sessions"),
        F.count_if("bought").alias("buying_sessions"),
    )
    return per_day.select(
        "*",
        F.try_divide(F.col("carting_sessions").cast("double"), F.when(F.col("viewing_sessions") > 0, F.col("viewing_sessions"))).alias("cart_rate"),
        F.try_divide(F.col("buying_sessions").cast("double"), F.when(F.col("carting_sessions") > 0, F.col("carting_sessions"))).alias("purchase_rate"),
    ).orderBy("date")


SESSION_FUNNEL_SQL = f"""
WITH s AS (SELECT user_session, min(event_time) AS start,
                  bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'cart') AS carted,
                  bool_or(event_type = 'purchase') AS bought
           FROM ({CLEAN_EVENTS_SQL}) WHERE user_session IS NOT NULL GROUP BY user_session),
d AS (SELECT strftime(start, '%Y-%m-%d') AS date, count(*) AS sessions,
             count(*) FILTER (WHERE viewed) AS viewing_sessions,
             count(*) FILTER (WHERE carted) AS carting_sessions,
             count(*) FILTER (WHERE bought) AS buying_sessions
      FROM s GROUP BY 1)
SELECT *, carting_sessions / nullif(viewing_sessions, 0) AS cart_rate,
       buying_sessions / nullif(carting_sessions, 0) AS purchase_rate
FROM d ORDER BY date
"""
