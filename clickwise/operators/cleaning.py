"""Typing, quarantine, cart deduplication and data-quality checks of the raw log.

The raw log is untyped text. ``parse_events`` types it without losing rows,
``rejected_events`` keeps what the cleaner cannot use (with a reason), and
``clean_events`` is the single starting point of every feature, matrix and
popularity job.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.config import CART, KNOWN_EVENT_TYPES
from clickwise.functions.parsing import parse_event_time, parse_int, parse_long, parse_price
from clickwise.sources.events import RAW_EVENT_COLUMNS

log = logging.getLogger(__name__)

EVENT_COLUMNS = RAW_EVENT_COLUMNS

REJECT_REASONS = ("bad_time", "bad_product", "bad_user", "no_type")

QUALITY_RULES = (
    "bad_time",
    "bad_product",
    "bad_user",
    "bad_category",
    "bad_price",
    "unknown_type",
    "no_session",
    "exact_repeat",
)


def typed_columns() -> list[Column]:
    """The nine typed columns of a raw row, in log order."""
    return [
        parse_event_time("event_time").alias("event_time"),
        F.col("event_type"),
        parse_int("product_id").alias("product_id"),
        parse_long("category_id").alias("category_id"),
        F.col("category_code"),
        F.col("brand"),
        parse_price("price").alias("price"),
        parse_int("user_id").alias("user_id"),
        F.col("user_session"),
    ]


def parse_events(raw: DataFrame) -> DataFrame:
    """Type the raw text log; malformed values become NULL, no row is lost."""
    return raw.select(*typed_columns())


def reject_reason() -> Column:
    """First failed rule of a raw row, or NULL when the row is usable."""
    return (
        F.when(parse_event_time("event_time").isNull(), F.lit("bad_time"))
        .when(parse_int("product_id").isNull(), F.lit("bad_product"))
        .when(parse_int("user_id").isNull(), F.lit("bad_user"))
        .when(F.col("event_type").isNull(), F.lit("no_type"))
    )


def rejected_events(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaner cannot use, unchanged as text, with the first failed rule."""
    return raw.select(*EVENT_COLUMNS, reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def accepted_events(raw: DataFrame) -> DataFrame:
    """Typed rows with a time, a product, a user and an event type."""
    typed = parse_events(raw)
    return typed.where(
        F.col("event_time").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("event_type").isNotNull()
    )


CART_KEY = ("product_id", "user_id", "user_session")


def cart_order() -> list[Column]:
    """Which repeated cart survives: the earliest, then by the remaining columns."""
    return [
        F.col("event_time").asc(),
        F.col("price").asc_nulls_first(),
        F.col("category_id").asc_nulls_first(),
        F.col("category_code").asc_nulls_first(),
        F.col("brand").asc_nulls_first(),
    ]


def dedupe_carts(accepted: DataFrame) -> DataFrame:
    """Keep one cart per (product, user, session) and every other event.

    Spark plans the ``row_number() == 1`` filter as a window group limit, so
    each map task already drops its local duplicates before the shuffle.
    """
    is_cart = F.col("event_type") == F.lit(CART)
    carts = accepted.where(is_cart)
    others = accepted.where(~is_cart)
    w = Window.partitionBy(*CART_KEY).orderBy(*cart_order())
    first_carts = carts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
    return others.unionByName(first_carts)


def clean_events(raw: DataFrame) -> DataFrame:
    """The cleaned event log: accepted rows with repeated carts cut to one."""
    return dedupe_carts(accepted_events(raw))


def row_hash(seed: int) -> Column:
    """A 64-bit hash of a raw row, in which a NULL differs from any text."""
    return F.xxhash64(F.lit(seed), *(F.isnull(c) for c in EVENT_COLUMNS), *EVENT_COLUMNS)


def log_digest(raw: DataFrame) -> str:
    """A digest of all rows of a raw log, whatever their order: their number and two sums of hashes."""
    sums = [F.sum(row_hash(seed).cast("decimal(28,0)")) for seed in (1, 2)]
    return "-".join(map(str, raw.agg(F.count(F.lit(1)), *sums).first()))


def validate_event_log(raw: DataFrame) -> DataFrame:
    """One row per data-quality rule: violations and their share of all rows.

    The log is read once. Rows are told apart by 128 bits of hashes, so repeats
    (k - 1 for a group of k equal rows, NULLs equal) are counted without
    shuffling whole rows; the rules a row breaks travel along as bits of one number.
    """
    flags = {
        "bad_time": parse_event_time("event_time").isNull(),
        "bad_product": parse_int("product_id").isNull(),
        "bad_user": parse_int("user_id").isNull(),
        "bad_category": parse_long("category_id").isNull(),
        "bad_price": parse_price("price").isNull(),
        "unknown_type": F.col("event_type").isNull() | ~F.col("event_type").isin(*KNOWN_EVENT_TYPES),
        "no_session": F.col("user_session").isNull(),
    }
    broken = sum((F.when(cond, 1 << bit).otherwise(0) for bit, cond in enumerate(flags.values())), F.lit(0))
    rows = raw.select(row_hash(1).alias("_h1"), row_hash(2).alias("_h2"), broken.alias("_broken"))
    groups = rows.groupBy("_h1", "_h2", "_broken").agg(F.count(F.lit(1)).alias("_k"))
    sums = [
        F.coalesce(F.sum(F.when(F.col("_broken").bitwiseAND(1 << bit) != 0, F.col("_k"))), F.lit(0)).alias(name)
        for bit, name in enumerate(flags)
    ]
    totals = groups.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).alias("_total"),
        *sums,
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("exact_repeat"),
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in QUALITY_RULES)
    report = totals.selectExpr("_total", f"stack({len(QUALITY_RULES)}, {stack}) AS (rule, violations)")
    return report.select(
        "rule",
        F.col("violations").cast("bigint").alias("violations"),
        F.try_divide(F.col("violations").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


class EventLogQualityError(ValueError):
    """Raised when a quality rule's share exceeds its limit."""


def check_event_log(report: DataFrame, limits: dict[str, float], on_violation: str = "raise") -> list[str]:
    """Compare a ``validate_event_log`` report (eight rows) with caller-set share limits.

    Returns the broken rules. With ``on_violation="raise"`` a broken rule
    raises :class:`EventLogQualityError`; with ``"warn"`` it is logged.
    """
    wanted = list(limits)
    rows = report.where(F.col("rule").isin(*wanted)).select("rule", "share").collect()
    broken = sorted(r["rule"] for r in rows if r["share"] is not None and r["share"] > limits[r["rule"]])
    if broken:
        message = "event log quality: " + ", ".join(f"{r} above {limits[r]}" for r in broken)
        if on_violation == "raise":
            raise EventLogQualityError(message)
        log.warning(message)
    return broken


# --- reference SQL (DuckDB) -------------------------------------------------
# Views: shop_events (raw text). These state the same results in plain SQL.

TYPED_TIME_SQL = r"""CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
       THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END"""
TYPED_PRODUCT_SQL = r"CASE WHEN regexp_full_match(product_id, '-?[0-9]+') THEN TRY_CAST(product_id AS INTEGER) END"
TYPED_CATEGORY_SQL = r"CASE WHEN regexp_full_match(category_id, '-?[0-9]+') THEN TRY_CAST(category_id AS BIGINT) END"
TYPED_PRICE_SQL = r"CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END"
TYPED_USER_SQL = r"CASE WHEN regexp_full_match(user_id, '-?[0-9]+') THEN TRY_CAST(user_id AS INTEGER) END"

PARSE_EVENTS_SQL = f"""
SELECT {TYPED_TIME_SQL} AS event_time, event_type, {TYPED_PRODUCT_SQL} AS product_id,
       {TYPED_CATEGORY_SQL} AS category_id, category_code, brand, {TYPED_PRICE_SQL} AS price,
       {TYPED_USER_SQL} AS user_id, user_session
FROM shop_events
"""

REJECTED_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN ({TYPED_TIME_SQL}) IS NULL THEN 'bad_time'
                 WHEN ({TYPED_PRODUCT_SQL}) IS NULL THEN 'bad_product'
                 WHEN ({TYPED_USER_SQL}) IS NULL THEN 'bad_user'
                 WHEN event_type IS NULL THEN 'no_type' END AS reason
  FROM shop_events)
WHERE reason IS NOT NULL
"""

ACCEPTED_EVENTS_SQL = f"""
SELECT * FROM ({PARSE_EVENTS_SQL})
WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
"""

CLEAN_EVENTS_SQL = f"""
SELECT * FROM ({ACCEPTED_EVENTS_SQL}) WHERE event_type <> 'cart'
UNION ALL
SELECT * EXCLUDE (_n) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, user_id, user_session
                               ORDER BY event_time, price NULLS FIRST, category_id NULLS FIRST,
                                        category_code NULLS FIRST, brand NULLS FIRST) AS _n
  FROM ({ACCEPTED_EVENTS_SQL}) WHERE event_type = 'cart')
WHERE _n = 1
"""

VALIDATE_EVENT_LOG_SQL = f"""
WITH p AS (SELECT * FROM ({PARSE_EVENTS_SQL})),
     r AS (SELECT * FROM shop_events),
     c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE event_time IS NULL) AS bad_time,
         count(*) FILTER (WHERE product_id IS NULL) AS bad_product,
         count(*) FILTER (WHERE user_id IS NULL) AS bad_user,
         count(*) FILTER (WHERE category_id IS NULL) AS bad_category,
         count(*) FILTER (WHERE price IS NULL) AS bad_price,
         count(*) FILTER (WHERE event_type IS NULL
                          OR event_type NOT IN ('view', 'cart', 'purchase', 'remove_from_cart')) AS unknown_type,
         count(*) FILTER (WHERE user_session IS NULL) AS no_session
  FROM p),
     rep AS (SELECT coalesce(sum(k - 1), 0) AS exact_repeat
             FROM (SELECT count(*) AS k FROM r GROUP BY ALL_COLUMNS_PLACEHOLDER))
SELECT rule, CAST(violations AS BIGINT) AS violations, violations / nullif(total, 0) AS share FROM (
  SELECT 'bad_time' AS rule, bad_time AS violations, total FROM c UNION ALL
  SELECT 'bad_product', bad_product, total FROM c UNION ALL
  SELECT 'bad_user', bad_user, total FROM c UNION ALL
  SELECT 'bad_category', bad_category, total FROM c UNION ALL
  SELECT 'bad_price', bad_price, total FROM c UNION ALL
  SELECT 'unknown_type', unknown_type, total FROM c UNION ALL
  SELECT 'no_session', no_session, total FROM c UNION ALL
  SELECT 'exact_repeat', exact_repeat, total FROM c, rep)
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(RAW_EVENT_COLUMNS))
