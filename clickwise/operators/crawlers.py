"""Users whose traffic is made by machines.

A machine gives itself away by its pace, with page after page within a minute,
or by never resting. Both are read from counts per user and minute, so the many
rows of a busy crawler are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.config import PURCHASE, CrawlerSettings
from clickwise.functions.parsing import parse_int
from clickwise.operators.cleaning import accepted_events

MICROS_PER_MINUTE = 60_000_000


def user_pace(events: DataFrame, fast: int = CrawlerSettings.fast_events) -> DataFrame:
    """Per user: events, purchases, active and fast minutes, events in fast minutes, and most hours active on a day."""
    minute = F.floor(F.unix_micros("event_time") / F.lit(MICROS_PER_MINUTE)).alias("minute")
    minutes = events.groupBy("user_id", minute).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_type") == PURCHASE).alias("bought")
    )
    is_fast = F.col("n") >= fast
    hour_bit = F.call_function("shiftleft", F.lit(1), F.pmod(F.floor(F.col("minute") / 60), F.lit(24)).cast("int"))
    days = minutes.groupBy("user_id", F.floor(F.col("minute") / 1440).alias("day")).agg(
        F.sum("n").alias("events"),
        F.sum("bought").alias("purchases"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.count_if(is_fast).alias("fast_minutes"),
        F.sum(F.when(is_fast, F.col("n")).otherwise(0)).alias("fast_events"),
        F.bit_count(F.bit_or(hour_bit)).alias("hours"),
    )
    totals = ("events", "purchases", "active_minutes", "fast_minutes", "fast_events")
    return days.groupBy("user_id").agg(*(F.sum(c).alias(c) for c in totals), F.max("hours").alias("most_hours_a_day"))


def find_crawlers(events: DataFrame, settings: CrawlerSettings = CrawlerSettings()) -> DataFrame:
    """Users who never bought anything and whose pace no person keeps up, with the ``reason``.

    ``fast``: most of their events came in minutes with more pages than anyone
    reads. ``restless``: on some day they were active in nearly every hour.
    """
    pace = user_pace(events, settings.fast_events)
    fast = (F.col("fast_minutes") >= settings.fast_minutes) & (
        F.col("fast_events") >= F.lit(settings.fast_share) * F.col("events")
    )
    restless = F.col("most_hours_a_day") >= settings.restless_hours
    reason = F.when(fast, F.lit("fast")).when(restless, F.lit("restless"))
    return pace.where(F.col("purchases") == 0).withColumn("reason", reason).where(F.col("reason").isNotNull())


def without_crawlers(raw: DataFrame, settings: CrawlerSettings = CrawlerSettings()) -> DataFrame:
    """The raw log without the rows of crawlers, for rates, popularity lists and training.

    Rows without a usable user stay, so quality reports still see them.
    """
    found = find_crawlers(accepted_events(raw), settings).select(F.col("user_id").alias("_crawler"))
    return raw.join(found, parse_int("user_id") == F.col("_crawler"), "left_anti")
