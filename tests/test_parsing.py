"""Strict typing of raw text: malformed values are NULL, in any ANSI mode and time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from clickwise.operators.cleaning import parse_events
from clickwise.sources.events import RAW_EVENT_SCHEMA

# made-up raw rows, each breaking one rule (or none)
RAW = [
    ("2025-11-30 23:59:59 UTC", "view", "12", "2053013552280543741", "a.b", "x", "12.50", "520000001", "s"),
    ("2025-11-31 10:15:00 UTC", "View", "12x9", "", " A.B ", None, "n/a", "9999999999", ""),
    ("25/11/2025 08:06", None, "", "-7", None, "", "0", "-2147483648", None),
    ("2025-11-30 24:00:00 UTC", "cart", "2147483648", "9223372036854775808", "c", "b", "-3", "2147483647", "s"),
    ("2025-11-30 23:59:60 UTC", "cart", "+5", "1e3", "c", "b", "1e5", " 5", "s"),
    (None, "purchase", None, None, None, None, None, None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parse_rules(spark, ansi, zone):
    old_ansi, old_zone = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = parse_events(spark.createDataFrame(RAW, RAW_EVENT_SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    good = rows[0]
    assert good.event_time.astimezone(dt.timezone.utc) == dt.datetime(2025, 11, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
    assert (good.product_id, good.category_id, good.price, good.user_id) == (12, 2053013552280543741, 12.5, 520000001)
    bad = rows[1]
    assert (bad.event_time, bad.product_id, bad.category_id, bad.price, bad.user_id) == (None, None, None, None, None)
    assert (bad.event_type, bad.category_code, bad.user_session) == ("View", " A.B ", "")
    third = rows[2]
    assert third.event_time is None and third.product_id is None
    assert (third.category_id, third.price, third.user_id) == (-7, 0.0, -2147483648)
    overflow = rows[3]
    assert (overflow.event_time, overflow.product_id, overflow.category_id) == (None, None, None)
    assert (overflow.price, overflow.user_id) == (-3.0, 2147483647)
    signs = rows[4]
    assert (signs.event_time, signs.product_id, signs.category_id, signs.price, signs.user_id) == (None,) * 5
    assert all(v is None for k, v in rows[5].asDict().items() if k != "event_type")
    assert len(rows) == len(RAW)


def test_a_final_newline_is_malformed(spark):
    # made-up row whose texts all end in a newline
    row = ("2025-11-30 23:59:59 UTC\n", "view", "12\n", "3\n", None, None, "1.5\n", "7\n", "s")
    typed = parse_events(spark.createDataFrame([row], RAW_EVENT_SCHEMA)).first()
    assert [typed[c] for c in ("event_time", "product_id", "category_id", "price", "user_id")] == [None] * 5
