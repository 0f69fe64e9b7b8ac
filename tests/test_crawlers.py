"""Machines among made-up users, each with a habit of its own."""

from __future__ import annotations

import datetime as dt

from clickwise.operators.crawlers import find_crawlers, without_crawlers
from clickwise.operators.cleaning import accepted_events
from clickwise.sources.events import RAW_EVENT_COLUMNS

START = dt.datetime(2025, 10, 3)


def log(spark, seconds_by_user, bought=()):
    rows = []
    for user, seconds in seconds_by_user.items():
        for n, s in enumerate(seconds):
            kind = "purchase" if user in bought and n == 0 else "view"
            time = (START + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S UTC")
            rows.append((time, kind, str(n), "1", None, None, "5.0", user, "session"))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_EVENT_COLUMNS))


def test_pace_and_sleep_tell_machines_from_people(spark):
    rush = [s for minute in (0, 7, 9, 30) for s in range(60 * minute, 60 * minute + 48, 4)]
    raw = log(
        spark,
        {
            "1": rush,
            "2": rush,  # but this one bought something
            "3": rush[:24],  # two fast minutes only
            "4": rush + [3600 + 60 * n for n in range(60)],  # mostly slow
            "5": [3600 * hour for hour in range(20)],
            "6": [3600 * hour for hour in range(5, 24)] + [3600 * hour for hour in range(24, 43)],
            "7": [0, 86400],
            "n/a": rush,
        },
        bought={"2"},
    )
    found = {r.user_id: r for r in find_crawlers(accepted_events(raw)).collect()}
    assert {u: r.reason for u, r in found.items()} == {1: "fast", 5: "restless"}
    assert (found[1].events, found[1].active_minutes, found[1].fast_minutes, found[1].fast_events) == (48, 4, 4, 48)
    assert found[5].most_hours_a_day == 20

    left = without_crawlers(raw)
    assert {r.user_id for r in left.select("user_id").distinct().collect()} == {"2", "3", "4", "6", "7", "n/a"}
    assert left.count() == raw.count() - 48 - 20


def test_no_events(spark):
    assert find_crawlers(accepted_events(log(spark, {"1": []} | {"x": [0]}))).count() == 0
