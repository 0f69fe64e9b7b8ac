"""Daily visit sketches against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickwise.functions.parsing import utc_date_string
from clickwise.operators.popularity import visit_counts
from clickwise.operators.visit_sketches import add_visits, approx_popular_by_week, approx_popular_products
from clickwise.plans.derived import ShopTables

from .conftest import table_dir


def near(estimates, exact):
    """Every estimate is within 5 %, and none listed is far less popular than the exact list's last."""
    last = sorted(exact.values(), reverse=True)[: len(estimates)][-1]
    assert [r["rank"] for r in estimates] == list(range(1, len(estimates) + 1))
    for r in estimates:
        assert abs(r.unique_combinations - exact[r.product_id]) <= 0.05 * exact[r.product_id]
        assert exact[r.product_id] >= 0.9 * last


def test_days_added_one_after_another(spark, scratch_dir):
    events = ShopTables(spark, table_dir("sf0.01")).enriched.withColumn("day", utc_date_string("event_time"))
    path = os.path.join(scratch_dir, "visit_sketches")
    late = F.hash("user_session") % 10 == 0
    add_visits(events.where("day < '2025-11-10'").where(~late), path)
    add_visits(events.where("day >= '2025-11-10'"), path)
    add_visits(events.where("day < '2025-11-12'"), path)  # late events of old days, and two days once more
    add_visits(events.where("user_session IS NULL"), path)
    sketches = spark.read.parquet(path)

    exact = {r.product_id: r.unique_combinations for r in visit_counts(events, "product_id").collect()}
    near(approx_popular_products(sketches).collect(), exact)

    period = events.where("day BETWEEN '2025-11-03' AND '2025-11-09'")
    exact = {r.product_id: r.unique_combinations for r in visit_counts(period, "product_id").collect()}
    found = approx_popular_products(sketches, "2025-11-03", "2025-11-09").collect()
    near(found, exact)
    weeks = approx_popular_by_week(sketches).where("week_start = DATE'2025-11-03'").orderBy("rank")
    assert weeks.drop("week_start").collect() == found
