"""Answers made beside the search agree with answers put together from rows, and are not shuffled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickwise.operators import explain, popularity, ranking

AT = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def _tables(spark):
    """A small shop made up for the test: users 1 to 3 have factors, user 9 and product 99 are unknown."""
    asked = [(1, 1, None), (2, 1, 10), (3, 2, 10), (4, 2, 99), (5, 9, 11), (6, None, None), (7, 3, 11), (7, 3, 11)]
    requests = spark.createDataFrame(
        [(r, AT, u, p) for r, u, p in asked], "request_id bigint, requested_at timestamp, user_id bigint, product_id bigint"
    )
    users = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.2, 1.0]), (3, [0.0, 0.0])], "user_id bigint, features array<float>")
    items = spark.createDataFrame([(p, [p % 3 / 2, p % 5 / 4]) for p in range(10, 18)], "product_id bigint, features array<float>")
    profiles = spark.createDataFrame(
        [(p, p / 400, p % 4 - 1.5) for p in range(10, 17)], "product_id int, purchase_per_view double, relative_price double"
    )
    habits = spark.createDataFrame([(1, 0.5), (2, None)], "user_id int, avg_relative_price_purchased double")
    matrix = spark.createDataFrame([(1, 12), (2, 11), (2, 13)], "user_id int, product_id int")
    near = spark.createDataFrame(
        [(a, p, abs(a - p) / 9) for a in (10, 11) for p in range(10, 15)], "anchor_id bigint, product_id bigint, dist_col double"
    )
    cold = spark.createDataFrame([(6, 14, 3, 1), (6, 12, 3, 1)], "request_id bigint, product_id bigint, unique_combinations bigint, rank int")
    return requests, users, items, profiles, habits, matrix, ranking.similar_from_neighbours(near, profiles), cold


def test_answers_equal_those_put_together_from_rows(spark):
    requests, users, items, profiles, habits, matrix, similar, cold = _tables(spark)
    for score_seen in (False, True):
        got = ranking.answer_requests(
            requests, users, items, profiles, habits, matrix, similar, cold, score_seen=score_seen
        )
        scores = ranking.recommend_for_users(requests, users, items, profiles, habits, matrix, keep_seen=score_seen)
        own = ranking.remove_seen(scores, matrix)
        viewing = ranking.blend_user_and_product(ranking.viewing_requests(requests), similar, scores)
        want = ranking.serve_requests(requests, users, own, similar, viewing, cold)
        plain = lambda rows: sorted((r.request_id, r["rank"], r.product_id, r.source, round(r.score, 9)) for r in rows.collect())
        assert plain(got) == plain(want)
        assert {r.source for r in got.collect()} == {"paired", "user", "product", "popular"}


def test_served_products_are_not_shuffled(spark):
    plan = ranking.answer_requests(*_tables(spark))._jdf.queryExecution().executedPlan().toString()
    above_search = plan[: plan.index("MapInArrow")]
    assert "Exchange" not in above_search


def test_a_visit_that_names_two_categories_counts_once_for_its_product(spark):
    events = spark.createDataFrame(
        [(1, 7, "a", 5), (1, 7, "a", 5), (1, 7, "a", 6), (1, 8, "a", None), (1, 8, None, 5), (2, 8, None, 6)],
        "product_id int, user_id int, user_session string, category_id bigint",
    )
    visits = popularity.visits_by_category(events)
    by_category = popularity.visit_counts(events, "category_id", "product_id")
    assert sorted(map(str, visits.drop("first_visits").collect())) == sorted(map(str, by_category.collect()))
    totals = visits.groupBy("product_id").agg(F.sum("first_visits").alias("unique_combinations"))
    assert sorted(totals.collect()) == sorted(popularity.visit_counts(events, "product_id").collect()) == [(1, 2), (2, 0)]


def test_explaining_shuffles_served_products_twice_at_most(spark):
    answers = spark.createDataFrame([(1, 10, 1), (1, 11, 2)], "request_id bigint, product_id bigint, rank int")
    requests = spark.createDataFrame([(1, 5)], "request_id bigint, user_id bigint")
    trail = spark.createDataFrame([(5, "A.b "), (5, "a.b"), (5, None)], "user_id bigint, category_code string")
    profiles = spark.createDataFrame([(10, "a.B"), (11, None)], "product_id int, category_code string")
    got = explain.explain_recommendations(answers, requests, trail, profiles)
    assert [tuple(r)[4:] for r in got.orderBy("rank").collect()] == [("a.B", 3, 2, 2 / 3), (None, 3, None, None)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join") == 3
