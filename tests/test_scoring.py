"""Formula cases of smoothing, interaction cap, user, product and paired scores."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickwise.config import ServingSettings
from clickwise.functions.rates import smoothed
from clickwise.operators import ranking
from clickwise.operators.interactions import interaction_strength


def one(spark, expr, **cols):
    row = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} double" for k in cols)).select(
        expr.alias("v")
    )
    return row.first().v


def test_smoothing_pads_below_m_and_keeps_rate_from_m(spark):
    assert one(spark, smoothed("r", "n", "p", 100), r=0.2, n=50.0, p=0.5) == pytest.approx(0.35)
    assert one(spark, smoothed("r", "n", "p", 100), r=0.2, n=100.0, p=0.5) == pytest.approx(0.2)


def test_interaction_is_capped(spark):
    v = one(spark, interaction_strength(), views=0.0, carts=0.0, purchases=200.0)
    assert v == 2.0
    assert one(spark, interaction_strength(), views=1.0, carts=0.0, purchases=0.0) == pytest.approx(math.log10(1.1))


def user_case(spark, u, corrected=False):
    cands = spark.createDataFrame([(7, 1, 1.0)], "user_id bigint, product_id bigint, rating double")
    profiles = spark.createDataFrame([(1, 0.03, 1.0)], "product_id int, purchase_per_view double, relative_price double")
    users = spark.createDataFrame([(7, u)], "user_id int, avg_relative_price_purchased double")
    return ranking.score_user_candidates(cands, profiles, users, corrected=corrected).first()


def test_user_score(spark):
    r = user_case(spark, 0.6)
    assert r.recommendation_score == pytest.approx(0.415)
    assert r.relative_price == pytest.approx(0.2)
    assert user_case(spark, 0.6, corrected=True).relative_price == pytest.approx(1.0)


def test_user_score_without_purchases_uses_the_median(spark):
    assert user_case(spark, None).recommendation_score == pytest.approx(0.435)


def product_case(spark, corrected):
    neighbours = spark.createDataFrame(
        [(100, 100, 0.0), (100, 1, math.sqrt(2) / 2)], "anchor_id bigint, product_id bigint, dist_col double"
    )
    profiles = spark.createDataFrame(
        [(100, 0.05, 2.0), (1, 0.03, 1.0)], "product_id int, purchase_per_view double, relative_price double"
    )
    return ranking.similar_from_neighbours(neighbours, profiles, corrected=corrected).collect()


def test_product_score_and_anchor_removal(spark):
    rows = product_case(spark, corrected=False)
    assert [r.product_id for r in rows] == [1]
    assert rows[0].recommendation_score == pytest.approx(0.438)
    assert product_case(spark, corrected=True)[0].recommendation_score == pytest.approx(0.425)


def test_twin_of_anchor_stays(spark):
    neighbours = spark.createDataFrame(
        [(100, 100, 0.0), (100, 5, 0.0)], "anchor_id bigint, product_id bigint, dist_col double"
    )
    profiles = spark.createDataFrame(
        [(100, 0.05, 2.0), (5, 0.03, 1.0)], "product_id int, purchase_per_view double, relative_price double"
    )
    assert [r.product_id for r in ranking.similar_from_neighbours(neighbours, profiles).collect()] == [5]


def blend(spark, user_rows):
    similar = spark.createDataFrame(
        [(100, 1, 0.1, 0.0, 0.0, 0.6), (100, 2, 0.2, 0.0, 0.0, 0.5), (100, 3, 0.3, 0.0, 0.0, 0.4)],
        "anchor_id bigint, product_id bigint, dist_col double, purchase_per_view double, "
        "relative_price double, recommendation_score double",
    )
    user_recs = spark.createDataFrame(user_rows, "user_id bigint, product_id bigint, recommendation_score double")
    pairs = spark.createDataFrame([(9, 100)], "user_id bigint, product_id bigint")
    out = ranking.blend_user_and_product(pairs, similar, user_recs).orderBy("rank").collect()
    return [(r.product_id, round(r.paired_score, 6), r["rank"]) for r in out]


def test_paired_score_imputes_from_matched_rows(spark):
    got = blend(spark, [(9, 1, 0.4), (9, 2, 0.2), (9, 4, 0.1)])
    assert got == [(1, 0.5, 1), (2, 0.35, 2), (3, 0.29, 3)]


def test_paired_score_without_overlap(spark):
    got = blend(spark, [(9, 7, 0.4)])
    assert got == [(1, 0.3, 1), (2, 0.25, 2), (3, 0.2, 3)]


def test_no_python_udf_in_scoring_plans(spark):
    cands = spark.createDataFrame([(7, 1, 1.0)], "user_id bigint, product_id bigint, rating double")
    profiles = spark.createDataFrame([(1, 0.03, 1.0)], "product_id int, purchase_per_view double, relative_price double")
    users = spark.createDataFrame([(7, 0.1)], "user_id int, avg_relative_price_purchased double")
    plan = ranking.score_user_candidates(cands, profiles, users)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_user_lists_are_scored_without_shuffling_candidates(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "user_id int, features array<float>")
    items = spark.createDataFrame([(i, [i / 10, 1.0]) for i in range(1, 6)], "product_id int, features array<float>")
    profiles = spark.createDataFrame(
        [(i, 0.1 * i if i > 2 else None, 0.5) for i in range(1, 5)], "product_id int, purchase_per_view double, relative_price double"
    )
    habits = spark.createDataFrame([(2, 1.0)], "user_id int, avg_relative_price_purchased double")
    seen = spark.createDataFrame([(1, 4), (1, 4), (3, 1)], "user_id int, product_id int")
    recs = ranking.recommend_for_known_users(users, items, profiles, habits, seen, ServingSettings(user_candidates=4))
    after_search = recs._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[0]
    assert "Exchange" not in after_search and "Join" not in after_search
    candidates = ranking.user_candidates(users, items, 4).drop("position")
    want = ranking.remove_seen(ranking.score_user_candidates(candidates, profiles, habits), seen)
    assert sorted(map(str, recs.collect())) == sorted(map(str, want.collect())) and recs.count() == 6
