"""Hand-derived results on a tiny event log with every edge case the formulas have.

The rows are made up for the test. Expected values follow from the
definitions: cart deduplication, NULL and unknown types, rate zero rules,
quartile floor and clip, smoothing, decay and the interaction cap.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickwise.operators import cleaning, features, interactions, popularity
from clickwise.sources.events import RAW_EVENT_SCHEMA

# event_time, event_type, product_id, category_id, category_code, price, user_id, user_session
ROWS = [
    ("2019-11-01 00:00:00 UTC", "view", "1", "10", "audio", "10", "1", "s1"),
    ("2019-11-01 00:00:00 UTC", "cart", "1", "10", "audio", "10", "1", "s1"),
    ("2019-11-01 00:01:00 UTC", "cart", "1", "10", "audio", "10", "1", "s1"),
    ("2019-11-21 00:00:00 UTC", "purchase", "1", "10", "audio", "10", "1", "s2"),
    ("2019-11-21 00:00:00 UTC", "view", "2", "10", "audio", "20", "1", "s2"),
    ("2019-11-21 00:00:00 UTC", "view", "3", "10", "audio", "200", "2", "s3"),
    ("2019-11-21 00:00:00 UTC", "view", "4", "10", "audio", "30", "2", "s3"),
    ("2019-11-21 00:00:00 UTC", "purchase", "5", "20", None, "5", "3", "s4"),
    ("2019-11-21 00:00:00 UTC", None, "2", "10", "audio", "20", "2", "s3"),
    ("2019-11-21 00:00:00 UTC", "view", "6", None, None, "7", "2", "s3"),
    ("2019-11-21 00:00:00 UTC", "view", "2", "10", "audio", "20", "2", None),
    ("2019-11-21 00:00:00 UTC", "remove_from_cart", "4", "10", "audio", "30", "3", "s4"),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(t, k, p, c, code, None, price, u, s) for (t, k, p, c, code, price, u, s) in ROWS]
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


@pytest.fixture(scope="module")
def chain(log):
    clean = cleaning.clean_events(log)
    products = features.product_features(clean)
    quartiles = features.category_price_quartiles(products)
    prices = features.relative_prices(products, quartiles)
    enriched = features.enrich_events(clean, prices)
    categories = features.smoothed_category_rates(features.category_features(clean), features.global_rates(log))
    profiles = features.product_profiles(products, prices, categories)
    matrix = interactions.interaction_matrix(interactions.decayed_interactions(interactions.event_decay(enriched)))
    return dict(
        clean=clean,
        products=products,
        quartiles=quartiles,
        prices=prices,
        enriched=enriched,
        categories=categories,
        raw_categories=features.category_features(clean),
        profiles=profiles,
        users=features.user_features(enriched),
        matrix=matrix,
    )


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_cart_dedup_and_null_type(chain):
    rows = chain["clean"].collect()
    assert len(rows) == 10
    carts = [r for r in rows if r.event_type == "cart"]
    assert len(carts) == 1 and carts[0].event_time.minute == 0
    assert all(r.event_type is not None for r in rows)


def test_priors_count_the_raw_log(log):
    g = features.global_rates(log).first()
    assert (g.views, g.carts, g.purchases) == (6, 2, 2)
    assert g.purchase_per_view == pytest.approx(1 / 3)
    assert g.cart_per_view == pytest.approx(1 / 3)
    assert g.purchase_per_cart == pytest.approx(1.0)


def test_category_features(chain):
    c = by_key(chain["raw_categories"], "category_id")[10]
    assert (c.number_of_products, c.views, c.carts, c.purchases) == (4, 5, 1, 1)
    assert c.average_price == pytest.approx(65.0)
    assert by_key(chain["raw_categories"], "category_id")[20].purchase_per_view is None


def test_quartiles_floor_and_clip(chain):
    q = by_key(chain["quartiles"], "category_id")
    assert (q[10].q1, q[10].median, q[10].q3, q[10].iqr) == (10.0, 20.0, 30.0, 20.0)
    assert q[20].iqr == 1.0
    rp = {k: r.relative_price for k, r in by_key(chain["prices"], "product_id").items()}
    assert rp == {1: -0.5, 2: 0.0, 3: 5.0, 4: 0.5, 5: 0.0}


def test_enrichment_drops_uncategorised_products(chain):
    rows = chain["enriched"].collect()
    assert len(rows) == 9 and all(r.product_id != 6 for r in rows)


def test_smoothing(chain):
    cats = by_key(chain["categories"], "category_id")
    assert cats[10].purchase_per_view == pytest.approx((0.2 * 5 + (1 / 3) * 1995) / 2000)
    assert cats[20].purchase_per_view == pytest.approx(1 / 3)
    prods = by_key(chain["profiles"], "product_id")
    cat10 = cats[10].purchase_per_view
    assert prods[1].purchase_per_view == pytest.approx((1.0 * 1 + cat10 * 999) / 1000)
    assert prods[5].purchase_per_view == pytest.approx(1 / 3)


def test_user_features(chain):
    users = by_key(chain["users"], "user_id")
    assert users[1].avg_relative_price_purchased == pytest.approx(-0.5)
    assert users[2].avg_relative_price_purchased is None
    assert users[3].views == 0 and users[3].purchase_per_view == 1.0


def test_decay_and_interaction(chain):
    m = {(r.user_id, r.product_id): r for r in chain["matrix"].collect()}
    r = m[(1, 1)]
    assert (r.views, r.carts, r.purchases) == pytest.approx((0.5, 0.5, 1.0))
    assert r.interaction == pytest.approx(math.log10(2.2))
    assert m[(1, 2)].interaction == pytest.approx(math.log10(1.1))
    assert m[(3, 5)].interaction == pytest.approx(math.log10(2.0))
    assert m[(3, 4)].interaction == 0.0


def test_popularity(chain):
    pop = {r.product_id: r.unique_combinations for r in popularity.popular_products(chain["enriched"]).collect()}
    assert pop == {1: 2, 4: 2, 2: 1, 3: 1, 5: 1}
    ranks = popularity.popular_per_category(chain["enriched"]).where(F.col("category_id") == 10)
    assert {r.product_id: r["rank"] for r in ranks.collect()} == {1: 1, 4: 1, 2: 3, 3: 3}


def test_quality_report_and_limits(log):
    report = {r.rule: r for r in cleaning.validate_event_log(log).collect()}
    assert len(report) == 8
    assert report["unknown_type"].violations == 1
    assert report["no_session"].violations == 1
    assert report["bad_category"].violations == 1
    assert report["exact_repeat"].violations == 0
    assert cleaning.check_event_log(cleaning.validate_event_log(log), {"no_session": 0.5}) == []
    with pytest.raises(cleaning.EventLogQualityError):
        cleaning.check_event_log(cleaning.validate_event_log(log), {"no_session": 0.01})


def test_rejected_rows_plus_accepted_rows_is_the_log(log):
    assert cleaning.rejected_events(log).count() + cleaning.accepted_events(log).count() == log.count()
