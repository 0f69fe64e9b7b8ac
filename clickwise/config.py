"""Tunable constants of the recommender, gathered as frozen dataclasses.

Every value here is a default parameter of some public function; callers pass
their own instance to change it.
"""

from __future__ import annotations

from dataclasses import dataclass

# Event types the funnel counts. Matching is exact: 'View' is not a view.
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
REMOVE_FROM_CART = "remove_from_cart"
KNOWN_EVENT_TYPES = (VIEW, CART, PURCHASE, REMOVE_FROM_CART)


@dataclass(frozen=True)
class SmoothingSizes:
    """Minimum sample sizes below which a conversion rate is padded with a prior.

    ``per_view`` applies to purchase_per_view and cart_per_view (n = views),
    ``per_cart`` to purchase_per_cart (n = carts).
    """

    per_view: int
    per_cart: int


CATEGORY_SMOOTHING = SmoothingSizes(per_view=2000, per_cart=200)
PRODUCT_SMOOTHING = SmoothingSizes(per_view=1000, per_cart=100)


@dataclass(frozen=True)
class RelativePriceSettings:
    """Robust z-score of a price within its category."""

    min_iqr: float = 1.0
    clip: float = 5.0
    # relative error of the quantile summary used by the approximate mode
    approx_accuracy: int = 1000


@dataclass(frozen=True)
class InteractionSettings:
    """Time decay and weighting of the implicit-feedback matrix."""

    half_life_days: float = 20.0
    view_weight: float = 0.1
    cart_weight: float = 0.3
    purchase_weight: float = 1.0
    cap: float = 2.0


@dataclass(frozen=True)
class AlsSettings:
    """Implicit-feedback ALS settings."""

    rank: int = 15
    reg_param: float = 0.005
    alpha: float = 1.0
    max_iter: int = 10
    seed: int = 42
    nonnegative: bool = True
    # Every user's factors are sent to each block that holds a product of theirs, in every iteration.
    item_blocks: int = 4


# Grid of the five-fold search: rank x regParam x alpha.
ALS_GRID_RANKS = (5, 10, 15, 20)
ALS_GRID_REG_PARAMS = (0.005, 0.01, 0.05, 0.1)
ALS_GRID_ALPHAS = (0.0, 1.0, 5.0)
ALS_GRID_FOLDS = 5


@dataclass(frozen=True)
class LshSettings:
    """Euclidean random-projection LSH over unit product vectors."""

    num_hash_tables: int = 5
    bucket_length: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class UserScoreWeights:
    """Weights of the per-user re-ranking score."""

    als_score: float = 0.8
    conversion_rate: float = 0.1
    spending_habit: float = 0.1
    spending_booster: float = 0.05
    # divisors that bring rating and conversion to a comparable scale
    rating_scale: float = 2.0
    conversion_scale: float = 0.075


@dataclass(frozen=True)
class ProductScoreWeights:
    """Weights of the per-product (similar items) re-ranking score."""

    distance_score: float = 0.8
    conversion_rate: float = 0.1
    relative_price: float = 0.1
    spending_booster: float = 0.05
    conversion_scale: float = 0.075


@dataclass(frozen=True)
class ServingSettings:
    """Candidate list sizes and blending of the serving path."""

    user_candidates: int = 500
    product_candidates: int = 50
    popular_size: int = 50
    per_category_rank: int = 5
    product_weight: float = 0.5
    user_weight: float = 0.5
    # a missing user score is imputed as this multiple of the request's least score
    missing_user_score_factor: float = 0.9


def ranking_weights(conversion: float, price: float) -> tuple[UserScoreWeights, ProductScoreWeights]:
    """Weights of both ranking scores, given those of conversion and of price fit."""
    return (
        UserScoreWeights(conversion_rate=conversion, spending_habit=price),
        ProductScoreWeights(conversion_rate=conversion, relative_price=price),
    )


# Weights of conversion and of price fit that tuning tries, each with each.
WEIGHT_CHOICES = (0.0, 0.1, 0.2, 0.4)


@dataclass(frozen=True)
class CrawlerSettings:
    """What pace gives a machine away."""

    # events within a minute that make it a fast one
    fast_events: int = 10
    # fast minutes, and their share of all events, from which a user is a crawler
    fast_minutes: int = 3
    fast_share: float = 0.5
    # hours of one UTC day in which only a machine is active
    restless_hours: int = 20


# Largest acceptable share of raw rows breaking each quality rule before a run warns.
DEFAULT_QUALITY_LIMITS = {
    "bad_time": 0.01,
    "bad_product": 0.01,
    "bad_user": 0.01,
    "bad_category": 0.05,
    "bad_price": 0.05,
    "unknown_type": 0.05,
    "no_session": 0.05,
    "exact_repeat": 0.02,
}
