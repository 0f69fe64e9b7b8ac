"""Re-ranking of model candidates for users, products and user-on-product requests.

Every function takes whole tables of requests. Per-request scalars of the
single-request design (a user's spending habit, an anchor's price, the least
user score of a request) become joins and window aggregates, so a batch of
any size is one distributed plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.config import ProductScoreWeights, ServingSettings, UserScoreWeights
from clickwise.functions.vectors import dot
from clickwise.operators.explain import USER_TRAIL_SQL
from clickwise.operators.features import PRODUCT_FEATURES_SQL, PRODUCT_PROFILES_SQL, USER_FEATURES_SQL
from clickwise.operators.interactions import INTERACTION_MATRIX_SQL
from clickwise.operators.neighbours import NEAREST_PRODUCTS_EXACT_SQL
from clickwise.operators.popularity import POPULAR_PER_CATEGORY_SQL, POPULAR_PRODUCTS_SQL
from clickwise.operators.interactions import requested_users
from clickwise.operators.retrieval import DOT, best_lists, blocked_top_k

SQRT2 = math.sqrt(2.0)


def user_bucket(user_id: str = "user_id", buckets: int = 64) -> Column:
    """Stable bucket of a user id, the partition key of per-user lookup tables."""
    return F.pmod(F.xxhash64(F.col(user_id).cast("bigint")), F.lit(buckets)).cast("int")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; retries are exact copies of their first row."""
    return requests.dropDuplicates(["request_id"])


def known_requested_users(requests: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Requested users that have factors, with their factors."""
    users = requested_users(requests)
    return user_factors.join(users, user_factors["user_id"] == users["user_id"], "left_semi")


def user_candidates(
    users: DataFrame, item_factors: DataFrame, k: int = ServingSettings.user_candidates
) -> DataFrame:
    """The k products with the highest factor dot product per user (ties: smaller id)."""
    found = blocked_top_k(
        users.select(F.col("user_id").alias("qid"), F.col("features").alias("f")),
        item_factors.select(F.col("product_id").alias("iid"), F.col("features").alias("f")),
        k,
        metric=DOT,
    )
    return found.select(
        F.col("qid").alias("user_id"),
        F.col("iid").alias("product_id"),
        F.col("score").alias("rating"),
        "position",
    )


def top_products_for_users(
    requests: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = ServingSettings.user_candidates
) -> DataFrame:
    """Candidate generation for every requesting user known to the model."""
    return user_candidates(known_requested_users(requests, user_factors), item_factors, k)


def _profile_columns(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        F.col("product_id").cast("bigint").alias("product_id"), "purchase_per_view", "relative_price"
    )


def _scaled_price(rp: Column) -> Column:
    """Relative price mapped from [-5, 5] to [0, 1]."""
    return (rp + F.lit(5.0)) / F.lit(10.0)


def user_score(rating: Column, ppv: Column, rp: Column, u: Column, w: UserScoreWeights = UserScoreWeights()) -> Column:
    """Preference, conversion and fit to the user's habitual relative price, weighted."""
    gap = F.abs((u + F.lit(1.0)) / F.lit(2.0) + F.lit(w.spending_booster) - _scaled_price(rp))
    total = w.als_score + w.conversion_rate + w.spending_habit
    return (
        F.lit(w.als_score) * rating / F.lit(w.rating_scale)
        + F.lit(w.conversion_rate) * ppv / F.lit(w.conversion_scale)
        - F.lit(w.spending_habit) * gap
    ) / F.lit(total)


def score_user_candidates(
    candidates: DataFrame,
    profiles: DataFrame,
    users: DataFrame,
    weights: UserScoreWeights = UserScoreWeights(),
    corrected: bool = False,
) -> DataFrame:
    """Re-rank user candidates; candidates without a product profile are dropped.

    ``u`` is the user's mean relative price of purchases, 0 (the category
    median) when the user never bought or is unknown. The returned
    ``relative_price`` is ``2 * scaled - 1`` as the product page has always
    shown it, or the true value with ``corrected=True``.
    """
    return scored_for_users(user_score_inputs(candidates, profiles, users), weights, corrected)


def user_score_inputs(candidates: DataFrame, profiles: DataFrame, users: DataFrame) -> DataFrame:
    """User candidates with what their score is made of; those without a product profile are dropped."""
    habit = users.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("avg_relative_price_purchased").alias("_u"))
    joined = candidates.join(_profile_columns(profiles), "product_id", "inner").join(habit, "user_id", "left")
    return joined.select(
        "user_id", "product_id", "rating", "purchase_per_view", "relative_price", F.coalesce("_u", F.lit(0.0)).alias("habit")
    )


def scored_for_users(inputs: DataFrame, weights: UserScoreWeights = UserScoreWeights(), corrected: bool = False) -> DataFrame:
    """Scores of user candidates that carry their inputs."""
    rp = F.col("relative_price")
    shown = rp if corrected else _scaled_price(rp) * F.lit(2.0) - F.lit(1.0)
    score = user_score(F.col("rating"), F.col("purchase_per_view"), rp, F.col("habit"), weights)
    return inputs.select(
        "user_id",
        "product_id",
        "rating",
        "purchase_per_view",
        shown.alias("relative_price"),
        score.alias("recommendation_score"),
    )


def remove_seen(recs: DataFrame, matrix: DataFrame) -> DataFrame:
    """Drop pairs the user has any enriched event on (zero-strength pairs count as seen)."""
    seen = matrix.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("product_id").cast("bigint").alias("product_id"))
    return recs.join(seen, ["user_id", "product_id"], "left_anti")


def _candidate_lists(
    users: DataFrame,
    item_factors: DataFrame,
    profiles: DataFrame,
    user_feats: DataFrame,
    k: int,
    seen: DataFrame | None,
) -> DataFrame:
    """Each user with the list ``best`` of its k candidates, its ``habit`` and the products it has ``seen``.

    There are hundreds of candidates for each user. So what is known of users and
    products goes through the search with them, and no candidate is shuffled.
    Further columns of ``users`` come along.
    """
    more = [c for c in users.columns if c not in ("user_id", "features")]
    asked = users.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("features").alias("f"), *more)
    habit = user_feats.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("avg_relative_price_purchased").alias("_u"))
    asked = asked.join(habit, "user_id", "left")
    if seen is None:
        asked = asked.withColumn("_seen", F.lit(None).cast("array<bigint>"))
    else:
        pairs = seen.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("product_id").cast("bigint").alias("_p"))
        asked = asked.join(pairs.groupBy("user_id").agg(F.collect_list("_p").alias("_seen")), "user_id", "left")
    profiled = _profile_columns(profiles).withColumn("profiled", F.lit(True))
    items = item_factors.select(F.col("product_id").cast("bigint").alias("product_id"), F.col("features").alias("f"))
    lists = best_lists(
        asked.select(
            F.col("user_id").alias("qid"),
            "f",
            F.coalesce("_u", F.lit(0.0)).alias("habit"),
            F.coalesce("_seen", F.array().cast("array<bigint>")).alias("seen"),
            *more,
        ),
        items.join(profiled, "product_id", "left").withColumnRenamed("product_id", "iid"),
        k,
        metric=DOT,
    )
    return lists.withColumnRenamed("qid", "user_id")


def candidate_inputs(
    users: DataFrame,
    item_factors: DataFrame,
    profiles: DataFrame,
    user_feats: DataFrame,
    k: int = ServingSettings.user_candidates,
    seen: DataFrame | None = None,
) -> DataFrame:
    """The candidates of ``user_candidates`` as ``user_score_inputs`` completes them, without the pairs in ``seen``."""
    lists = _candidate_lists(users.select("user_id", "features"), item_factors, profiles, user_feats, k, seen)
    usable = F.filter("best", lambda item: item["profiled"] & ~F.array_contains("seen", item["iid"]))
    return lists.select("user_id", "habit", F.inline(usable)).select(
        "user_id",
        F.col("iid").alias("product_id"),
        F.col("score").alias("rating"),
        "purchase_per_view",
        "relative_price",
        "habit",
    )


def recommend_for_known_users(
    users: DataFrame,
    item_factors: DataFrame,
    profiles: DataFrame,
    user_feats: DataFrame,
    matrix: DataFrame,
    settings: ServingSettings = ServingSettings(),
    weights: UserScoreWeights = UserScoreWeights(),
    corrected: bool = False,
    keep_seen: bool = False,
) -> DataFrame:
    """Candidates, re-ranking and, unless ``keep_seen``, seen-product removal for users with factors."""
    seen = None if keep_seen else matrix
    inputs = candidate_inputs(users, item_factors, profiles, user_feats, settings.user_candidates, seen)
    return scored_for_users(inputs, weights, corrected)


def recommend_for_users(
    requests: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    profiles: DataFrame,
    user_feats: DataFrame,
    matrix: DataFrame,
    settings: ServingSettings = ServingSettings(),
    weights: UserScoreWeights = UserScoreWeights(),
    corrected: bool = False,
    keep_seen: bool = False,
) -> DataFrame:
    """Products for each requesting user known to the model."""
    users = known_requested_users(requests, user_factors)
    return recommend_for_known_users(
        users, item_factors, profiles, user_feats, matrix, settings, weights, corrected, keep_seen
    )


def product_score(
    dist: Column, ppv: Column, rp: Column, anchor_rp: Column, w: ProductScoreWeights, corrected: bool
) -> Column:
    """Closeness, conversion and price gap to the viewed product, weighted.

    Closeness divides by sqrt(2), the largest distance between non-negative
    unit vectors. By default the anchor's price is scaled to [0, 1] twice (so
    the target lies in [0.5, 0.6]) to keep established rankings;
    ``corrected=True`` scales it once.
    """
    closeness = (F.lit(SQRT2) - dist) / F.lit(SQRT2)
    target = _scaled_price(anchor_rp)
    if not corrected:
        target = (target + F.lit(5.0)) / F.lit(10.0)
    gap = F.abs(target + F.lit(w.spending_booster) - _scaled_price(rp))
    total = w.distance_score + w.conversion_rate + w.relative_price
    return (
        F.lit(w.distance_score) * closeness
        + F.lit(w.conversion_rate) * ppv / F.lit(w.conversion_scale)
        - F.lit(w.relative_price) * gap
    ) / F.lit(total)


def similar_from_neighbours(
    neighbours: DataFrame,
    profiles: DataFrame,
    weights: ProductScoreWeights = ProductScoreWeights(),
    corrected: bool = False,
) -> DataFrame:
    """Re-rank each anchor's neighbours and drop the anchor itself (twins stay)."""
    return scored_for_products(product_score_inputs(neighbours, profiles), weights, corrected)


def product_score_inputs(neighbours: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each anchor's neighbours, without itself, with what their score is made of."""
    anchor = profiles.select(
        F.col("product_id").cast("bigint").alias("anchor_id"), F.col("relative_price").alias("anchor_price")
    )
    joined = neighbours.join(_profile_columns(profiles), "product_id", "inner").join(anchor, "anchor_id", "inner")
    return joined.where(F.col("product_id") != F.col("anchor_id")).select(
        "anchor_id", "product_id", "dist_col", "purchase_per_view", "relative_price", "anchor_price"
    )


def scored_for_products(
    inputs: DataFrame, weights: ProductScoreWeights = ProductScoreWeights(), corrected: bool = False
) -> DataFrame:
    """Scores of neighbours that carry their inputs."""
    score = product_score(
        F.col("dist_col"), F.col("purchase_per_view"), F.col("relative_price"), F.col("anchor_price"), weights, corrected
    )
    return inputs.select(
        "anchor_id",
        "product_id",
        "dist_col",
        "purchase_per_view",
        "relative_price",
        score.alias("recommendation_score"),
    )


def viewing_requests(requests: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs of requests with both set."""
    return (
        requests.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
    )


def blend_user_and_product(
    pairs: DataFrame,
    similar: DataFrame,
    user_recs: DataFrame,
    settings: ServingSettings = ServingSettings(),
) -> DataFrame:
    """Blend product-side candidates with the user's scores, best first per (user, anchor).

    A candidate without a user score gets ``factor`` times the least user
    score among the request's matched candidates, or 0 when none matched.
    """
    requests = pairs.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("product_id").cast("bigint").alias("anchor_id"))
    cands = requests.join(similar, "anchor_id", "inner")
    scores = user_recs.select("user_id", "product_id", F.col("recommendation_score").alias("recommendation_score_user"))
    joined = cands.join(scores, ["user_id", "product_id"], "left")
    req = Window.partitionBy("user_id", "anchor_id")
    least = F.min("recommendation_score_user").over(req)
    filled = F.coalesce(
        F.col("recommendation_score_user"), F.lit(settings.missing_user_score_factor) * least, F.lit(0.0)
    )
    blended = joined.select(
        "user_id",
        "anchor_id",
        "product_id",
        "dist_col",
        "purchase_per_view",
        "relative_price",
        "recommendation_score",
        filled.alias("recommendation_score_user"),
    ).withColumn(
        "paired_score",
        F.lit(settings.product_weight) * F.col("recommendation_score")
        + F.lit(settings.user_weight) * F.col("recommendation_score_user"),
    )
    order = Window.partitionBy("user_id", "anchor_id").orderBy(
        F.col("paired_score").desc_nulls_last(), F.col("product_id").asc()
    )
    return blended.withColumn("rank", F.row_number().over(order))


def score_request_pairs(requests: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Predicted preference of each requesting user for the product being viewed."""
    reqs = distinct_requests(requests).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    u = user_factors.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("features").alias("_u"))
    i = item_factors.select(F.col("product_id").cast("bigint").alias("product_id"), F.col("features").alias("_i"))
    joined = reqs.join(u, "user_id", "inner").join(i, "product_id", "inner")
    return joined.select("request_id", "user_id", "product_id", dot("_u", "_i").alias("prediction"))


def cold_start_recommendations(
    requests: DataFrame,
    user_factors: DataFrame,
    usable_anchors: DataFrame,
    products: DataFrame,
    popular: DataFrame,
    per_category: DataFrame,
) -> DataFrame:
    """Popularity answers for requests neither the user nor the product side can serve.

    A request on a product page gets its category's leaders (minus the
    product); others, or when that leaves nothing, the popular list. The
    popular list is bounded (its size is fixed), so it travels as one array
    value of a scalar subquery and is unrolled per request, with no join.
    """
    reqs = distinct_requests(requests).select("request_id", "user_id", "product_id")
    known = user_factors.select(F.col("user_id").cast("bigint").alias("user_id"))
    usable = usable_anchors.select(F.col("anchor_id").alias("product_id")).distinct()
    cold = reqs.join(known, "user_id", "left_anti").join(usable, "product_id", "left_anti")
    cats = products.where(F.col("category_id").isNotNull()).select(
        F.col("product_id").cast("bigint").alias("product_id"), "category_id"
    )
    leaders = per_category.select(
        "category_id",
        F.col("product_id").cast("bigint").alias("_p"),
        "unique_combinations",
        "rank",
    )
    by_category = (
        cold.join(cats, "product_id", "inner")
        .join(leaders, "category_id", "inner")
        .where(F.col("_p") != F.col("product_id"))
        .select("request_id", F.col("_p").alias("product_id"), "unique_combinations", "rank")
    )
    answered = by_category.select("request_id").distinct()
    top = popular.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("rank"),
                    F.col("product_id").cast("bigint").alias("product_id"),
                    F.col("unique_combinations").cast("bigint").alias("unique_combinations"),
                )
            )
        )
    ).scalar()
    fallback = cold.join(answered, "request_id", "left_anti").select("request_id", F.inline(top))
    return by_category.unionByName(fallback.select("request_id", "product_id", "unique_combinations", "rank"))


SOURCES = ("paired", "user", "product", "popular")


def serve_requests(
    requests: DataFrame,
    user_factors: DataFrame,
    user_recs: DataFrame,
    similar: DataFrame,
    viewing: DataFrame,
    cold: DataFrame,
) -> DataFrame:
    """One ranked answer per request id, from the first source that can serve it.

    Known user on a usable product page: the blended list. Known user
    otherwise: the user's list. Unknown or anonymous user on a usable page:
    the similar products. Otherwise: the popularity answer.
    """
    reqs = distinct_requests(requests).select("request_id", "user_id", "product_id")
    known = user_factors.select(F.col("user_id").cast("bigint").alias("user_id"), F.lit(True).alias("_known"))
    usable = similar.select(F.col("anchor_id").alias("product_id")).distinct().withColumn("_usable", F.lit(True))
    flagged = reqs.join(known, "user_id", "left").join(usable, "product_id", "left").select(
        "request_id",
        "user_id",
        "product_id",
        F.coalesce("_known", F.lit(False)).alias("known"),
        F.coalesce("_usable", F.lit(False)).alias("usable"),
    )
    paired = (
        flagged.where(F.col("known") & F.col("usable"))
        .select("request_id", "user_id", F.col("product_id").alias("anchor_id"))
        .join(viewing, ["user_id", "anchor_id"], "inner")
        .select("request_id", "product_id", F.col("paired_score").alias("score"), F.lit("paired").alias("source"))
    )
    by_user = (
        flagged.where(F.col("known") & ~F.col("usable"))
        .select("request_id", "user_id")
        .join(user_recs, "user_id", "inner")
        .select("request_id", "product_id", F.col("recommendation_score").alias("score"), F.lit("user").alias("source"))
    )
    by_product = (
        flagged.where(~F.col("known") & F.col("usable"))
        .select("request_id", F.col("product_id").alias("anchor_id"))
        .join(similar, "anchor_id", "inner")
        .select(
            "request_id", "product_id", F.col("recommendation_score").alias("score"), F.lit("product").alias("source")
        )
    )
    popular = cold.select(
        "request_id", "product_id", F.col("unique_combinations").cast("double").alias("score"), F.lit("popular").alias("source")
    )
    answers = paired.unionByName(by_user).unionByName(by_product).unionByName(popular)
    order = Window.partitionBy("request_id").orderBy(F.col("score").desc_nulls_last(), F.col("product_id").asc())
    return answers.select(
        "request_id", "product_id", "score", F.row_number().over(order).alias("rank"), "source"
    )


def _scored(score: Column, product_id: Column) -> Column:
    """An entry of a list that ``sort_array`` puts in order of rank: best score first, ties to the smaller id."""
    return F.struct(score.alias("score"), (-product_id).alias("minus_id"))


def _ranked(rows: DataFrame, answer: str, source: str | Column) -> DataFrame:
    """The entries of each request's sorted list ``answer``, numbered."""
    # Unrolled with a row for empty lists: otherwise Spark would first make each list once more to see whether it is empty.
    placed = rows.select("request_id", F.lit(source).alias("source"), F.posexplode_outer(answer).alias("before", "entry"))
    return placed.where(F.col("before").isNotNull()).select(
        "request_id",
        (-F.col("entry.minus_id")).alias("product_id"),
        "entry.score",
        (F.col("before") + 1).alias("rank"),
        "source",
    )


def similar_lists(similar: DataFrame) -> DataFrame:
    """Each viewed product with its similar products as one sorted list: ``product_id, similar``."""
    entries = F.collect_list(_scored(F.col("recommendation_score"), F.col("product_id")))
    return similar.groupBy(F.col("anchor_id").alias("product_id")).agg(F.sort_array(entries, asc=False).alias("similar"))


def _blended(answers: DataFrame, settings: ServingSettings) -> DataFrame:
    """Adds the list ``blended``: ``similar`` products with the user's ``scores`` by product, as in ``blend_user_and_product``."""
    of_user = F.transform("similar", lambda entry: F.try_element_at("scores", -entry["minus_id"]))
    matched = answers.withColumn("_of_user", of_user).withColumn("_least", F.array_min("_of_user"))
    missing = F.coalesce(F.lit(settings.missing_user_score_factor) * F.col("_least"), F.lit(0.0))
    blended = F.zip_with(
        "similar",
        "_of_user",
        lambda entry, score: F.struct(
            (
                F.lit(settings.product_weight) * entry["score"] + F.lit(settings.user_weight) * F.coalesce(score, missing)
            ).alias("score"),
            entry["minus_id"].alias("minus_id"),
        ),
    )
    return matched.withColumn("blended", F.sort_array(blended, asc=False))


def answer_requests(
    requests: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    profiles: DataFrame,
    user_feats: DataFrame,
    matrix: DataFrame,
    similar: DataFrame,
    cold: DataFrame,
    settings: ServingSettings = ServingSettings(),
    weights: UserScoreWeights = UserScoreWeights(),
    score_seen: bool = False,
) -> DataFrame:
    """The answers of ``serve_requests``, made without shuffling served products.

    A user's requests, with the similar products of what they view, go through the
    search for the user's candidates. So the user's list is at hand where it is
    blended and ranked, however many requests it answers. With ``score_seen``,
    products that the user has seen keep their score beside a viewed product.
    """
    lists = similar_lists(similar)
    reqs = distinct_requests(requests).select("request_id", "user_id", "product_id").join(lists, "product_id", "left")
    by_user = reqs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.collect_list(F.struct("request_id", "similar")).alias("asked")
    )
    users = user_factors.select(F.col("user_id").cast("bigint").alias("user_id"), "features").join(by_user, "user_id")
    found = _candidate_lists(users, item_factors, profiles, user_feats, settings.user_candidates, matrix)

    def score(item: Column) -> Column:
        return user_score(item["score"], item["purchase_per_view"], item["relative_price"], F.col("habit"), weights)

    candidates = F.transform(
        F.filter("best", lambda item: item["profiled"]),
        lambda item: F.struct(
            item["iid"].alias("id"), score(item).alias("score"), F.array_contains("seen", item["iid"]).alias("seen")
        ),
    )
    new = F.filter("candidates", lambda c: ~c["seen"])
    known = F.col("candidates") if score_seen else F.col("new")
    lists_of_users = (
        found.select("asked", candidates.alias("candidates"))
        .select("asked", "candidates", new.alias("new"))
        .select(
            "asked",
            F.sort_array(F.transform("new", lambda c: _scored(c["score"], c["id"])), asc=False).alias("own"),
            F.when(
                F.exists("asked", lambda r: r["similar"].isNotNull()),
                F.map_from_arrays(F.transform(known, lambda c: c["id"]), F.transform(known, lambda c: c["score"])),
            ).alias("scores"),
        )
    )
    paired = F.col("similar").isNotNull()
    of_users = _blended(lists_of_users.select("own", "scores", F.inline("asked")), settings).select(
        "request_id",
        F.when(paired, F.lit("paired")).otherwise(F.lit("user")).alias("source"),
        F.when(paired, F.col("blended")).otherwise(F.col("own")).alias("answer"),
    )
    with_factors = user_factors.select(F.col("user_id").cast("bigint").alias("user_id"))
    by_product = reqs.where(F.col("similar").isNotNull()).join(with_factors, "user_id", "left_anti")
    order = Window.partitionBy("request_id").orderBy(F.col("score").desc_nulls_last(), F.col("product_id").asc())
    popular = cold.select("request_id", "product_id", F.col("unique_combinations").cast("double").alias("score")).select(
        "*", F.row_number().over(order).alias("rank"), F.lit("popular").alias("source")
    )
    return (
        _ranked(of_users, "answer", F.col("source"))
        .unionByName(_ranked(by_product, "similar", "product"))
        .unionByName(popular)
    )


# --- reference SQL (DuckDB) -------------------------------------------------

_DOT_SQL = "list_sum(list_transform(list_zip(u.features, i.features), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE)))"

_DISTINCT_REQUESTS_SQL = "SELECT DISTINCT ON (request_id) request_id, user_id, product_id FROM serve_requests"

TOP_PRODUCTS_FOR_USERS_SQL = f"""
WITH u AS (SELECT * FROM user_factors
           WHERE user_id IN (SELECT user_id FROM serve_requests WHERE user_id IS NOT NULL)),
s AS (SELECT u.user_id, i.product_id, {_DOT_SQL} AS rating FROM u, item_factors i)
SELECT user_id, product_id, rating, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, product_id) AS position FROM s)
WHERE position <= 500
"""

RECOMMEND_FOR_USERS_SQL = f"""
WITH c AS ({TOP_PRODUCTS_FOR_USERS_SQL}), p AS ({PRODUCT_PROFILES_SQL}), uf AS ({USER_FEATURES_SQL}),
m AS ({INTERACTION_MATRIX_SQL})
SELECT c.user_id, CAST(c.product_id AS BIGINT) AS product_id, c.rating, p.purchase_per_view,
       ((p.relative_price + 5) / 10) * 2 - 1 AS relative_price,
       (0.8 * c.rating / 2 + 0.1 * p.purchase_per_view / 0.075
        - 0.1 * abs((coalesce(uf.avg_relative_price_purchased, 0.0) + 1) / 2 + 0.05 - (p.relative_price + 5) / 10))
       / 1.0 AS recommendation_score
FROM c JOIN p ON p.product_id = c.product_id LEFT JOIN uf ON uf.user_id = c.user_id
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = c.user_id AND m.product_id = c.product_id)
"""

SIMILAR_PRODUCTS_SQL = f"""
WITH n AS ({NEAREST_PRODUCTS_EXACT_SQL}), p AS ({PRODUCT_PROFILES_SQL})
SELECT n.anchor_id, n.product_id, n.dist_col, p.purchase_per_view, p.relative_price,
       (0.8 * (sqrt(2) - n.dist_col) / sqrt(2) + 0.1 * p.purchase_per_view / 0.075
        - 0.1 * abs(((a.relative_price + 5) / 10 + 5) / 10 + 0.05 - (p.relative_price + 5) / 10))
       / 1.0 AS recommendation_score
FROM n JOIN p ON p.product_id = n.product_id JOIN p a ON a.product_id = n.anchor_id
WHERE n.product_id <> n.anchor_id
"""

RECOMMEND_FOR_USER_VIEWING_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, product_id AS anchor_id FROM serve_requests
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
s AS ({SIMILAR_PRODUCTS_SQL}), ur AS ({RECOMMEND_FOR_USERS_SQL}),
j AS (SELECT r.user_id, s.anchor_id, s.product_id, s.dist_col, s.purchase_per_view, s.relative_price,
             s.recommendation_score, ur.recommendation_score AS rsu
      FROM r JOIN s ON s.anchor_id = r.anchor_id
      LEFT JOIN ur ON ur.user_id = r.user_id AND ur.product_id = s.product_id),
f AS (SELECT * EXCLUDE (rsu),
             coalesce(rsu, 0.9 * min(rsu) OVER (PARTITION BY user_id, anchor_id), 0.0) AS recommendation_score_user
      FROM j),
b AS (SELECT *, 0.5 * recommendation_score + 0.5 * recommendation_score_user AS paired_score FROM f)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id, anchor_id
                                  ORDER BY paired_score DESC NULLS LAST, product_id) AS INTEGER) AS rank
FROM b
"""

SCORE_REQUEST_PAIRS_SQL = f"""
SELECT r.request_id, r.user_id, r.product_id, {_DOT_SQL} AS prediction
FROM ({_DISTINCT_REQUESTS_SQL}) r
JOIN user_factors u ON u.user_id = r.user_id JOIN item_factors i ON i.product_id = r.product_id
"""

COLD_START_RECOMMENDATIONS_SQL = f"""
WITH r AS ({_DISTINCT_REQUESTS_SQL}), s AS ({SIMILAR_PRODUCTS_SQL}), pf AS ({PRODUCT_FEATURES_SQL}),
pc AS ({POPULAR_PER_CATEGORY_SQL}), pop AS ({POPULAR_PRODUCTS_SQL}),
cold AS (SELECT * FROM r
         WHERE (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM user_factors))
           AND (product_id IS NULL OR product_id NOT IN (SELECT anchor_id FROM s))),
bycat AS (SELECT cold.request_id, CAST(pc.product_id AS BIGINT) AS product_id, pc.unique_combinations, pc.rank
          FROM cold JOIN pf ON pf.product_id = cold.product_id JOIN pc ON pc.category_id = pf.category_id
          WHERE pf.category_id IS NOT NULL AND pc.product_id <> cold.product_id)
SELECT * FROM bycat
UNION ALL
SELECT cold.request_id, CAST(pop.product_id AS BIGINT), pop.unique_combinations, pop.rank
FROM cold, pop WHERE cold.request_id NOT IN (SELECT request_id FROM bycat)
"""

SERVE_RECOMMENDATIONS_SQL = f"""
WITH r AS ({_DISTINCT_REQUESTS_SQL}), s AS ({SIMILAR_PRODUCTS_SQL}), ur AS ({RECOMMEND_FOR_USERS_SQL}),
v AS ({RECOMMEND_FOR_USER_VIEWING_SQL}), c AS ({COLD_START_RECOMMENDATIONS_SQL}),
fl AS (SELECT r.*, coalesce(r.user_id IN (SELECT user_id FROM user_factors), false) AS known,
              coalesce(r.product_id IN (SELECT anchor_id FROM s), false) AS usable FROM r),
a AS (
  SELECT fl.request_id, v.product_id, v.paired_score AS score, 'paired' AS source
  FROM fl JOIN v ON v.user_id = fl.user_id AND v.anchor_id = fl.product_id WHERE known AND usable
  UNION ALL
  SELECT fl.request_id, ur.product_id, ur.recommendation_score, 'user'
  FROM fl JOIN ur ON ur.user_id = fl.user_id WHERE known AND NOT usable
  UNION ALL
  SELECT fl.request_id, s.product_id, s.recommendation_score, 'product'
  FROM fl JOIN s ON s.anchor_id = fl.product_id WHERE NOT known AND usable
  UNION ALL
  SELECT request_id, product_id, CAST(unique_combinations AS DOUBLE), 'popular' FROM c)
SELECT request_id, product_id, score,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       source
FROM a
"""

EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH s AS ({SERVE_RECOMMENDATIONS_SQL}), t AS ({USER_TRAIL_SQL}),
r AS (SELECT DISTINCT request_id, user_id FROM serve_requests WHERE user_id IS NOT NULL),
c AS (SELECT user_id, lower(trim(category_code)) AS code, count(*) AS n FROM t GROUP BY ALL),
n AS (SELECT user_id, count(*) AS n FROM t GROUP BY user_id)
SELECT r.request_id, r.user_id, s.product_id, s.rank, p.category_code, coalesce(n.n, 0) AS user_events,
       CASE WHEN p.category_code IS NOT NULL THEN coalesce(c.n, 0) END AS matching_events,
       CASE WHEN p.category_code IS NOT NULL THEN coalesce(c.n, 0) / n.n END AS share
FROM s JOIN r USING (request_id) LEFT JOIN ({PRODUCT_PROFILES_SQL}) p ON p.product_id = s.product_id
LEFT JOIN n ON n.user_id = r.user_id LEFT JOIN c ON c.user_id = r.user_id AND c.code = lower(trim(p.category_code))
"""
