"""One function per report or table, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of parquet tables named ``<table>.parquet``
(shop_events, item_factors, user_factors, serve_requests, store_purchases). Every function
covers the whole tables. Shared steps are written once when it is called; what
it returns is read or computed when used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import (
    attribution,
    cleaning,
    coverage,
    crawlers,
    evaluation,
    explain,
    factors,
    features,
    interactions,
    neighbours,
    popularity,
    price_drift,
    profiling,
    ranking,
    reminders,
    together,
    training,
    visit_sketches,
)
from clickwise.plans.derived import ShopTables
from clickwise.plans.backtest import backtest
from clickwise.plans.extending import write_extended_factors
from clickwise.plans.serving import ServingBundle, serve, serve_and_write, write_answers
from clickwise.plans.training import train_recommender as run_training
from clickwise.plans.weighting import tune_ranking_weights as tune_weights
from clickwise.config import DEFAULT_QUALITY_LIMITS
from clickwise.sources.csv_files import export_csv
from clickwise.sources.tables import new_run_dir, read_table
from clickwise.streaming import jobs as streams

#: The log as one file or a folder of part files; Spark streams a single file only by a pattern.
LOG_PATTERN = "shop_events.parque[t]"


def _stream_job(spark: SparkSession, tables_dir: str, name: str) -> streams.StreamJob:
    return streams.StreamJob(spark, f"{tables_dir.rstrip('/')}/{LOG_PATTERN}", new_run_dir(spark, name))


# raw-log profiling
def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_profile(ShopTables(spark, tables_dir).tables.shop_events(all_columns=True))


def event_type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.event_type_shares(ShopTables(spark, tables_dir).raw)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.distinct_counts(ShopTables(spark, tables_dir).raw)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(ShopTables(spark, tables_dir).raw)


def product_category_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.product_category_dependency(ShopTables(spark, tables_dir).raw)


def categories_with_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.categories_with_code(ShopTables(spark, tables_dir).raw)


def daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.daily_sessions(ShopTables(spark, tables_dir).raw)


def raw_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.raw_pair_counts(ShopTables(spark, tables_dir).raw)


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.session_funnel(cleaning.clean_events(ShopTables(spark, tables_dir).raw))


# cleaning
def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_events(ShopTables(spark, tables_dir).raw)


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows, written to a quarantine table."""
    t = ShopTables(spark, tables_dir)
    return t.write("quarantine", cleaning.rejected_events(t.raw))


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).clean


def validate_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report, written, with a warning for every rule above its default limit."""
    t = ShopTables(spark, tables_dir)
    report = t.write("quality", cleaning.validate_event_log(t.raw))
    cleaning.check_event_log(report, DEFAULT_QUALITY_LIMITS, on_violation="warn")
    return report


# features
def product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).products


def category_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).categories


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user features, written as the table serving reads."""
    t = ShopTables(spark, tables_dir)
    return t.write("user_features", t.users)


def global_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).priors


def category_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).quartiles


def approx_category_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.approx_category_price_quartiles(ShopTables(spark, tables_dir).products)


def relative_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).prices


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).enriched_once


def smoothed_category_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).smoothed_categories


def product_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).profiles


def category_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return price_drift.category_price_drift(t.clean, t.products)


def export_feature_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and product features as CSV files, checked by reading them back; returns the products."""
    t = ShopTables(spark, tables_dir)
    out = new_run_dir(spark, "feature-files")
    export_csv(t.write("user_features", t.users), os.path.join(out, "user_features"))
    return export_csv(t.profiles, os.path.join(out, "product_features"))


# interactions
def event_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).decay


def decayed_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.decayed_interactions(ShopTables(spark, tables_dir).decay)


def interaction_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).matrix


def strongest_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.strongest_interactions(ShopTables(spark, tables_dir).matrix_once)


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    events = interactions.of_requesting_users(t.decay, t.requests)
    matrix = interactions.interaction_matrix(interactions.decayed_interactions(events), t.interaction)
    return interactions.user_history(matrix, t.requests)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.train_test_split(ShopTables(spark, tables_dir).matrix)


# popularity
def popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cold-start list, written."""
    t = ShopTables(spark, tables_dir)
    return t.write("popular_products", t.popular)


def popular_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-category cold-start lists, written."""
    t = ShopTables(spark, tables_dir)
    return t.write("popular_per_category", t.popular_per_category)


def _visit_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_dir(spark, "visit-sketches")
    visit_sketches.add_visits(ShopTables(spark, tables_dir).enriched_once, path)
    return read_table(spark, path)


def approx_popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popular list of the whole log from daily sketches, which are written."""
    return visit_sketches.approx_popular_products(_visit_sketches(spark, tables_dir))


def approx_popular_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popular list of every week from daily sketches, which are written."""
    return visit_sketches.approx_popular_by_week(_visit_sketches(spark, tables_dir))


def top_purchased_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.top_purchased_products(ShopTables(spark, tables_dir).profiles)


def viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that share visits, written in order of product for lookups."""
    t = ShopTables(spark, tables_dir)
    visits = t.write("product_visits", together.product_visits(t.enriched_once))
    found = together.viewed_together(visits).repartitionByRange("product_id")
    return t.write("viewed_together", found, sort_within=["product_id", "rank"])


# explanations
def user_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return explain.user_trail(t.enriched_once, t.requests)


def user_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return explain.user_category_counts(explain.user_trail(t.enriched_once, t.requests))


def product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return explain.product_codes(t.enriched_once, t.requests)


# factor-based retrieval and ranking
def predict_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return factors.predict_pairs(t.matrix_once, t.user_factors, t.item_factors)


def prediction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return factors.prediction_error(factors.predict_pairs(t.matrix_once, t.user_factors, t.item_factors))


def item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).vectors


def nearest_products_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).nearest


def all_product_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact similar-items table, written."""
    t = ShopTables(spark, tables_dir)
    return t.write("product_neighbours", neighbours.all_product_neighbours(t.vectors))


def lsh_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    model = neighbours.fit_lsh(t.vectors, t.lsh)
    return neighbours.lsh_buckets(model, t.vectors)


def similar_products_lsh(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return neighbours.similar_products_lsh(t.vectors, t.requests, t.lsh)


def all_product_neighbours_lsh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate similar-items table through the hash index, written."""
    t = ShopTables(spark, tables_dir)
    return t.write("product_neighbours_lsh", neighbours.all_product_neighbours_lsh(t.vectors, t.lsh))


def neighbour_search_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pairs of products the two neighbour searches compare."""
    t = ShopTables(spark, tables_dir)
    return neighbours.search_work(t.vectors, t.lsh)


def lsh_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return neighbours.neighbour_recall(t.nearest, neighbours.similar_products_lsh(t.vectors, t.requests, t.lsh))


def top_products_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ranking.top_products_for_users(t.requests, t.user_factors, t.item_factors, t.serving.user_candidates)


def recommend_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).user_recs


def recommend_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly table of every known user's list, written partitioned by user bucket for lookups."""
    t = ShopTables(spark, tables_dir)
    recs = ranking.recommend_for_known_users(t.user_factors, t.item_factors, t.profiles, t.users, t.matrix, t.serving)
    keyed = recs.withColumn("user_bucket", ranking.user_bucket("user_id"))
    # The search deals users to tasks by the hash that the bucket is made of.
    order = ["user_bucket", "user_id"]
    written = t.write("user_recommendations", keyed, partition_by=["user_bucket"], sort_within=order, gather=False)
    return written.drop("user_bucket")


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).similar


def recommend_for_user_viewing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).viewing


def score_request_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ranking.score_request_pairs(t.requests, t.user_factors, t.item_factors)


def cold_start_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopTables(spark, tables_dir).cold


def serve_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers for the whole request log, written partitioned by request date in request and rank order."""
    t = ShopTables(spark, tables_dir)
    answers = serve(t.requests, ServingBundle.from_tables(t), t.serving, materialise=True)
    out = os.path.join(new_run_dir(spark, "answers"), "answers")
    write_answers(answers, t.requests, out)
    return read_table(spark, out).drop("request_date")


def _answers(t: ShopTables) -> DataFrame:
    return t.write("answers", serve(t.requests, ServingBundle.from_tables(t), t.serving, materialise=True))


def served_list_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far served lists agree with what people bought after their request."""
    t = ShopTables(spark, tables_dir)
    return evaluation.served_list_quality(_answers(t), t.requests, t.tables.store_purchases(), t.user_factors)


def served_catalogue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the catalogue served lists reach, and how popular what they show is."""
    t = ShopTables(spark, tables_dir)
    return coverage.served_catalogue_coverage(_answers(t), t.profiles, t.popular)


def attribute_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the answer that last recommended the product to its buyer."""
    t = ShopTables(spark, tables_dir)
    return attribution.attribute_purchases(_answers(t), t.requests, t.tables.store_purchases())


def tune_ranking_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of every pair of ranking weights; the best pair is saved for serving."""
    t = ShopTables(spark, tables_dir)
    path = os.path.join(new_run_dir(spark, "ranking-weights"), "ranking_weights")
    return tune_weights(ServingBundle.from_tables(t), t.requests, t.tables.store_purchases(), path)


def cart_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in the cart, with their price then and now."""
    t = ShopTables(spark, tables_dir)
    return reminders.cart_reminders(cleaning.accepted_events(t.raw), t.tables.store_purchases())


def find_crawlers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose traffic is made by machines, with what gives them away."""
    return crawlers.find_crawlers(cleaning.accepted_events(ShopTables(spark, tables_dir).raw))


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return explain.explain_recommendations(_answers(t), t.requests, explain.user_trail(t.enriched_once, t.requests), t.profiles)


# model training
def _split_pairs(t: ShopTables) -> DataFrame:
    """Training and test pairs. What a fit reads several times is written without the totals behind it."""
    return interactions.train_test_split(t.write("pairs", t.matrix_once.select("user_id", "product_id", "interaction")))


def fit_implicit_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    model = training.fit_implicit_als(_split_pairs(t))
    model.write().save(os.path.join(new_run_dir(spark, "als"), "als_model"))
    return training.factor_table(model)


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    split = _split_pairs(t)
    return training.holdout_metrics(split, training.fit_implicit_als(split))


def extend_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of users and products new since training; both factor tables are written with them."""
    t = ShopTables(spark, tables_dir)
    return write_extended_factors(t.matrix, t.user_factors, t.item_factors, new_run_dir(spark, "extended-model"))


def tune_als_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    path = os.path.join(new_run_dir(spark, "als-grid"), "als_model")
    scores, _ = training.tune_als_grid(spark, t.matrix, model_path=path)
    return scores


def train_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return run_training(t.raw, new_run_dir(spark, "train"))


def retrain_and_serve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and train on the log, then answer the requests from the saved run alone."""
    t = ShopTables(spark, tables_dir)
    run = new_run_dir(spark, "retrain")
    run_training(t.raw, run, DEFAULT_QUALITY_LIMITS, tune=True)
    return serve_and_write(spark, t.requests, run, os.path.join(run, "answers"), score_seen=True)


def backtest_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest(ShopTables(spark, tables_dir).raw)


# streaming: each runs the log folder as a stream until it has caught up
def stream_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_event_type_counts(_stream_job(spark, tables_dir, "stream-event-types"))


def stream_daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_daily_sessions(_stream_job(spark, tables_dir, "stream-daily-sessions"))


def stream_product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_product_funnel(_stream_job(spark, tables_dir, "stream-product-funnel"))


def stream_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_user_activity(_stream_job(spark, tables_dir, "stream-user-activity"))


def stream_interaction_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_interaction_matrix(_stream_job(spark, tables_dir, "stream-interactions"))


def stream_popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_popular_products(_stream_job(spark, tables_dir, "stream-popular"))


def stream_clean_events_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_clean_events_sink(_stream_job(spark, tables_dir, "stream-clean-events"))
