"""The training job: raw log to every table and model that serving loads.

Each stage's result is written to the run folder and read back before the
next stage uses it, which cuts the lineage (a lost executor recomputes from
the last written table, not from the raw log) and lets later stages reuse
one computation. The folder layout is the serving bundle:

    quality/              data-quality report of the raw log
    quarantine/           rejected raw rows with their reason
    clean_events/         cleaned log, partitioned by event date
    enriched_events/      cleaned events with relative prices
    product_profiles/     product features used for ranking
    product_features/     per-product features (category lookups)
    user_features/        per-user features
    interactions/         the interaction matrix (training and seen filter)
    als_grid/             with ``tune``: every setting's score
    als_model/            the fitted MLlib ALS model
    product_vectors/      item factors with unit vectors
    lsh_model/            the hash functions of the neighbour index
    neighbour_index/      all products by hash bucket, which serving searches
    popular_products/     cold-start list
    popular_per_category/ per-category cold-start lists
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.ml.feature import BucketedRandomProjectionLSHModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.config import AlsSettings, InteractionSettings, LshSettings, ServingSettings
from clickwise.functions.parsing import utc_date_string
from clickwise.operators import cleaning, features, interactions, neighbours, popularity, training
from clickwise.sources.run_folder import RunFolder
from clickwise.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def train_recommender(
    raw: DataFrame,
    out: str,
    quality_limits: dict[str, float] | None = None,
    on_quality: str = "warn",
    interaction: InteractionSettings = InteractionSettings(),
    als: AlsSettings = AlsSettings(),
    lsh: LshSettings = LshSettings(),
    serving: ServingSettings = ServingSettings(),
    train_share: float = 0.8,
    tune: bool = False,
) -> DataFrame:
    """Run the whole training job into the folder ``out``; return the product vectors.

    ``quality_limits`` maps quality rules to the largest acceptable share of
    rows; with ``on_quality="raise"`` a breach stops the job before training.
    With ``tune``, a grid search chooses the model's settings and the winner is
    fitted to the whole matrix; otherwise ``als`` is fitted to ``train_share`` of it.

    Called again with the folder of a run that was stopped, and with the same log,
    it goes on after the last finished stage. Settings may differ for stages not yet done.
    """
    spark = raw.sparkSession
    run = RunFolder(spark, out, cleaning.log_digest(raw))
    quality = run.table("quality", cleaning.validate_event_log(raw))
    if quality_limits:
        cleaning.check_event_log(quality, quality_limits, on_quality)
    run.table("quarantine", cleaning.rejected_events(raw))

    clean = cleaning.clean_events(raw).withColumn("event_date", utc_date_string("event_time"))
    clean = run.table("clean_events", clean, partition_by=["event_date"]).drop("event_date")

    products = run.table("product_features", features.product_features(clean))
    prices = features.relative_prices(products, features.category_price_quartiles(products))
    enriched = run.table("enriched_events", features.enrich_events(clean, prices))
    categories = features.smoothed_category_rates(features.category_features(clean), features.global_rates(raw))
    run.table("product_profiles", features.product_profiles(products, prices, categories))
    run.table("user_features", features.user_features(enriched))

    pairs = interactions.decayed_interactions(interactions.event_decay(enriched, interaction))
    matrix = run.table("interactions", interactions.interaction_matrix(pairs, interaction), interaction)

    run.table("popular_products", popularity.popular_products(enriched, serving.popular_size), serving)
    run.table("popular_per_category", popularity.popular_per_category(enriched, serving.per_category_rank))

    if tune:
        grid = run.stage("als_grid", lambda path: write_table(training.tune_als_grid(spark, matrix, als)[0], path), als)
        best = read_table(spark, grid).where("best").first()
        als = replace(als, rank=best["rank"], reg_param=best["reg_param"], alpha=best["alpha"])
        pairs = matrix.withColumn("split", F.lit("train"))
    else:
        pairs = interactions.train_test_split(matrix, train_share, als.seed)
    fit = lambda path: training.fit_implicit_als(pairs, als).write().save(path)
    model = ALSModel.load(run.stage("als_model", fit, als, tune or train_share))

    vectors = run.table("product_vectors", neighbours.item_vectors(training.model_item_factors(model)))
    hashes = run.stage("lsh_model", lambda path: neighbours.fit_lsh(vectors, lsh).write().save(path), lsh)
    index = BucketedRandomProjectionLSHModel.load(hashes)
    run.stage("neighbour_index", lambda path: neighbours.write_index(index, vectors, path))
    log.info("training run written to %s", out)
    return vectors.select(F.col("product_id").cast("int").alias("product_id"), "features", "norm_vector")
