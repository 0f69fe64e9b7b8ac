"""The chain of derived tables over one folder of input tables.

``ShopTables`` names each intermediate once (clean events, product features,
matrix, ...) so a report or a job asks for what it needs. Intermediates that
several later steps read (clean events, product features, enriched events,
product profiles, the matrix) are staged: written once as Parquet under the
session's shared checkpoint folder and read back, so every consumer scans a
typed, column-pruned table instead of re-deriving it from the raw log, and a
lost executor recomputes from the staged table. Everything else stays lazy.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.config import InteractionSettings, LshSettings, ServingSettings
from clickwise.operators import cleaning, features, interactions, neighbours, popularity, ranking
from clickwise.sources.events import TableDir
from clickwise.sources.tables import new_run_dir, read_table, write_table


class ShopTables:
    """Lazily derived tables of a folder holding shop_events and the model tables.

    ``log`` takes the place of the folder's event log.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str = "",
        interaction: InteractionSettings = InteractionSettings(),
        serving: ServingSettings = ServingSettings(),
        lsh: LshSettings = LshSettings(),
        stage: bool = True,
        log: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self.tables = TableDir(spark, root)
        self.interaction = interaction
        self.serving = serving
        self.lsh = lsh
        self.stage = stage
        self.log = log
        self._stage_dir: str | None = None

    def write(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Write ``df`` as the table ``name`` of this instance's output folder and read it back."""
        if self._stage_dir is None:
            self._stage_dir = new_run_dir(self.spark, "tables")
        path = os.path.join(self._stage_dir, name)
        write_table(df, path, **options)
        return read_table(self.spark, path)

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once under this instance's staging folder and read it back."""
        return self.write(name, df) if self.stage else df

    # inputs
    @cached_property
    def raw(self) -> DataFrame:
        return self.tables.shop_events() if self.log is None else self.log

    @cached_property
    def requests(self) -> DataFrame:
        return self.tables.serve_requests()

    @cached_property
    def item_factors(self) -> DataFrame:
        return self.tables.item_factors()

    @cached_property
    def user_factors(self) -> DataFrame:
        return self.tables.user_factors()

    # cleaning and features
    @cached_property
    def clean(self) -> DataFrame:
        return self._staged("clean_events", cleaning.clean_events(self.raw))

    @cached_property
    def products(self) -> DataFrame:
        return self._staged("product_features", features.product_features(self.clean))

    @cached_property
    def quartiles(self) -> DataFrame:
        return features.category_price_quartiles(self.products)

    @cached_property
    def prices(self) -> DataFrame:
        return features.relative_prices(self.products, self.quartiles)

    @cached_property
    def enriched_once(self) -> DataFrame:
        """Enriched events for a single reader, whose filters then reach the clean events."""
        return features.enrich_events(self.clean, self.prices)

    @cached_property
    def enriched(self) -> DataFrame:
        return self._staged("enriched_events", self.enriched_once)

    @cached_property
    def priced_events(self) -> DataFrame:
        """What user features and the interaction matrix need of enriched events, without their long session names."""
        columns = ("user_id", "product_id", "event_type", "event_time", "price", "relative_price")
        return self._staged("priced_events", self.enriched_once.select(*columns))

    @cached_property
    def categories(self) -> DataFrame:
        return features.category_features(self.clean)

    @cached_property
    def priors(self) -> DataFrame:
        return features.global_rates(self.raw)

    @cached_property
    def smoothed_categories(self) -> DataFrame:
        return features.smoothed_category_rates(self.categories, self.priors)

    @cached_property
    def profiles(self) -> DataFrame:
        return self._staged(
            "product_profiles", features.product_profiles(self.products, self.prices, self.smoothed_categories)
        )

    @cached_property
    def users(self) -> DataFrame:
        return features.user_features(self.priced_events)

    # interactions
    @cached_property
    def decay(self) -> DataFrame:
        return interactions.event_decay(self.enriched, self.interaction)

    @cached_property
    def matrix_once(self) -> DataFrame:
        """The interaction matrix for a single reader."""
        decay = interactions.event_decay(self.priced_events, self.interaction)
        return interactions.interaction_matrix(interactions.decayed_interactions(decay), self.interaction)

    @cached_property
    def matrix(self) -> DataFrame:
        return self._staged("interaction_matrix", self.matrix_once)

    # popularity
    @cached_property
    def visits(self) -> DataFrame:
        """Visits of every product that has a relative price, by category."""
        visits = popularity.visits_by_category(self.clean)
        return self._staged("visits", visits.join(self.prices.select("product_id"), "product_id", "left_semi"))

    @cached_property
    def product_visits(self) -> DataFrame:
        return self.visits.groupBy("product_id").agg(F.sum("first_visits").alias("unique_combinations"))

    @cached_property
    def popular(self) -> DataFrame:
        return popularity.most_visited(self.product_visits, self.serving.popular_size)

    @cached_property
    def popular_per_category(self) -> DataFrame:
        return popularity.category_leaders(self.visits, self.serving.per_category_rank)

    # vectors and serving
    @cached_property
    def vectors(self) -> DataFrame:
        return self._staged("product_vectors", neighbours.item_vectors(self.item_factors))

    @cached_property
    def nearest(self) -> DataFrame:
        return neighbours.nearest_products_exact(self.vectors, self.requests, self.serving.product_candidates)

    @cached_property
    def similar(self) -> DataFrame:
        return ranking.similar_from_neighbours(self.nearest, self.profiles)

    @cached_property
    def user_recs(self) -> DataFrame:
        return ranking.recommend_for_users(
            self.requests, self.user_factors, self.item_factors, self.profiles, self.users, self.matrix_once, self.serving
        )

    @cached_property
    def viewing(self) -> DataFrame:
        return ranking.blend_user_and_product(
            ranking.viewing_requests(self.requests), self.similar, self.user_recs, self.serving
        )

    @cached_property
    def cold(self) -> DataFrame:
        return ranking.cold_start_recommendations(
            self.requests, self.user_factors, self.similar, self.products, self.popular, self.popular_per_category
        )
