"""Stored histories give what the whole log gives, from a few of their files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickwise.operators import explain, interactions
from clickwise.plans import explaining
from clickwise.plans.derived import ShopTables
from clickwise.sources.tables import write_table

from .conftest import table_dir


def same(found, wanted):
    assert found.columns == wanted.columns
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


@pytest.fixture(scope="module")
def shop(spark):
    return ShopTables(spark, table_dir("sf0.001"))


@pytest.fixture(scope="module")
def run(spark, shop, scratch_dir):
    path = os.path.join(scratch_dir, "explained")
    tables = {"interactions": shop.matrix, "enriched_events": shop.enriched, "product_profiles": shop.profiles}
    for name, df in tables.items():
        write_table(df, os.path.join(path, name))
    explaining.write_histories(spark, path, buckets=16)
    return path


def test_histories_equal_those_of_the_whole_log(spark, shop, run):
    trail = explain.user_trail(shop.enriched, shop.requests)
    assert not trail.isEmpty()
    same(explaining.user_trail(spark, run, shop.requests), trail)
    same(explaining.product_codes(spark, run, shop.requests), explain.product_codes(shop.enriched, shop.requests))
    matrix = spark.read.parquet(os.path.join(run, "interactions"))
    same(explaining.user_history(spark, run, shop.requests), interactions.user_history(matrix, shop.requests))
    answers = shop.requests.where("product_id IS NOT NULL").select("request_id", "product_id", F.lit(1).alias("rank")).distinct()
    wanted = explain.explain_recommendations(answers, shop.requests, trail, shop.profiles)
    same(explaining.explain_answers(spark, run, answers, shop.requests), wanted)


def test_one_user_costs_one_bucket(spark, shop, run):
    user = shop.enriched.where("user_session IS NOT NULL").select("user_id").first()["user_id"]
    wanted = spark.createDataFrame([(user,)], "user_id bigint")
    rows = explaining.bucket_rows(spark, run, "events_by_user", wanted)
    folders = {os.path.dirname(r[0]) for r in rows.select(F.input_file_name()).distinct().collect()}
    assert len(folders) == 1 and 0 < rows.count() < shop.enriched.count() / 4
    assert explaining.bucket_rows(spark, run, "events_by_user", wanted.limit(0)).isEmpty()


def test_run_without_events(spark, shop, scratch_dir):
    path = os.path.join(scratch_dir, "nothing-to-explain")
    write_table(shop.matrix.limit(0), os.path.join(path, "interactions"))
    write_table(shop.enriched.limit(0), os.path.join(path, "enriched_events"))
    explaining.write_histories(spark, path)
    assert explaining.user_trail(spark, path, shop.requests).isEmpty()
