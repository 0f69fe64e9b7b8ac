"""Bounded-memory estimates against the exact reports."""

from __future__ import annotations

import pytest

from clickwise.plans import reports

from .conftest import table_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_counts_are_within_five_percent(spark, scale):
    exact = reports.distinct_counts(spark, table_dir(scale)).first().asDict()
    estimates = reports.approx_distinct_counts(spark, table_dir(scale)).first().asDict()
    assert estimates == pytest.approx(exact, rel=0.05)


def test_quartiles_of_small_categories_are_exact(spark):
    columns = ["category_id", "q1", "median", "q3"]
    exact = reports.category_price_quartiles(spark, table_dir("sf0.01")).select(columns)
    estimates = reports.approx_category_price_quartiles(spark, table_dir("sf0.01")).select(columns)
    assert sorted(map(tuple, estimates.collect())) == sorted(map(tuple, exact.collect()))
