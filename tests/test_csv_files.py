"""Tables written as CSV come back unchanged."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from clickwise.sources.csv_files import export_csv

SCHEMA = "id int, code string, price double, seen timestamp"


def test_awkward_values_survive(spark, scratch_dir):
    # made-up texts that CSV readers tend to change
    texts = [None, "", " ", " a ", 'say "hi"', '"', '""', "a,b", "a\\", '\\"', "two\nlines", "two\r\nlines", "\r", "ä€語", "#x", "NULL", "\t"]
    seen = dt.datetime(2025, 10, 26, 0, 30, 0, 123456, tzinfo=dt.timezone.utc)
    rows = [(i, text, 0.1 + 0.2 * i, seen) for i, text in enumerate(texts)] + [(None, None, None, None), (98, "x", float("inf"), None)]
    df = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # the clock goes back at this hour
    try:
        back = export_csv(df, f"{scratch_dir}/awkward")
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_existing_path_is_refused(spark, scratch_dir):
    df = spark.createDataFrame([(1, "x", 1.0, None)], SCHEMA)
    export_csv(df, f"{scratch_dir}/once")
    with pytest.raises(AnalysisException):
        export_csv(df, f"{scratch_dir}/once")
