"""Feature tables keep their schema and are never silently replaced."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from clickwise.operators.profiling import null_profile
from clickwise.sources.events import read_raw_events
from clickwise.sources.tables import read_table, write_table


def test_write_refuses_to_replace(spark, scratch_dir):
    path = os.path.join(scratch_dir, "features")
    df = spark.createDataFrame([(1, 2.5)], "product_id int, price double")
    write_table(df, path)
    with pytest.raises(AnalysisException):
        write_table(df, path)
    back = read_table(spark, path)
    assert back.schema == df.schema and back.collect() == df.collect()


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    path = f"{scratch_dir}/reordered.csv"
    rows = spark.createDataFrame([("7", "2025-11-30 23:59:59 UTC", "note")], "user_id string, event_time string, campaign string")
    rows.write.option("header", True).csv(path)
    row = read_raw_events(spark, path).first()
    assert (row["user_id"], row["event_time"], row["price"]) == ("7", "2025-11-30 23:59:59 UTC", None)
    assert "campaign" not in row.asDict()


def test_added_columns_are_profiled(spark, scratch_dir):
    path = f"{scratch_dir}/wider.parquet"
    spark.createDataFrame([("7", 1), (None, None)], "user_id string, campaign int").write.parquet(path)
    counts = null_profile(read_raw_events(spark, path, all_columns=True)).first()
    assert (counts["campaign"], counts["user_id"], counts["price"]) == (1, 1, 2)
