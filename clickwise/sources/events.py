"""Reading the raw clickstream, the factor tables and the request log.

The raw log is read with an explicit all-string schema: the exported file is
untyped text, and typing happens in :mod:`clickwise.operators.cleaning` where
malformed values become NULL instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

RAW_EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_EVENT_COLUMNS])

FACTOR_SCHEMA_ITEM = T.StructType(
    [
        T.StructField("product_id", T.LongType(), True),
        T.StructField("features", T.ArrayType(T.FloatType(), True), True),
    ]
)

FACTOR_SCHEMA_USER = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("features", T.ArrayType(T.FloatType(), True), True),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
    ]
)


PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType(), True),
        T.StructField("purchased_at", T.TimestampType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
    ]
)


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        return "csv"
    return "parquet"


def read_raw_events(
    spark: SparkSession, path: str, fmt: str | None = None, partitions: int | None = None, all_columns: bool = False
) -> DataFrame:
    """Scan the raw event log with every column as text.

    ``fmt`` is ``"parquet"`` or ``"csv"`` (headered); by default it follows the
    path's extension. Columns are found by name, whatever their order; those
    missing from the file come back NULL. Columns the log has besides the known
    ones are only read with ``all_columns``. ``partitions`` deals the rows out
    anew, for a log stored as a few large files.
    """
    if _format_of(path, fmt) == "csv":
        stored = spark.read.option("header", True).csv(path)
    elif all_columns:
        stored = spark.read.format(fmt or "parquet").load(path)
    else:
        stored = spark.read.schema(RAW_EVENT_SCHEMA).format(fmt or "parquet").load(path)
    known = [F.col(f"`{c}`") if c in stored.columns else F.lit(None) for c in RAW_EVENT_COLUMNS]
    more = [c for c in stored.columns if c not in RAW_EVENT_COLUMNS] if all_columns else []
    df = stored.select(
        *(c.cast("string").alias(name) for c, name in zip(known, RAW_EVENT_COLUMNS)),
        *(F.col(f"`{c}`").cast("string").alias(c) for c in more),
    )
    return df.repartition(partitions) if partitions else df


def read_item_factors(spark: SparkSession, path: str) -> DataFrame:
    """Trained product factors: ``product_id bigint, features array<float>``."""
    return spark.read.schema(FACTOR_SCHEMA_ITEM).parquet(path)


def read_user_factors(spark: SparkSession, path: str) -> DataFrame:
    """Trained user factors: ``user_id bigint, features array<float>``."""
    return spark.read.schema(FACTOR_SCHEMA_USER).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The serving request log."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Products bought while and after requests were served."""
    return spark.read.schema(PURCHASE_SCHEMA).parquet(path)


class TableDir:
    """A folder of parquet tables named ``<table>.parquet``.

    It only builds paths; every table is read lazily by Spark.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def shop_events(self, all_columns: bool = False) -> DataFrame:
        return read_raw_events(self.spark, self.path("shop_events"), "parquet", all_columns=all_columns)

    def item_factors(self) -> DataFrame:
        return read_item_factors(self.spark, self.path("item_factors"))

    def user_factors(self) -> DataFrame:
        return read_user_factors(self.spark, self.path("user_factors"))

    def serve_requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("serve_requests"))

    def store_purchases(self) -> DataFrame:
        return read_purchases(self.spark, self.path("store_purchases"))
