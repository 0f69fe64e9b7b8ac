"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from clickwise.sources.tables import new_run_dir, read_table, write_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then start from the files, so a lost executor never sends
    them back to the raw texts.
    """
    path = new_run_dir(df.sparkSession, job)
    write_table(df, path)
    return read_table(df.sparkSession, path)


def text_bytes(text: str | Column) -> Column:
    """The UTF-8 bytes of a text column; a null text is an empty one."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def bytes_udf(each: Callable[[bytes], object], returns: DataType | str, arrow: pa.DataType) -> Callable[..., Column]:
    """A column function that applies ``each`` to every value of a binary column, one Arrow batch at a time."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([each(x.as_py()) for x in texts], arrow)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(run, returns)


def matched(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where nulls equal each other: the left columns, then what the right has besides the keys."""
    other = right.select(*(F.col(k).alias(f"right {k}") for k in keys), *(c for c in right.columns if c not in keys))
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(k).eqNullSafe(F.col(f"right {k}"))
    return left.join(other, condition, how).drop(*(f"right {k}" for k in keys))
