"""Array-of-number expressions evaluated inside Spark's JVM (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_doubles(a: str | Column) -> Column:
    """The array's elements cast to double, same order."""
    return F.transform(_c(a), lambda x: x.cast("double"))


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two numeric arrays in double precision."""
    products = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def l2_norm(a: str | Column) -> Column:
    """Euclidean length of a numeric array."""
    return F.sqrt(F.aggregate(_c(a), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit(a: str | Column) -> Column:
    """The array divided by its Euclidean length; an all-zero array stays all zeros."""
    norm = l2_norm(a)
    return F.transform(_c(a), lambda x: F.when(norm == 0, F.lit(0.0)).otherwise(x.cast("double") / norm))
