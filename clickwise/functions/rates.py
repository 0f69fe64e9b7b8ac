"""Conversion rates and their smoothing toward a prior."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(_c(num).cast("double"), F.when(_c(den) != 0, _c(den).cast("double")))


def ratio_or_numerator(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, or num itself when den is 0."""
    return F.when(_c(den) == 0, _c(num).cast("double")).otherwise(_c(num).cast("double") / _c(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, or 0 when den is 0."""
    return F.when(_c(den) == 0, F.lit(0.0)).otherwise(_c(num).cast("double") / _c(den).cast("double"))


def catalogue_rates(views="views", carts="carts", purchases="purchases") -> list[Column]:
    """The three rates of a product or category.

    The per-view rates are NULL without views; purchase_per_cart falls back
    to the purchase count without carts.
    """
    return [
        ratio_or_null(purchases, views).alias("purchase_per_view"),
        ratio_or_null(carts, views).alias("cart_per_view"),
        ratio_or_numerator(purchases, carts).alias("purchase_per_cart"),
    ]


def user_rates(views="views", carts="carts", purchases="purchases") -> list[Column]:
    """The three rates of a user; each falls back to its numerator on a zero denominator."""
    return [
        ratio_or_numerator(purchases, views).alias("purchase_per_view"),
        ratio_or_numerator(carts, views).alias("cart_per_view"),
        ratio_or_numerator(purchases, carts).alias("purchase_per_cart"),
    ]


def smoothed(rate: str | Column, n: str | Column, prior: str | Column, m: int) -> Column:
    """Pad a rate measured on n < m samples up to m samples of the prior.

    ``(rate * n + prior * (m - n)) / m`` when n < m, the rate itself from m
    upward, and the prior when the rate is NULL (no samples).
    """
    rate, n, prior = _c(rate), _c(n).cast("double"), _c(prior).cast("double")
    padded = (rate * n + prior * (F.lit(float(m)) - n)) / F.lit(float(m))
    return F.when(rate.isNull(), prior).when(n < F.lit(float(m)), padded).otherwise(rate)
