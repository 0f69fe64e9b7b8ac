"""Quality rules by robust outlier detection within each language and source.

Statistics of a document, as rates and logarithms, form a vector. For every
group of documents (a language of a source) the minimum-covariance-determinant
estimate gives the centre and spread of its regular half, unmoved by junk;
documents too far from the centre by Mahalanobis distance are rejected.

The estimate is found by concentration steps over all documents: measure
distances, keep the nearer half of each group, take its mean and covariance.
Each step sums small vectors before shuffling them, so the size of a group
doesn't matter.

Few documents tell little of a group's spread. So the estimate of each group is
blended with that of the whole corpus, and its own part grows with its rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from clickwise.llm.frames import bytes_udf, matched, staged, text_bytes
from clickwise.llm.statistics import COUNTS, text_statistics

COUNTS_TYPE = f"struct<{','.join(f'{c}:long' for c in COUNTS)}>"
#: Smallest standard deviation that each value of ``vector`` counts with. Most documents repeat
#: nothing and hold no symbols; without it the first one that does would be an outlier.
FLOORS = (0.2, 0.05, 0.08, 0.1, 0.2)
#: In a group of this many documents, its own estimate and that of the whole corpus count alike.
EVEN_ROWS = 50


def text_counts(text: str | Column) -> Column:
    """The counts of ``text_statistics`` as a struct; a null text is an empty one."""
    return bytes_udf(text_statistics, COUNTS_TYPE, pa.struct([(c, pa.int64()) for c in COUNTS]))(text_bytes(text))


def vector() -> list[Column]:
    """The statistics vector: values that a change of length or language moves little."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("n_chars", F.lit(1))
    return [
        F.log(F.col("word_chars") / words + 1),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_capitals") / chars),
        F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / F.col("n_lines"),
    ]


SIZE = 5
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]


def _moments() -> list[Column]:
    """Count, sums and sums of products of the vector ``x``, summed before any shuffle."""
    x = [F.col("x")[i] for i in range(SIZE)]
    sums = [F.count("*").cast("double"), *map(F.sum, x), *(F.sum(x[i] * x[j]) for i, j in PAIRS)]
    return [F.array(*sums).alias("moments")]


def _shape(moments: np.ndarray) -> list[float]:
    """Centre and inverse covariance from moments, as one flat list."""
    n, mean = moments[0], moments[1 : SIZE + 1] / moments[0]
    cov = np.empty((SIZE, SIZE))
    for (i, j), total in zip(PAIRS, moments[SIZE + 1 :], strict=True):
        cov[i, j] = cov[j, i] = total / n - mean[i] * mean[j]
    return [*mean, *np.linalg.inv(cov + np.diag(FLOORS) ** 2).ravel()]


def _shapes(moments: Column) -> Column:
    def run(values: pa.Array) -> pa.Array:
        return pa.array([_shape(np.array(v)) for v in values.to_pylist()], pa.list_(pa.float64()))

    run.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return arrow_udf(run, "array<double>")(moments)


def blended(own: list[float], cut: float, rows: int, corpus: list[float], corpus_cut: float) -> tuple[list[float], float]:
    """A group's shape and cut, mixed with those of the corpus in proportion to its rows."""
    part = rows / (rows + EVEN_ROWS)
    mix = lambda a, b: part * np.asarray(a) + (1 - part) * np.asarray(b)
    spread = lambda shape: np.linalg.inv(np.reshape(shape[SIZE:], (SIZE, SIZE)))
    inverse = np.linalg.inv(mix(spread(own), spread(corpus)))
    return [*mix(own[:SIZE], corpus[:SIZE]), *inverse.ravel()], float(mix(cut, corpus_cut))


def _blends(own: Column, corpus: Column) -> Column:
    """``shape`` and ``cut`` of groups with ``n_rows``, blended with those of ``corpus``."""

    def run(own: pa.Array, corpus: pa.Array) -> pa.Array:
        pairs = zip(own.to_pylist(), corpus.to_pylist(), strict=True)
        mixed = [blended(o["shape"], o["cut"], o["n_rows"], c["shape"], c["cut"]) for o, c in pairs]
        return pa.array([{"shape": s, "cut": c} for s, c in mixed], pa.struct([("shape", pa.list_(pa.float64())), ("cut", pa.float64())]))

    run.__annotations__ = {"own": pa.Array, "corpus": pa.Array, "return": pa.Array}
    return arrow_udf(run, "struct<shape:array<double>,cut:double>")(own, corpus)


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from the centre and spread in ``shape``."""
    d = [F.col("x")[i] - F.col("shape")[i] for i in range(SIZE)]
    weight = lambda i, j: F.col("shape")[SIZE + SIZE * i + j] * (1 if i == j else 2)
    return reduce(lambda a, b: a + b, (d[i] * d[j] * weight(i, j) for i, j in PAIRS))


def _start(points: DataFrame, groups: list[str]) -> DataFrame:
    """For each group its medians, and as spread how far the lowest tenth lies below them."""
    marks = [F.percentile_approx(F.col("x")[i], [0.1, 0.5], 1000).alias(f"x{i}") for i in range(SIZE)]
    spread = [F.greatest(F.col(f"x{i}")[1] - F.col(f"x{i}")[0], F.lit(FLOORS[i])) for i in range(SIZE)]
    inverse = [1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)]
    shape = F.array(*(F.col(f"x{i}")[1] for i in range(SIZE)), *inverse).alias("shape")
    return points.groupBy(*groups).agg(*marks).select(*groups, shape)


def robust_shapes(points: DataFrame, groups: list[str], steps: int = 3, share: float = 0.5) -> DataFrame:
    """For each group the centre and spread of its most regular ``share``: ``groups``, ``n_rows``, ``cut``, ``shape``.

    ``points`` has the vector ``x``. The first centre is the median of each
    value; every step then takes the mean and covariance of the documents that
    were nearest, which never raises the determinant. ``cut`` is the squared
    distance within which the chosen share lies.
    """
    shapes = staged(_start(points, groups), "spreads")
    for step in range(steps + 1):
        if step:
            moments = nearest.groupBy(*groups).agg(*_moments())
            shapes = staged(moments.select(*groups, _shapes(F.col("moments")).alias("shape")), "spreads")
        measured = matched(points, shapes, groups).select(*groups, "x", _distance().alias("distance"))
        cut = F.percentile_approx("distance", share, 1000).alias("cut")
        cuts = staged(measured.groupBy(*groups).agg(F.count("*").alias("n_rows"), cut), "distances")
        nearest = matched(measured, cuts, groups).filter("distance <= cut")
    return matched(shapes, cuts, groups).select(*groups, "n_rows", "cut", "shape")


#: Median of the squared length of a normally distributed vector of SIZE values.
USUAL_MEDIAN = SIZE * (1 - 2 / (9 * SIZE)) ** 3


def judge_quality(
    docs: DataFrame,
    limit: float = 100.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    groups: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Counts, hard rules and outlier verdict of every document.

    Returns ``id_col``, the counts of ``text_statistics``, ``base_failed``
    (fewer than 10 words, or over 20 % of words in repeated windows),
    ``distance`` (squared, in units of the group's spread) and ``kept``: false
    if ``base_failed`` or ``distance`` is over ``limit``.

    The default limit is far beyond what regular documents reach (for normally
    distributed ones, fewer than one in 10^18), as real statistics have long tails.

    A null text is an empty one, which fails; null languages and sources form
    groups of their own. The fewer documents a group has, the more it is judged by
    the whole corpus, without a limit where this changes. Each input row gives one row; an empty table gives an empty result.
    """
    counted = docs.select(F.col(id_col).alias("id"), *(F.col(g) for g in groups), text_counts(text_col).alias("counts"))
    counted = staged(counted.select("id", *groups, "counts.*"), "text-statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    points = counted.select("*", F.array(*vector()).alias("x"), failed.alias("base_failed"))
    everyone = F.explode(F.array(F.lit(False), F.lit(True))).alias("everyone")
    scoped = points.select("x", *groups, everyone).select(
        "x", "everyone", *(F.when(~F.col("everyone"), F.col(g)).alias(g) for g in groups)
    )
    shapes = staged(robust_shapes(scoped, ["everyone", *groups]), "group-spreads")
    corpus = shapes.filter("everyone").select(F.struct("shape", "cut").alias("corpus"))
    # One row for the corpus, one for each group.
    own = shapes.filter(~F.col("everyone")).crossJoin(F.broadcast(corpus))
    mixed = own.select(*groups, _blends(F.struct("shape", "cut", "n_rows"), F.col("corpus")).alias("by"))
    scaled = matched(points, staged(mixed.select(*groups, "by.*"), "group-spreads"), groups).withColumn(
        "distance", _distance() * USUAL_MEDIAN / F.greatest("cut", F.lit(1.0))
    )
    return scaled.select(
        F.col("id").alias(id_col), *COUNTS, "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"),
    )
