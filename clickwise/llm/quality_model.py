"""A quality classifier for documents, learned from labelled ones.

Rates of symbols, capitals, repetition and the like describe a text. Random
Fourier features of them stand for a Gaussian kernel, on which ridge
regression is fitted from normal equations: each partition sums its own, and
only these sums, of one fixed size, are added up. Isotonic regression on
labelled documents kept aside turns the fitted value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from clickwise.llm.frames import bytes_udf, staged, text_bytes
from clickwise.llm.statistics import text_statistics


@dataclass(frozen=True)
class QualitySettings:
    """``waves`` random features of a kernel of the given ``width``, in standard deviations."""

    waves: int = 256
    width: float = 2.5
    ridge: float = 1e-3
    calibration_share: int = 4
    bins: int = 400
    seed: int = 11


def text_rates(text: bytes) -> list[float]:
    """What the classifier sees of a text: its length and rates that don't depend on it."""
    s = text_statistics(text)
    words, chars = max(1, s["n_words"]), max(1, s["n_chars"])
    return [
        float(np.log1p(s["n_words"])),
        float(np.log1p(s["word_chars"] / words)),
        *(float(np.sqrt(s[k] / chars)) for k in ("n_symbols", "n_ends", "n_digits", "n_capitals")),
        *(float(np.sqrt(s[k] / words)) for k in ("n_distinct_words", "n_repeat_words")),
        float(np.sqrt(s["n_dup_lines"] / s["n_lines"])),
    ]


@dataclass(frozen=True)
class Waves:
    """Random Fourier features of standardised rates."""

    mean: np.ndarray
    scale: np.ndarray
    settings: QualitySettings

    def __call__(self, rates: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(self.settings.seed)
        slopes = draw.normal(size=(rates.shape[1], self.settings.waves)) / self.settings.width
        phases = draw.uniform(0, 2 * np.pi, self.settings.waves)
        standard = np.clip((rates - self.mean) / self.scale, -5, 5)
        made = np.cos(standard @ slopes + phases) * np.sqrt(2 / self.settings.waves)
        return np.concatenate([made, np.ones((len(rates), 1))], axis=1)


def isotonic(values: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of positives over rising values: centres and shares of the merged blocks."""
    blocks: list[list[float]] = []
    for value, positive, count in zip(values, positives, counts, strict=True):
        blocks.append([value * count, positive, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    total, positive, count = np.array(blocks).T
    return total / count, positive / count


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 to 1; a higher score is likelier to be a good document."""

    waves: Waves
    weights: np.ndarray
    centres: np.ndarray
    shares: np.ndarray

    def score(self, rates: np.ndarray) -> np.ndarray:
        return np.interp(self.waves(rates) @ self.weights, self.centres, self.shares)

    def column(self, text: str | Column) -> Column:
        """The score of a text column; a null text is an empty one, which has a score too."""

        def run(texts: pa.Array) -> pa.Array:
            rates = [text_rates(x.as_py()) for x in texts]
            return pa.array(self.score(np.array(rates)) if rates else [], pa.float64())

        run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return arrow_udf(run, "double")(text_bytes(text))


def _equations(waves: Waves):
    """Each partition's normal equations as one row, with the slot that adds it up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            made = waves(np.array(batch.column("rates").to_pylist()).reshape(batch.num_rows, -1)) if batch.num_rows else None
            if made is not None:
                total = total + made.T @ np.column_stack([made, batch.column("label").to_numpy()])
        if not isinstance(total, int):
            slot = pa.array([TaskContext.get().partitionId() % 16], pa.int32())
            yield pa.RecordBatch.from_arrays([slot, pa.array([total.tobytes()], pa.binary())], names=["slot", "sums"])

    return run


def _added(group: Iterator[pa.RecordBatch] | pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py()) for x in group.column("sums"))
    return pa.table({"slot": group.column("slot")[:1], "sums": pa.array([total.tobytes()], pa.binary())})


def rates_of(text: str | Column) -> Column:
    """The rates of a text column, as the classifier learns from them; a null text is an empty one."""
    return bytes_udf(text_rates, "array<double>", pa.list_(pa.float64()))(text_bytes(text))


def fit_quality(labelled: DataFrame, settings: QualitySettings = QualitySettings()) -> QualityModel:
    """Learn from all rows of ``labelled``, which has ``rates`` of texts and a ``label`` of 0 or 1.

    Rows without a label are left out. One row in ``calibration_share``, chosen
    by the hash of its rates, only calibrates. If labels are missing or all
    alike, every score is their mean, or 0.5.
    """
    known = labelled.filter("rates is not null and label is not null")
    rows = staged(known.select("rates", F.col("label").cast("double").alias("label")), "labelled-rates")
    size = len(text_rates(b""))
    column = [F.col("rates")[i] for i in range(size)]
    found = rows.agg(F.count("*"), F.avg("label"), *map(F.avg, column), *map(F.stddev_pop, column)).first()
    mean, scale = (np.array([x or 0.0 for x in found[a : a + size]]) for a in (2, 2 + size))
    waves = Waves(mean, np.maximum(scale, 1e-3), settings)
    held = F.pmod(F.xxhash64("rates"), F.lit(settings.calibration_share)) == 0
    constant = QualityModel(waves, np.zeros(settings.waves + 1), np.zeros(1), np.array([0.5 if found[1] is None else found[1]]))
    if found[1] in (None, 0.0, 1.0):
        return constant

    sums = rows.filter(~held).mapInArrow(_equations(waves), "slot int, sums binary")
    parts = sums.groupBy("slot").applyInArrow(_added, "slot int, sums binary").collect()
    if not parts:
        return constant
    both = sum(np.frombuffer(p["sums"]) for p in parts).reshape(settings.waves + 1, -1)
    penalty = settings.ridge * both[-1, -2] * np.eye(settings.waves + 1)
    penalty[-1, -1] = 0
    weights = np.linalg.solve(both[:, :-1] + penalty, both[:, -1])

    def fitted(values: pa.Array) -> pa.Array:
        return pa.array(waves(np.array(values.to_pylist()).reshape(len(values), -1)) @ weights, pa.float64())

    fitted.__annotations__ = {"values": pa.Array, "return": pa.Array}
    value = arrow_udf(fitted, "double")(F.col("rates")).alias("value")
    place = F.floor(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "value")) * settings.bins / 3)
    bins = rows.filter(held).select(value, "label").groupBy(place.alias("bin")).agg(
        F.avg("value").alias("value"), F.sum("label").alias("positives"), F.count("*").alias("n")
    )
    table = np.array([[b["value"], b["positives"], b["n"]] for b in bins.collect()], float).reshape(-1, 3)
    if not len(table):
        return constant
    return QualityModel(waves, weights, *isotonic(*table[np.argsort(table[:, 0])].T))
