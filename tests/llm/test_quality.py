"""Text statistics, outliers and the quality classifier."""

import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from clickwise.llm import outliers, quality_model
from clickwise.llm.statistics import text_statistics

from .odd_rows import TEXTS, documents, prose


def plain_statistics(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 2000 else None
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)),
        "n_repeat_words": None if again is None else len(again),
    }


def test_statistics_match_their_definitions():
    more = ["a b c d e a b c d e", "a a a a a a", "a a a a a", "x\ny\nx\r\n x\nx", "a b c d e f a b c d e g b c d e f"]
    for text in [*(t or "" for t in TEXTS), *more]:
        counts = text_statistics(text.encode())
        for name, wanted in plain_statistics(text).items():
            assert wanted is None or counts[name] == wanted, (name, text[:50])


def made_corpus(spark, n: int):
    """Prose in two languages of two sources; one document in ten is made-up junk, label 0."""
    rows = []
    for i in range(n):
        junk = i % 10 == 0
        text = prose(i, 40 + i % 200)
        if junk:
            text = text.upper() if i % 20 else " ".join(w + "$$$#" for w in text.split())
        rows.append((i, text, ["en", "de"][i % 2], ["a", None][i % 4 // 2], int(not junk)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, label int")


def test_outliers_are_junk(spark):
    docs = made_corpus(spark, 1200)
    judged = outliers.judge_quality(docs).join(docs.select("doc_id", "label"), "doc_id").collect()
    assert [r["doc_id"] for r in judged if r["kept"] != bool(r["label"])] == []


def test_odd_rows_have_a_verdict(spark):
    docs = documents(spark)
    rows = outliers.judge_quality(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(r["kept"] is not None for r in rows)
    assert {r["doc_id"] for r in rows if r["base_failed"]} >= {0, 1, 2, 3, 4, 11, 12, 13}
    assert outliers.judge_quality(docs.limit(0)).count() == 0


def test_a_growing_group_is_judged_without_a_jump():
    """A group with a style of its own: every document more moves its distance by little."""
    corpus = outliers._shape(moments_of(np.random.default_rng(2).normal(size=(5000, outliers.SIZE))))
    style = np.random.default_rng(3).normal(size=(200, outliers.SIZE)) * 0.1 + 9
    distances = []
    for rows in range(1, 201):
        own = outliers._shape(moments_of(style[:rows]))
        shape, cut = outliers.blended(own, 1.0, rows, corpus, 4.4)
        apart = style[0] - shape[: outliers.SIZE]
        distances.append(apart @ np.reshape(shape[outliers.SIZE :], (outliers.SIZE, -1)) @ apart / max(cut, 1))
    steps = np.diff(np.sqrt(distances))
    assert np.all(steps < 0) and distances[-1] < distances[0] / 2
    assert np.abs(steps).max() < 0.05 * np.sqrt(distances[0])


def moments_of(x: np.ndarray) -> np.ndarray:
    return np.array([len(x), *x.sum(axis=0), *((x[:, i] * x[:, j]).sum() for i, j in outliers.PAIRS)])


def test_the_estimate_is_near_the_least_determinant_of_all_halves(spark):
    draw = np.random.default_rng(4)
    x = np.concatenate([draw.normal(size=(8, outliers.SIZE)), draw.normal(size=(4, outliers.SIZE)) + 12])
    points = spark.createDataFrame([("g", v.tolist()) for v in x], "g string, x array<double>")
    found = np.reshape(outliers.robust_shapes(points, ["g"]).first()["shape"][outliers.SIZE :], (outliers.SIZE, -1))
    spread = lambda rows: np.linalg.det(np.cov(x[list(rows)], rowvar=False, bias=True) + np.diag(outliers.FLOORS) ** 2)
    every = sorted(spread(rows) for rows in combinations(range(12), 6))
    assert 1 / np.linalg.det(found) <= every[len(every) // 20]


def test_half_of_a_group_may_be_junk_without_moving_the_centre(spark):
    draw = np.random.default_rng(1)
    regular = draw.normal(size=(600, outliers.SIZE))
    far = draw.normal(size=(400, outliers.SIZE)) * 0.1 + 8
    rows = [("g", [float(v) for v in x]) for x in np.concatenate([regular, far])]
    points = spark.createDataFrame(rows, "g string, x array<double>")
    shape = outliers.robust_shapes(points, ["g"]).first()["shape"]
    assert np.abs(shape[: outliers.SIZE]).max() < 1


def test_classifier_on_documents_it_has_not_seen(spark):
    docs = made_corpus(spark, 1500)
    learned = docs.filter("doc_id % 3 > 0").select(quality_model.rates_of("text").alias("rates"), "label")
    model = quality_model.fit_quality(learned)
    scored = docs.filter("doc_id % 3 = 0").select("label", model.column("text").alias("score")).collect()
    assert np.mean([(r["score"] >= 0.3) == r["label"] for r in scored]) > 0.98
    odd = documents(spark).select(model.column("text").alias("score")).collect()
    assert len(odd) == len(TEXTS) + 1 and all(0 <= r["score"] <= 1 for r in odd)


def test_classifier_without_usable_labels(spark):
    rows = spark.createDataFrame([([0.0] * 9, None)] * 2, "rates array<double>, label int")
    assert quality_model.fit_quality(rows).score(np.zeros((1, 9))).tolist() == [0.5]
    assert quality_model.fit_quality(rows.withColumn("label", F.lit(1))).score(np.zeros((1, 9))).tolist() == [1.0]


def test_isotonic_regression_merges_falling_shares():
    centres, shares = quality_model.isotonic(np.array([0.0, 1, 2, 3]), np.array([1.0, 0, 3, 3]), np.array([2.0, 2, 4, 3]))
    assert centres.tolist() == [0.5, 2, 3] and shares.tolist() == [0.25, 0.75, 1]
