"""Importance resampling against a plain version."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from clickwise.llm import resampling

from .odd_rows import TEXTS, documents, prose


def plain_features(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_resample(docs: list[tuple], target: list[str]) -> list[tuple]:
    of = lambda text: [crc32(f.encode()) % 10_000 for f in plain_features(text)]
    corpus = Counter(b for _, text in docs for b in of(text))
    wanted = Counter(b for text in target for b in of(text))
    S, T = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + 10_000) / ((corpus[b] + 1) * (T + 10_000))))
    rows = []
    for i, text in docs:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, of(text)))
        rows.append([i, len(of(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long = [r for r, (_, text) in zip(rows, docs, strict=True) if len([f for f in plain_features(text) if " " not in f]) >= 20]
    for rank, row in enumerate(sorted(long, key=lambda r: (-r[3], r[0]))[: 5 * len(long) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def test_scores_and_ranks_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(resampling, "ORDERED_ROWS", 50)
    monkeypatch.setattr(resampling, "FREQUENT_WORDS", 12)
    monkeypatch.setattr(resampling, "PAIRED_WORDS", 5)
    docs = list(enumerate([*TEXTS, *(prose(i, 5 + i) for i in range(400))]))
    target = [prose(i, 50).replace("river", "stream") for i in range(20)] + [None, ""]
    found = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(7),
        spark.createDataFrame([(t,) for t in target], "text string"),
    )
    assert sorted(map(tuple, found.collect()), key=str) == plain_resample(docs, target)


def test_documents_like_the_target_are_drawn(spark):
    docs = [(i, prose(i, 80).replace("stone", "granite" if i % 10 == 0 else "stone")) for i in range(600)]
    target = [(prose(1000 + i, 80).replace("stone", "granite"),) for i in range(50)]
    found = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(target, "text string")
    )
    assert all(r["doc_id"] % 10 == 0 for r in found.filter("rank IS NOT NULL").collect())


def test_odd_and_empty_tables(spark):
    docs = documents(spark).unionByName(documents(spark).selectExpr("* EXCEPT (doc_id)", "CAST(NULL AS long) AS doc_id"))
    rows = resampling.resample(docs, docs.limit(0)).collect()
    assert len(rows) == 2 * (len(TEXTS) + 1) and all(r["score"] is not None for r in rows)
    assert resampling.resample(docs.limit(0), docs).count() == 0
