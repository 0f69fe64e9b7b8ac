"""Importance resampling toward a target distribution, by hashed word n-grams.

Runs of one to three words are hashed into buckets. How much more common a
bucket is in the target texts than in the corpus is its gain; a document's
weight is the sum of its gains, and a seeded Gumbel draw takes documents in
proportion to their exponential weights.

A feature's bucket is its CRC, which continues from the CRC of its first
words. States of frequent words and of pairs of the most frequent ones are
worked out once and sent to all tasks; whatever they don't hold is hashed
directly. So the tables only save time, and bucket totals are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from clickwise.llm.frames import staged, text_bytes

#: Words whose CRC states are sent to all tasks, and how many of them also have states for all their pairs.
FREQUENT_WORDS, PAIRED_WORDS = 1 << 14, 1 << 9
#: Distinct words a task counts before it passes the most frequent on.
HELD_WORDS = 1 << 19
#: About how many documents are put in order by one task.
ORDERED_ROWS = 1 << 18
LETTERS = bytes(c for c in range(256) if c > 0x7F or chr(c).isdigit() or chr(c).islower())
#: A-Z in lower case; what is no letter or digit parts words.
WORD_BYTES = bytes(c if c in LETTERS else c + 32 if chr(c).isupper() and c < 0x80 else 0x20 for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


def frequent_words(docs: DataFrame, size: int, text_col: str = "text") -> list[bytes]:
    """Up to ``size`` words that are frequent in ``docs``, most frequent first.

    Each task passes on only its own ``size`` most frequent words, as a word that
    is frequent overall is so in many tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def top() -> pa.RecordBatch:
            words, n = zip(*counts.most_common(size), strict=True) if counts else ((), ())
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n, pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py()))
                if len(counts) >= HELD_WORDS:
                    yield top()
        yield top()

    partial = docs.select(text_bytes(text_col).alias("text")).mapInArrow(run, "word binary, n long")
    top = partial.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [bytes(r["word"]) for r in top.collect()]


class FeatureHashes:
    """CRCs of word runs, from the states of frequent words and pairs where there are any."""

    def __init__(self, frequent: list[bytes], paired: int = PAIRED_WORDS):
        self._rank = {word: i for i, word in enumerate(frequent)}
        self._words = np.fromiter(map(crc32, frequent), np.uint32, len(frequent))
        ahead = [b" " + word for word in frequent[:paired]]
        first = self._words[:paired].tolist()
        self._pairs = np.array([[crc32(word, state) for word in ahead] for state in first], np.uint32).reshape(len(first), len(first))

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """CRCs of all single words, pairs and triples, in order."""
        rank = np.fromiter((self._rank.get(w, -1) for w in words), np.int64, len(words))
        ones = np.zeros(len(words), np.uint32)
        known = rank >= 0
        ones[known] = self._words[rank[known]]
        unknown = np.nonzero(~known)[0]
        ones[unknown] = [crc32(words[i]) for i in unknown.tolist()]
        ahead = [b" " + word for word in words]

        twos = np.zeros(max(0, len(words) - 1), np.uint32)
        a, b = rank[:-1], rank[1:]
        known = (a >= 0) & (b >= 0) & (np.maximum(a, b) < len(self._pairs))
        twos[known] = self._pairs[a[known], b[known]]
        unknown = np.nonzero(~known)[0]
        twos[unknown] = [crc32(ahead[i + 1], state) for i, state in zip(unknown.tolist(), ones[unknown].tolist(), strict=True)]

        threes = np.fromiter(map(crc32, ahead[2:], twos.tolist()), np.uint32, max(0, len(words) - 2))
        return ones, twos, threes


def _hashes(docs: DataFrame, frequent: list[bytes]) -> Callable[[], FeatureHashes]:
    """What gives the feature hashes in a worker, built there once."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)
    built: list[FeatureHashes] = []

    def load() -> FeatureHashes:
        if not built:
            built.append(FeatureHashes(sent.value))
        return built[0]

    return load


def bucket_totals(docs: DataFrame, frequent: list[bytes], buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket. Each task adds up its own before anything is shuffled."""
    load = _hashes(docs, frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for hashes in load().of(split_words(text.as_py())):
                    totals += np.bincount(hashes % buckets, minlength=buckets)
        filled = np.nonzero(totals)[0]
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], names=["bucket", "n"])

    partial = docs.select(text_bytes(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket 1000 times the logarithm of how much more common it is in the target, rounded down.

    One feature is added to each bucket, so that none is empty.
    """
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


WEIGHED = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])


def weighed(docs: DataFrame, frequent: list[bytes], gains: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``weight``, the sum of gains, of every document."""
    load = _hashes(docs, frequent)

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = split_words(text.as_py())
            hashes = load().of(words)
            weight = sum(int(gains[h % len(gains)].sum()) for h in hashes)
            rows.append({"n_words": len(words), "n_features": sum(map(len, hashes)), "weight": weight})
        return pa.array(rows, WEIGHED)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    of_text = arrow_udf(run, "struct<n_words:long,n_features:long,weight:long>")(text_bytes(text_col))
    return docs.select(F.col(id_col), of_text.alias("w")).select(id_col, "w.*")


def ranked(scored: DataFrame, taken: int, id_col: str) -> DataFrame:
    """``scored`` with ``rank`` from 1 for the ``taken`` highest scores among rows that are ``eligible``, else null.

    Rows are dealt to tasks by ranges of scores; a rank is the place within the
    range plus the rows of all higher ranges.
    """
    order = [F.desc("eligible"), F.desc("score"), F.asc(id_col)]
    parts = scored.count() // ORDERED_ROWS + 1
    dealt = staged(scored.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "score-ranges")
    sizes = dealt.groupBy("part").agg(F.count("*").alias("size"))
    # One row for each of the ranges, so a single task can add them up.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    placed = dealt.join(before, "part").withColumn("place", place)
    rank = F.when(F.col("eligible") & (F.col("place") <= taken), F.col("place").cast("long"))
    return placed.withColumn("rank", rank).drop("part", "before", "place")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw the documents that are most like ``target``: ``id_col``, ``n_features``, ``weight``, ``score``, ``rank``.

    ``weight`` is the sum of a document's gains in thousandths, ``score`` adds a
    Gumbel value drawn from ``seed`` and the id. Of all documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn by highest score,
    ties to the smaller id; ``rank`` counts them from 1 and is null for others.

    Null and empty texts have no features and weight 0; repeated rows are each
    returned and may each be drawn; a missing id counts as an empty one. An
    empty table gives an empty result, an empty target gives weights all the
    same. Other columns are not read.
    """
    frequent = frequent_words(docs, FREQUENT_WORDS, text_col)
    gains = bucket_gains(*(bucket_totals(x, frequent, buckets, text_col) for x in (docs, target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296
    gumbel = F.floor(-1000 * F.log(-F.log(uniform))).cast("long")
    scored = staged(
        weighed(docs, frequent, gains, id_col, text_col).select(
            id_col, "n_features", "weight", (F.col("weight") + gumbel).alias("score"), (F.col("n_words") >= least_words).alias("eligible")
        ),
        "importance-scores",
    )
    taken = scored.filter("eligible").count() * percent // 100
    return ranked(scored, taken, id_col).select(id_col, "n_features", "weight", "score", "rank")
