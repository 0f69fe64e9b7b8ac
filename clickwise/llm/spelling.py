"""Groups of spelling variants: rare words one letter away from much more frequent ones.

A bit-sliced index holds, for each position and letter, the set of words that
have this letter there, as the bits of one number. Reading a word letter by
letter, a few operations on whole sets keep apart the words equal so far and
those with one letter replaced, added or missing, whose later letters are
looked up one position on or back.

Words one edit apart share their first or their last half. So the vocabulary is
indexed in blocks of words with a half in common, and large blocks in pieces,
each of which meets every other. A block returns one row a word, never pairs.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.frames import staged, text_bytes

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words a task holds before it passes their counts on.
HELD_WORDS = 1 << 19
#: Most words of a piece of a block.
PIECE_WORDS = 8192


def word_counts(docs: DataFrame, least_chars: int, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts: runs of letters, A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = [(w, n) for w, n in counts.items() if len(w) >= least_chars]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                counts.update(LETTERS.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(counts) >= HELD_WORDS:
                    yield counted()
        yield counted()

    partial = docs.select(text_bytes(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """For each position and letter the set of words that have it there; bit i stands for word i."""

    def __init__(self, words: list[str]):
        self.everything = (1 << len(words)) - 1
        self.of_length: dict[int, int] = defaultdict(int)
        self._at: list[dict[str, int]] = [defaultdict(int) for _ in range(max(map(len, words), default=0) + 2)]
        for i, word in enumerate(words):
            self.of_length[len(word)] |= 1 << i
            for letters, letter in zip(self._at, word, strict=False):
                letters[letter] |= 1 << i

    def one_edit_from(self, word: str, start: int) -> tuple[int, int, int, int]:
        """Words with one letter replaced, one more and one fewer than ``word``, and those with the same first ``start`` letters."""
        same, replaced, longer, shorter, started = self.everything, 0, 0, 0, self.everything
        before: dict[str, int] = {}
        for i, letter in enumerate(word):
            here = self._at[i].get(letter, 0)
            replaced = replaced & here | same & ~here
            longer = (longer | same) & self._at[i + 1].get(letter, 0)
            shorter = shorter & before.get(letter, 0) | same
            same &= here
            before = self._at[i]
            if i + 1 == start:
                started = same
        size = len(word)
        return (
            replaced & self.of_length.get(size, 0),
            (longer | same) & self.of_length.get(size + 1, 0),
            shorter & self.of_length.get(size - 1, 0),
            started,
        )


FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def _near_in_block(size: int, first_half: bool, apart: bool, members: list[dict]) -> Iterator[tuple[str, int, str, int]]:
    """For each word of a block how many others are near it, and the most frequent of those.

    The block compares words of ``size`` letters with each other and with those
    of one letter more. Words that share both halves are left to the block of
    the first half. With ``apart`` only words of another piece of the block count.
    """
    members = sorted(members, key=lambda m: (-m["n"], m["word"]))
    words = [m["word"] for m in members]
    index = PositionIndex(words)
    of_piece: dict[int, int] = defaultdict(int)
    for i, member in enumerate(members):
        of_piece[member["piece"]] |= 1 << i
    for member in members:
        replaced, longer, shorter, started = index.one_edit_from(member["word"], size // 2)
        near = replaced | longer if len(member["word"]) == size else shorter
        if apart:
            near &= ~of_piece[member["piece"]]
        if not first_half:
            near &= ~started
        if near:
            best = members[(near & -near).bit_length() - 1]
            yield member["word"], near.bit_count(), best["word"], best["n"]


def _near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for block in zip(*batch.columns, strict=True):
            found += _near_in_block(*(value.as_py() for value in block))
        columns = list(zip(*found, strict=True)) or [[]] * len(FOUND)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND, strict=True)], schema=FOUND)


def near_words(words: DataFrame, least_chars: int) -> DataFrame:
    """For each word with near ones, in parts to be summed: ``word``, ``n_near``, ``near`` (the most frequent), ``near_n``."""
    length = F.char_length("word")

    def halves(size: Column) -> list[Column]:
        first = F.floor(size / 2).cast("int")
        return [
            F.struct(size.alias("size"), F.lit(True).alias("first_half"), F.left("word", first).alias("half")),
            F.struct(size.alias("size"), F.lit(False).alias("first_half"), F.right("word", size - first).alias("half")),
        ]

    blocks = F.filter(F.array(*halves(length), *halves(length - 1)), lambda b: b["size"] >= least_chars)
    keyed = words.select("word", "n", F.explode(blocks).alias("block")).select("word", "n", "block.*")
    key = ["size", "first_half", "half"]
    pieces = F.ceil(F.count("*") / F.lit(PIECE_WORDS)).cast("int").alias("pieces")
    large = staged(keyed.groupBy(*key).agg(pieces).filter("pieces > 1"), "large-word-blocks")
    pieced = keyed.join(large, key, "left").select(
        *key, "word", "n", F.coalesce("pieces", F.lit(1)).alias("pieces")
    ).withColumn("piece", F.pmod(F.xxhash64("word"), F.col("pieces")).cast("int"))
    met = pieced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    members = (
        met.groupBy(*key, F.least("piece", "other").alias("a"), F.greatest("piece", "other").alias("b"))
        .agg(F.collect_list(F.struct("word", "n", "piece")).alias("members"))
        .filter(F.size("members") > 1)
    )
    return members.select("size", "first_half", (F.col("a") < F.col("b")).alias("apart"), "members").mapInArrow(_near_in_blocks, "word string, n_near long, near string, near_n long")


def last_forms(links: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form`` the last word reached by going from form to form: ``word``, ``root``.

    Each round doubles the steps taken. Forms grow ever more frequent, so chains are short.
    """
    reached = staged(links.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-forms")
        reached = further.drop("next")
        if further.filter("next IS NOT NULL").isEmpty():
            return reached


def spelling_variants(
    docs: DataFrame, least_chars: int = 7, least_count: int = 2, times: int = 10, text_col: str = "text"
) -> DataFrame:
    """The more frequent form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of letters (A-Z in lower case) with at least ``least_chars``
    letters and ``least_count`` occurrences. Near words differ by one letter
    added, left out or replaced; ``n_near`` counts them. ``form`` is the most
    frequent near word (of equals the first in code-point order) if it occurs
    at least ``times`` times as often as the word, else null. ``root`` is the
    last word reached by following forms, the word itself without any.

    Null and empty texts have no words; repeated rows count again; an empty
    table gives an empty result; other columns are not read.
    """
    words = staged(word_counts(docs, least_chars, text_col).filter(F.col("n") >= least_count), "vocabulary")
    nothing = [F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n")]
    found = near_words(words, least_chars).select("word", F.lit(None).cast("long").alias("n"), "n_near", "near", "near_n")
    order = F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near", "near_n"))
    judged = words.select("word", "n", *nothing).union(found).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(order).alias("best")
    )
    accepted = F.col("best.near_n") >= times * F.col("n")
    formed = staged(
        judged.select("word", "n", "n_near", F.when(accepted, F.col("best.near")).alias("form"), F.when(accepted, F.col("best.near_n")).alias("form_n")),
        "near-words",
    )
    roots = last_forms(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
