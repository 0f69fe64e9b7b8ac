"""Small documents the tests build: plain ones, copies, junk, and odd rows."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone maple under quiet lantern copper field morning harbour window silver".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", ","]) for _ in range(n)) + "."


TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one two",
    "ÉTÉ étė ﬁn naïve 東京 🙂🙂",
    "a  b   c    d \n\n e f   g<|endoftext|> h </s> <s>",
    prose(1, 300),
    prose(1, 300),
    prose(1, 300).upper(),
    prose(2, 40) + "\n" + prose(3, 20) + "\n" + prose(3, 20) + "\n\n \n \n",
    "again and again and again and again and again and again and again",
    "x" * 5000,
    " " * 5000,
    prose(4, 60_000),
]


def documents(spark: SparkSession) -> DataFrame:
    """All texts with ids from 0, one row repeated, and columns named like what operators add."""
    rows = [(i, t, ["en", None][i % 2], "src", i, "mine") for i, t in enumerate(TEXTS)]
    rows.append(rows[7])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int, score string")
