"""Token counts of documents, kept in a cache by content and tokenizer version.

Every text has a digest. Texts whose digest has no stored count are encoded,
each distinct text once, and their counts are appended to the cache; all
counts are then read from it. A second run over a grown corpus encodes only
what is new.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from clickwise.llm.frames import bytes_udf, staged, text_bytes
from clickwise.llm.vocabularies import Vocabulary

CACHE_SCHEMA = (
    StructType().add("tokenizer", StringType()).add("content", BinaryType()).add("n_tokens", LongType())
)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, cache: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every document: ``id_col``, ``n_bytes``, ``n_tokens``.

    ``cache`` is a folder that all executors reach; it is made on first use and
    only ever appended to. It may serve several tokenizers.

    The normalised content of a null text is the empty text; nothing else is
    changed, as the tokenizer sees spaces, case and accents. Repeated rows are
    each returned, copies share one encoding, an empty table gives an empty
    result, and other columns of ``docs`` are not read.

    Distinct texts are reduced to one within each input partition before they
    are shuffled, so a text with many copies does not gather in one task.
    """
    spark = docs.sparkSession
    content = text_bytes(text_col)
    texts = docs.select(F.unhex(F.sha2(content, 256)).alias("content"), content.alias("text"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        counts = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        return counts.filter(F.col("tokenizer") == vocabulary.digest)

    def tokens(text: bytes) -> int:
        return vocabulary.load().count(text.decode("utf-8", "replace"))

    misses = texts.dropDuplicates(["content"]).join(stored().select("content"), "content", "left_anti")
    counted = misses.select(
        F.lit(vocabulary.digest).alias("tokenizer"), "content", bytes_udf(tokens, "long", pa.int64())("text").alias("n_tokens")
    )
    counted.write.mode("append").parquet(cache)

    # A plain table, so Spark can split a text with many copies in the join.
    counts = staged(stored().groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "token-counts")
    keyed = docs.select(
        F.col(id_col), F.octet_length(content).cast("long").alias("n_bytes"), F.unhex(F.sha2(content, 256)).alias("content")
    )
    return keyed.join(counts, "content", "left").select(id_col, "n_bytes", "n_tokens")
