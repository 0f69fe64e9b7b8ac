"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table, which is
written before the next stage reads it. All but the last return documents with
the columns they came with. Missing values, empty texts, repeated rows, columns
of any other name and empty tables are no special case: a null or empty text
counts as one without words, which the classifier scores like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import mixing, reports, secret_scan, simhash
from clickwise.llm.frames import staged, table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = reports.quality_classifier(docs, table(spark, tables_dir, "labels"))
    return docs.filter(model.column("text") >= reports.GOOD_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.first_of_each_group(docs, simhash.near_duplicates(docs))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts by a note of their kind; every document stays."""
    clean = docs.withColumn("text", secret_scan.redacted("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source up to its share of the mixture, some of them twice."""
    whole = docs.select("doc_id", "lang", "source", F.struct("*").alias("document"))
    cuts = mixing.mixture_cuts(reports.counted_sources(spark, docs), reports.MIXTURE)
    return mixing.take_mixture(reports.with_domain(whole), cuts, reports.MIXTURE).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay all documents in token sequences."""
    return reports.packed(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
