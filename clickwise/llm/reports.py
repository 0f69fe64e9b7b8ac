"""One function of ``(spark, tables_dir)`` for each table made from a folder of corpus tables."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import (
    curve_neighbours,
    html_text,
    mixing,
    outliers,
    packing,
    quality_model,
    resampling,
    secret_scan,
    simhash,
    url_rules,
)
from clickwise.llm import token_counts as counts
from clickwise.llm.frames import bytes_udf, staged, table, text_bytes
from clickwise.llm.vocabularies import Vocabulary
from clickwise.sources.tables import new_run_dir

#: Documents above this many tokens need a long-context model.
TOKEN_LIMIT = 4096
#: Scores from here on count as good documents.
GOOD_SCORE = 0.3
#: The longest rule that fits an address decides on it.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: The bulk crawl gets less than its share of documents, the other sites more.
MIXTURE = mixing.Mixture(
    weights=({"crawl": 0.3, "sites": 0.7}, {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}), share=1.0, epochs=2
)
CRAWL_SOURCES = ("src0",)


def vocabulary(spark: SparkSession, name: str) -> Vocabulary:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    docs = table(spark, tables_dir, "documents")
    counted = counts.count_tokens(docs, vocabulary(spark, "piece_bpe_32k.model"), new_run_dir(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by id, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_classifier(docs: DataFrame, labels: DataFrame) -> quality_model.QualityModel:
    """A classifier of good documents, learned from the labels that aren't held out."""
    rated = docs.filter(~held_out()).select("doc_id", quality_model.rates_of("text").alias("rates"))
    known = labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality_model.fit_quality(rated.join(known, "doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score from 0 to 1 for every document."""
    docs = table(spark, tables_dir, "documents")
    model = quality_classifier(docs, table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with the branch of the mixture that their source belongs to."""
    crawled = F.coalesce(F.col("source").isin(*CRAWL_SOURCES), F.lit(False))
    return docs.withColumn("domain", F.when(crawled, "crawl").otherwise("sites"))


def counted_sources(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, the levels of the mixture and ``n_tokens`` of every document."""
    words = vocabulary(spark, "byte_bpe_50k.json")

    def tokens(text: bytes) -> int:
        return words.load().count(text.decode("utf-8", "replace"))

    n_tokens = bytes_udf(tokens, "long", pa.int64())(text_bytes("text"))
    return staged(with_domain(docs).select("doc_id", *MIXTURE.levels, n_tokens.alias("n_tokens")), "source-tokens")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that make up the target mixture, one row for each time one is taken."""
    sized = counted_sources(spark, table(spark, tables_dir, "documents"))
    return mixing.take_mixture(sized, mixing.mixture_cuts(sized, MIXTURE), MIXTURE)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where secrets lie in every document, with counts of the common kinds and a digest of their places."""
    found = secret_scan.scan_secrets(table(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(of_kind, secret_scan.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans")
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for every document, hard quality rules and the outlier verdict."""
    judged = outliers.judge_quality(table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def url_verdicts(pages: DataFrame, blocked: DataFrame) -> DataFrame:
    """Host, path, rule and verdict for the address of every page, by the rules and a list of blocked addresses."""
    pages = pages.select("page_id", "url")
    rules = pages.sparkSession.createDataFrame(URL_RULES, "verdict string, host string, path string")
    judged = url_rules.judge_urls(pages, rules, blocked)
    return pages.join(judged, pages["url"].eqNullSafe(judged["url"])).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of at most 1024, one row for each piece."""
    return packed(spark, table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents packed for training, with token ids."""
    return packing.pack_documents(docs, vocabulary(spark, "byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    return curve_neighbours.nearest_by_curves(table(spark, tables_dir, "embeddings"), lambda i: i % 50 == 0)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents")).drop("group", "content")
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document is like the benchmark texts, and the 5 % drawn for it."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
