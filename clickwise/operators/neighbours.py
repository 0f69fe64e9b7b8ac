"""Product vectors and nearest-neighbour search: exact (blocked) and LSH.

Exact search uses :func:`clickwise.operators.retrieval.blocked_top_k` with
Euclidean distance between unit vectors. The approximate path fits MLlib's
``BucketedRandomProjectionLSH``; only products sharing a bucket in some hash
table are neighbours, and all tables are searched at once. In both, groups of products too
far away to hold one of the nearest are skipped.

``write_index`` stores the buckets with their products, partitioned so that a
search for some products reads only the buckets these lie in.
"""

from __future__ import annotations

from pyspark.ml.feature import BucketedRandomProjectionLSH, BucketedRandomProjectionLSHModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.config import LshSettings, ServingSettings
from clickwise.functions.vectors import as_doubles, unit
from clickwise.operators.explain import requested_products
from clickwise.operators.retrieval import (
    EUCLIDEAN,
    best_in_blocks,
    best_lists,
    best_overall,
    blocked_top_k,
)
from clickwise.sources.tables import read_table, write_table

NEIGHBOUR_COLUMNS = ("anchor_id", "product_id", "dist_col")


def item_vectors(item_factors: DataFrame) -> DataFrame:
    """Stored factors as doubles and their unit-length version (zero stays zero)."""
    return item_factors.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        as_doubles("features").alias("features"),
    ).select("product_id", "features", unit("features").alias("norm_vector"))


def requested_anchors(vectors: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct requested product ids that have a vector, with that vector."""
    products = requested_products(requests)
    return vectors.join(products, vectors["product_id"] == products["product_id"], "left_semi")


def exact_neighbours(anchors: DataFrame, vectors: DataFrame, k: int = ServingSettings.product_candidates) -> DataFrame:
    """The k nearest vectors of each anchor by Euclidean distance (ties: smaller id), anchor included."""
    found = blocked_top_k(
        anchors.select(F.col("product_id").alias("qid"), F.col("norm_vector").alias("f")),
        vectors.select(F.col("product_id").alias("iid"), F.col("norm_vector").alias("f")),
        k,
        metric=EUCLIDEAN,
    )
    return found.select(
        F.col("qid").alias("anchor_id"), F.col("iid").alias("product_id"), F.col("score").alias("dist_col")
    )


def nearest_products_exact(vectors: DataFrame, requests: DataFrame, k: int = ServingSettings.product_candidates):
    """Exact k nearest products of each requested product."""
    return exact_neighbours(requested_anchors(vectors, requests), vectors, k)


def all_product_neighbours(vectors: DataFrame, k: int = ServingSettings.product_candidates) -> DataFrame:
    """Exact k nearest products of every product: a similar-items table."""
    return exact_neighbours(vectors, vectors, k)


def fit_lsh(vectors: DataFrame, settings: LshSettings = LshSettings()) -> BucketedRandomProjectionLSHModel:
    """Fit the Euclidean random-projection LSH index on unit product vectors."""
    lsh = BucketedRandomProjectionLSH(
        inputCol="v",
        outputCol="hashes",
        numHashTables=settings.num_hash_tables,
        bucketLength=settings.bucket_length,
        seed=settings.seed,
    )
    return lsh.fit(vectors.select(array_to_vector("norm_vector").alias("v")))


def _with_buckets(model: BucketedRandomProjectionLSHModel, vectors: DataFrame, name: str) -> DataFrame:
    """Each product's id as ``name``, its unit vector ``f`` and its ``buckets``, one for each hash table."""
    hashed = model.transform(vectors.withColumn("v", array_to_vector("norm_vector")))
    buckets = F.transform(F.col("hashes"), lambda h: h[0].cast("bigint"))
    hashed = hashed.withColumn("hashes", F.array(*(vector_to_array(F.col("hashes")[i]) for i in range(model.getNumHashTables()))))
    return hashed.select(F.col("product_id").alias(name), F.col("norm_vector").alias("f"), buckets.alias("buckets"))


def _hashed(model: BucketedRandomProjectionLSHModel, vectors: DataFrame) -> DataFrame:
    """``vectors`` with the ``bucket`` of each in each ``hash_table``."""
    hashed = model.transform(vectors.withColumn("v", array_to_vector("norm_vector")))
    exploded = hashed.select(*vectors.columns, F.posexplode("hashes").alias("hash_table", "h"))
    return exploded.select(*vectors.columns, "hash_table", vector_to_array("h")[0].cast("bigint").alias("bucket"))


def lsh_buckets(model: BucketedRandomProjectionLSHModel, vectors: DataFrame) -> DataFrame:
    """Each product's bucket in each hash table: ``product_id, hash_table, bucket``."""
    return _hashed(model, vectors).select("product_id", "hash_table", "bucket")


BUCKET = ["hash_table", "bucket"]


def _dealt_buckets(anchors: DataFrame, items: DataFrame, piece_rows: int) -> tuple[DataFrame, DataFrame]:
    """Hashed anchors and products with the pieces of their buckets, so that all of a bucket meet in blocks.

    A bucket may hold a large part of all products: its rows are dealt to pieces of about ``piece_rows``.
    """
    vector = F.col("norm_vector").alias("f")
    queries = anchors.select(F.col("product_id").alias("qid"), vector, *BUCKET)
    items = items.select(F.col("product_id").alias("iid"), vector, *BUCKET)
    pieces = lambda rows, name: rows.groupBy(*BUCKET).agg(F.ceil(F.count("*") / F.lit(piece_rows)).alias(name))
    sizes = pieces(queries, "q_pieces").join(pieces(items, "i_pieces"), BUCKET)
    own = lambda id_name, n: F.pmod(F.xxhash64(id_name), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    q = queries.join(sizes, BUCKET).select("qid", "f", *BUCKET, own("qid", "q_pieces").alias("qp"), every("i_pieces").alias("ip"))
    x = items.join(sizes, BUCKET).select("iid", "f", *BUCKET, own("iid", "i_pieces").alias("ip"), every("q_pieces").alias("qp"))
    return q, x


def _nearest_in_buckets(anchors: DataFrame, items: DataFrame, k: int, piece_rows: int = 16_384) -> DataFrame:
    """The k nearest products of each hashed anchor among those in its buckets."""
    found = best_in_blocks(*_dealt_buckets(anchors, items, piece_rows), [*BUCKET, "qp", "ip"], k, EUCLIDEAN).distinct()
    return best_overall(found, k, EUCLIDEAN).select(
        F.col("qid").alias("anchor_id"), F.col("iid").alias("product_id"), F.col("score").alias("dist_col")
    )


def lsh_neighbours(
    model: BucketedRandomProjectionLSHModel,
    anchors: DataFrame,
    vectors: DataFrame,
    k: int = ServingSettings.product_candidates,
    piece_rows: int = 16_384,
) -> DataFrame:
    """Up to k nearest candidates per anchor among the products that share a hash bucket with it.

    Distances are exact; a true neighbour that shares no bucket with the
    anchor in any table is missed.
    """
    queries, items = _with_buckets(model, anchors, "qid"), _with_buckets(model, vectors, "iid")
    lists = best_lists(queries, items, k, EUCLIDEAN, piece_rows, 16 * piece_rows, sharing="buckets")
    return lists.select(F.col("qid").alias("anchor_id"), F.explode("best").alias("b")).select(
        "anchor_id", F.col("b.iid").alias("product_id"), F.col("b.score").alias("dist_col")
    )


def search_work(vectors: DataFrame, settings: LshSettings = LshSettings(), k: int = ServingSettings.product_candidates) -> DataFrame:
    """How many pairs of products a search for all their neighbours compares: ``search, pairs, compared, share``.

    ``search`` is ``exact`` or ``hash_index``. ``pairs`` counts all pairs of
    products, ``share`` is the part of them that is compared.
    """
    everything = vectors.agg((F.count("*") * F.count("*")).alias("pairs"))
    model = fit_lsh(vectors, settings)
    queries, items = _with_buckets(model, vectors, "qid"), _with_buckets(model, vectors, "iid")
    searches = {
        "exact": best_lists(queries.drop("buckets"), items.drop("buckets"), k, EUCLIDEAN, counted=True),
        "hash_index": best_lists(queries, items, k, EUCLIDEAN, sharing="buckets", counted=True),
    }
    exact, through_index = (
        found.agg(F.sum("compared").alias("compared")).select(F.lit(name).alias("search"), "compared")
        for name, found in searches.items()
    )
    compared = exact.unionByName(through_index)
    return compared.join(F.broadcast(everything)).select("search", "pairs", "compared", (F.col("compared") / F.col("pairs")).alias("share"))


def write_index(model: BucketedRandomProjectionLSHModel, vectors: DataFrame, path: str) -> None:
    """Store the hash buckets of all products, to be searched by ``indexed_neighbours``.

    ``buckets`` holds each product once for each hash table, partitioned by
    table and bucket; ``products`` holds it once with all its buckets, in order of ids.
    """
    hashed = _hashed(model, vectors)
    write_table(hashed.select("product_id", "norm_vector", *BUCKET), f"{path}/buckets", partition_by=BUCKET)
    listed = hashed.groupBy("product_id").agg(
        F.first("norm_vector").alias("norm_vector"), F.collect_list(F.struct(*BUCKET)).alias("buckets")
    )
    write_table(listed.orderBy("product_id"), f"{path}/products")


def indexed_neighbours(
    spark: SparkSession, path: str, products: DataFrame, k: int = ServingSettings.product_candidates
) -> DataFrame:
    """Up to k nearest products of each of ``products`` (``product_id``) through a stored index.

    Nothing is hashed: products bring their buckets along, and only the files of
    those buckets are read. Products that the index doesn't know are left out.
    """
    stored = read_table(spark, f"{path}/products")
    anchors = stored.join(products, stored["product_id"] == products["product_id"], "left_semi").select(
        "product_id", "norm_vector", F.explode("buckets").alias("b")
    ).select("product_id", "norm_vector", "b.*")
    return _nearest_in_buckets(anchors, bucket_rows(spark, path, anchors), k)


def bucket_rows(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The products in the ``hash_table`` and ``bucket`` pairs of ``wanted``, reading only their files.

    Unit vectors fall in at most ``2 / bucket_length + 2`` buckets of a table, so
    their numbers fit in the filter.
    """
    tables: dict[int, list[int]] = {}
    for row in wanted.select(*BUCKET).distinct().collect():
        tables.setdefault(row["hash_table"], []).append(row["bucket"])
    chosen = F.lit(False)
    for table, buckets in sorted(tables.items()):
        chosen = chosen | ((F.col("hash_table") == table) & F.col("bucket").isin(sorted(buckets)))
    # Partition columns are read back in the narrowest type that fits.
    found = read_table(spark, f"{path}/buckets").filter(chosen)
    return found.withColumns({name: F.col(name).cast(wanted.schema[name].dataType) for name in BUCKET})


def similar_products_lsh(vectors: DataFrame, requests: DataFrame, settings: LshSettings = LshSettings(), k: int = 50):
    """Approximate k nearest products of each requested product through the hash index."""
    model = fit_lsh(vectors, settings)
    return lsh_neighbours(model, requested_anchors(vectors, requests), vectors, k)


def all_product_neighbours_lsh(vectors: DataFrame, settings: LshSettings = LshSettings(), k: int = 50):
    """Approximate k nearest products of every product through the hash index."""
    model = fit_lsh(vectors, settings)
    return lsh_neighbours(model, vectors, vectors, k)


def neighbour_recall(exact: DataFrame, approx: DataFrame) -> DataFrame:
    """Per exact anchor: its exact list size, how many the approximate list found, and recall."""
    hits = exact.join(
        approx.select("anchor_id", "product_id", F.lit(1).alias("_hit")), ["anchor_id", "product_id"], "left"
    )
    per_anchor = hits.groupBy("anchor_id").agg(
        F.count(F.lit(1)).alias("exact_count"), F.count("_hit").alias("found")
    )
    return per_anchor.select(
        "anchor_id", "exact_count", "found", (F.col("found") / F.col("exact_count")).alias("recall")
    )


# --- reference SQL (DuckDB) -------------------------------------------------

ITEM_VECTORS_SQL = """
WITH f AS (SELECT product_id, list_transform(features, lambda x: CAST(x AS DOUBLE)) AS features FROM item_factors),
n AS (SELECT *, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM f)
SELECT product_id, features,
       list_transform(features, lambda x: CASE WHEN norm = 0 THEN 0.0 ELSE x / norm END) AS norm_vector
FROM n
"""

_PAIR_DISTANCES_SQL = f"""
WITH v AS ({ITEM_VECTORS_SQL})
SELECT a.product_id AS anchor_id, b.product_id,
       sqrt(list_sum(list_transform(list_zip(a.norm_vector, b.norm_vector), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
         AS dist_col
FROM v a, v b
"""

NEAREST_PRODUCTS_EXACT_SQL = f"""
SELECT anchor_id, product_id, dist_col FROM (
  SELECT *, row_number() OVER (PARTITION BY anchor_id ORDER BY dist_col, product_id) AS n
  FROM ({_PAIR_DISTANCES_SQL})
  WHERE anchor_id IN (SELECT product_id FROM serve_requests WHERE product_id IS NOT NULL))
WHERE n <= 50
"""

ALL_PRODUCT_NEIGHBOURS_SQL = f"""
SELECT anchor_id, product_id, dist_col FROM (
  SELECT *, row_number() OVER (PARTITION BY anchor_id ORDER BY dist_col, product_id) AS n
  FROM ({_PAIR_DISTANCES_SQL}))
WHERE n <= 50
"""
