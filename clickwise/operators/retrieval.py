"""Exact top-k retrieval over factor vectors, blocked for any table size.

Queries are split into hash blocks of bounded size. Each block is one task: it
holds its queries and their k best items so far, while all items pass by in
blocks, which are scored with numpy (dot products or Euclidean distances).
Within a block, items lie in small groups of similar ones; a group's centre and
radius bound how good any member can be, so groups that can't hold one of the k
best are skipped. Memory per task is bounded by the block sizes, the shuffle
carries only vectors, and no all-pairs table is ever materialised. A search can
be restricted to items that share a hash bucket with the query. Where the items
of a bucket are read from files, searches work on pairs of blocks instead, and a
window keeps each query's k best over all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOT = "dot"
EUCLIDEAN = "euclidean"

# query-item scores held at once per task
_CHUNK_ELEMENTS = 4_000_000
# rows in a group of similar vectors
_GROUP_ROWS = 32
_FOUND = pa.schema([("qid", pa.int64()), ("iid", pa.int64()), ("score", pa.float64())])


def _rough_keys(q: np.ndarray, x: np.ndarray, metric: str) -> np.ndarray:
    """What orders items for each query, up to rounding: negative dot products, or squared distances."""
    if metric == DOT:
        return -(q @ x.T)
    return (q * q).sum(axis=1)[:, None] + (x * x).sum(axis=1) - 2 * (q @ x.T)


def _rounding(q: np.ndarray, longest: float, metric: str) -> np.ndarray:
    """How far the rough keys of each query may be off, with items up to the length ``longest``."""
    length = np.linalg.norm(q, axis=1)[:, None]
    return 1e-12 * (length * longest if metric == DOT else length**2 + longest**2)


def _keys(q: np.ndarray, x: np.ndarray, metric: str) -> np.ndarray:
    """The key (distance, or negative dot product) of each row of ``q`` with the same row of ``x``.

    Dimensions are accumulated in order, one at a time, so each value is
    bit-identical to a sequential sum such as Spark's ``aggregate`` over
    ``zip_with``; equal-looking scores then tie exactly and fall to the id.
    """
    acc = np.zeros(len(q), dtype=np.float64)
    for j in range(q.shape[1]):
        if metric == DOT:
            acc += q[:, j] * x[:, j]
        else:
            d = q[:, j] - x[:, j]
            acc += d * d
    return -acc if metric == DOT else np.sqrt(acc)


class _Best(NamedTuple):
    """The best items so far of a few queries: query row, key and item id, best first for each query."""

    rows: np.ndarray
    keys: np.ndarray
    found: np.ndarray

    @classmethod
    def none(cls) -> _Best:
        return cls(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))

    def joined(self, rows: np.ndarray, keys: np.ndarray, found: np.ndarray, k: int) -> _Best:
        """The k best of these and further items, ties to the smaller id."""
        rows, keys, found = np.append(self.rows, rows), np.append(self.keys, keys), np.append(self.found, found)
        order = np.lexsort((found, keys, rows))
        rows, keys, found = rows[order], keys[order], found[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < k
        return _Best(rows[kept], keys[kept], found[kept])


def _matrix(table: pa.Table, column: str = "f", kind: type = np.float64) -> np.ndarray:
    """The vectors of a block as rows of one array."""
    values = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(kind).reshape(len(table), -1)


def _similar(x: np.ndarray, rows: int) -> list[np.ndarray]:
    """Row numbers of ``x`` in groups of at most ``rows`` near each other: halves along the widest dimension."""
    groups, open_groups = [], [np.arange(len(x))]
    while open_groups:
        group = open_groups.pop()
        if len(group) <= rows:
            groups.append(group)
            continue
        width = np.ptp(x[group], axis=0)
        order = np.argpartition(x[group, width.argmax()], len(group) // 2)
        open_groups += [group[order[: len(group) // 2]], group[order[len(group) // 2 :]]]
    return groups


class _ItemGroups:
    """The items of a block in groups, with what bounds the scores of their members."""

    def __init__(self, x: np.ndarray, axes: np.ndarray, buckets: np.ndarray | None = None):
        self.members = _similar(x @ axes, _GROUP_ROWS)
        self.centres = np.array([x[m].mean(axis=0) for m in self.members])
        self.radius = np.array([np.linalg.norm(x[m] - c, axis=1).max() for m, c in zip(self.members, self.centres)])
        self.longest = np.linalg.norm(x, axis=1).max()
        self.buckets = buckets
        if buckets is not None:
            self.lowest = np.array([buckets[m].min(axis=0) for m in self.members])
            self.highest = np.array([buckets[m].max(axis=0) for m in self.members])

    def within_reach(self, buckets: np.ndarray) -> np.ndarray:
        """Groups that may share a bucket with one of some queries."""
        return ((self.lowest <= buckets.max(axis=0)) & (self.highest >= buckets.min(axis=0))).any(axis=1)

    def least_keys(self, q: np.ndarray, metric: str) -> np.ndarray:
        """For each query and group a value that no member's key is below."""
        bound = _rough_keys(q, self.centres, metric) - _rounding(q, self.longest, metric)
        if metric == DOT:
            bound -= np.outer(np.linalg.norm(q, axis=1), self.radius)
        else:
            bound = np.sqrt(np.maximum(bound, 0)) - self.radius
        return bound - 1e-9 * (1 + np.abs(bound))


def _sharing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have the same bucket in one of the tables."""
    shared = np.zeros((len(a), len(b)), dtype=bool)
    for table in range(a.shape[1]):
        shared |= a[:, table, None] == b[:, table]
    return shared


def _search(
    q: np.ndarray,
    x: np.ndarray,
    ids: np.ndarray,
    groups: _ItemGroups,
    k: int,
    metric: str,
    best: _Best,
    seen: int = 0,
    buckets: np.ndarray | None = None,
) -> tuple[_Best, int]:
    """Fold the items of a block into the ``best`` of a few similar queries, which have met ``seen`` items before.

    Groups are taken by how good their members can be, ever more at a time,
    until no group left can hold an item better than the k-th best of any query.
    Only items that rounding leaves in doubt get their exact score. With the
    ``buckets`` of the queries, only items in one of these count. Also returns
    how many items the queries were compared with.
    """
    bound, error = groups.least_keys(q, metric), _rounding(q, groups.longest, metric)
    left = np.argsort(bound.min(axis=0))
    if buckets is not None:
        left = left[groups.within_reach(buckets)[left]]
    nearest = np.full((len(q), min(seen, k)), np.inf)
    place = np.arange(len(best.rows)) - np.searchsorted(best.rows, best.rows)
    nearest[best.rows, place] = best.keys if metric == DOT else best.keys**2
    take, met, rough = -(-2 * k // _GROUP_ROWS), [], []
    while True:
        worst = nearest.max(axis=1)[:, None] + error if nearest.shape[1] == k else np.inf
        if nearest.shape[1] == k:
            left = left[(bound[:, left] <= (worst if metric == DOT else np.sqrt(worst))).any(axis=0)]
        if not len(left):
            break
        met.append(np.concatenate([groups.members[g] for g in left[:take]]))
        left = left[take:]
        take = min(2 * take, max(1, _CHUNK_ELEMENTS // (len(q) * _GROUP_ROWS)))
        rough.append(_rough_keys(q, x[met[-1]], metric))
        if buckets is not None:
            rough[-1][~_sharing(buckets, groups.buckets[met[-1]])] = np.inf
        nearest = np.hstack([nearest, rough[-1]])
        if nearest.shape[1] > k:
            nearest = np.partition(nearest, k - 1, axis=1)[:, :k]
    if not met:
        return best, 0
    items = np.concatenate(met)
    rough = np.hstack(rough)
    rows, columns = np.nonzero(~(rough > worst + error) & (rough != np.inf))
    chosen = items[columns]
    return best.joined(rows, _keys(q[rows], x[chosen], metric), ids[chosen], k), len(items)


def _axes(x: np.ndarray) -> np.ndarray:
    """The axes in which vectors differ most; along them, groups are tightest."""
    return np.linalg.eigh(np.cov(x, rowvar=False).reshape(x.shape[1], -1))[1] if len(x) > 1 else np.eye(x.shape[1])


def _searches(queries: pa.Table, items: pa.Table, k: int, metric: str):
    """The best items of all queries of a block, a few similar ones at a time, with the ids of these."""
    if len(queries) == 0 or len(items) == 0:
        return
    q, x = _matrix(queries), _matrix(items)
    q_ids, ids = queries["qid"].to_numpy(), items["iid"].to_numpy()
    axes = _axes(x)
    groups = _ItemGroups(x, axes)
    for some in _similar(q @ axes, _GROUP_ROWS):
        yield q_ids[some], *_search(q[some], x, ids, groups, k, metric, _Best.none())


def _score_block(metric: str, k: int):
    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        parts = [_FOUND.empty_table()]
        for ids, best, _ in _searches(queries, items, k, metric):
            scores = -best.keys if metric == DOT else best.keys
            columns = (ids[best.rows], best.found, scores)
            parts.append(pa.Table.from_arrays([pa.array(column) for column in columns], schema=_FOUND))
        return pa.concat_tables(parts)

    return run


def _count_block(metric: str, k: int):
    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        compared = sum(len(ids) * n for ids, _, n in _searches(queries, items, k, metric))
        return pa.table({"pairs": [len(queries) * len(items)], "compared": [compared]})

    return run


def pairs_in_blocks(queries: DataFrame, items: DataFrame, block: list[str], k: int, metric: str) -> DataFrame:
    """For each block its number of ``pairs`` and how many ``best_in_blocks`` works out (``compared``)."""
    return (
        queries.groupBy(*block)
        .cogroup(items.groupBy(*block))
        .applyInArrow(_count_block(metric, k), "pairs bigint, compared bigint")
    )


def best_in_blocks(queries: DataFrame, items: DataFrame, block: list[str], k: int, metric: str) -> DataFrame:
    """Each query's k best items among those with the same ``block`` columns: ``qid, iid, score``."""
    return (
        queries.groupBy(*block)
        .cogroup(items.groupBy(*block))
        .applyInArrow(_score_block(metric, k), "qid bigint, iid bigint, score double")
    )


def best_overall(found: DataFrame, k: int, metric: str) -> DataFrame:
    """Each query's k best of the items found in all blocks, with their ``position`` from 1."""
    direction = F.col("score").desc() if metric == DOT else F.col("score").asc()
    w = Window.partitionBy("qid").orderBy(direction, F.col("iid").asc())
    return found.select("qid", "iid", "score", F.row_number().over(w).alias("position")).where(F.col("position") <= k)


def _item_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Record batches gathered to tables of about ``rows`` rows."""
    gathered, n = [], 0
    for batch in batches:
        gathered.append(batch)
        n += len(batch)
        if n >= rows:
            yield pa.Table.from_batches(gathered)
            gathered, n = [], 0
    if n:
        yield pa.Table.from_batches(gathered)


def _list_best(metric: str, k: int, item_block_rows: int, listed: list[str], columns: list[str], sharing: str | None):
    """Search one block of queries, whose rows come first, among all items, which pass by in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, first = [], []
        for batch in batches:
            is_query = batch["item"].is_null()
            asked.append(batch["query"].filter(is_query))
            if is_query.true_count < len(batch):
                first = [batch.filter(batch["item"].is_valid())]
                break
        queries = pa.Table.from_struct_array(pa.chunked_array(asked)) if asked else []
        if not len(queries) or not first:
            return
        q, some, seen, kept = _matrix(queries), None, 0, None
        searched = ["f", sharing] if sharing else ["f"]
        buckets = _matrix(queries, sharing, np.int64) if sharing else None
        for block in _item_blocks(chain(first, batches), item_block_rows):
            items = pa.Table.from_struct_array(block["item"])
            x, ids = _matrix(items), items["iid"].to_numpy()
            axes = _axes(x)
            groups = _ItemGroups(x, axes, _matrix(items, sharing, np.int64) if sharing else None)
            if some is None:
                some = _similar(q @ axes, _GROUP_ROWS)
                best, compared = [_Best.none()] * len(some), [0] * len(some)
            for i, rows in enumerate(some):
                own = buckets[rows] if sharing else None
                best[i], n = _search(q[rows], x, ids, groups, k, metric, best[i], seen, own)
                compared[i] += n
            seen += len(items)
            # Of all items, only those in somebody's list stay in memory.
            items = items.drop_columns(searched)
            kept = items if kept is None else pa.concat_tables([kept, items])
            used = np.zeros(len(kept), dtype=bool)
            order = np.argsort(kept["iid"].to_numpy(), kind="stable")
            in_order = kept["iid"].to_numpy()[order]
            for b in best:
                used[np.searchsorted(in_order, b.found)] = True
            kept = kept.take(order[used])
        known = kept["iid"].to_numpy()
        kept = kept.combine_chunks()
        for rows, b, n in zip(some, best, compared):
            found = kept.take(np.searchsorted(known, b.found))
            found = found.append_column("score", pa.array(-b.keys if metric == DOT else b.keys))
            values = found.select(listed).to_struct_array().combine_chunks()
            lists = pa.ListArray.from_arrays(np.searchsorted(b.rows, np.arange(len(rows) + 1)).astype(np.int32), values)
            table = queries.drop_columns(searched).take(rows).append_column("best", lists)
            table = table.append_column("compared", pa.array(np.full(len(rows), n)))
            yield from table.select(columns).combine_chunks().to_batches()

    return run


def best_lists(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: str = DOT,
    query_block_rows: int = 32_768,
    item_block_rows: int = 262_144,
    sharing: str | None = None,
    counted: bool = False,
) -> DataFrame:
    """Each query with the list ``best`` of its k best items, best first: ``iid``, ``score`` and what else items hold.

    ``queries`` has columns ``(qid, f)`` and ``items`` ``(iid, f)``: a bigint
    id and an array of numbers, all of one length. Further columns of both come
    along, so that nothing need be joined to the far more numerous results.
    ``sharing`` names a column of hash buckets, one for each hash table, on both
    sides: only items with a bucket of the query are found. With ``counted``,
    ``compared`` is the number of items that the query was compared with.

    Each block of queries is one task, which all items pass in blocks. The number
    of query blocks is a power of two, and a query's block is its hash modulo that number.
    """
    n = queries.count()
    blocks = max(n / query_block_rows, min(n / 4096, 64), 1)
    blocks = 1 << math.ceil(math.log2(blocks))
    queries = queries.withColumn("qid", F.col("qid").cast("bigint"))
    items = items.withColumn("iid", F.col("iid").cast("bigint"))
    block = F.pmod(F.xxhash64("qid"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sides = queries.select(block.alias("qb"), F.struct("*").alias("query")).unionByName(
        items.select(F.struct("*").alias("item")).select(every.alias("qb"), "item"), allowMissingColumns=True
    )
    dealt = sides.repartitionById(blocks, F.col("qb")).sortWithinPartitions(F.col("item").isNotNull())
    searched = ("f", sharing)
    found = [f for f in items.schema if f.name not in searched] + [T.StructField("score", T.DoubleType())]
    schema = T.StructType([f for f in queries.schema if f.name not in searched]).add("best", T.ArrayType(T.StructType(found)))
    if counted:
        schema = schema.add("compared", T.LongType())
    search = _list_best(metric, k, item_block_rows, [f.name for f in found], schema.names, sharing)
    return dealt.mapInArrow(search, schema)


def blocked_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: str = DOT,
    query_block_rows: int = 32_768,
    item_block_rows: int = 262_144,
) -> DataFrame:
    """k best items per query: highest dot product, or smallest Euclidean distance.

    ``queries`` has columns ``(qid, f)`` and ``items`` ``(iid, f)`` as in
    :func:`best_lists`. Ties go to the smaller item id. Returns
    ``qid, iid, score, position`` (position 1..k).
    """
    lists = best_lists(queries.select("qid", "f"), items.select("iid", "f"), k, metric, query_block_rows, item_block_rows)
    found = lists.select("qid", F.posexplode("best").alias("before", "item"))
    return found.select("qid", "item.iid", "item.score", (F.col("before") + 1).alias("position"))


def dealt_to_blocks(
    queries: DataFrame, items: DataFrame, query_block_rows: int = 4096, item_block_rows: int = 262_144
) -> tuple[DataFrame, DataFrame]:
    """Both sides with block columns ``qb`` and ``ib``, so that every query meets every item in one block."""
    q_blocks = max(1, math.ceil(queries.count() / query_block_rows))
    i_blocks = max(1, math.ceil(items.count() / item_block_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    q = queries.select(
        F.col("qid").cast("bigint").alias("qid"), "f", F.pmod(F.xxhash64("qid"), F.lit(q_blocks)).alias("qb")
    ).withColumn("ib", every(i_blocks))
    x = items.select(
        F.col("iid").cast("bigint").alias("iid"), "f", F.pmod(F.xxhash64("iid"), F.lit(i_blocks)).alias("ib")
    ).withColumn("qb", every(q_blocks))
    return q, x
