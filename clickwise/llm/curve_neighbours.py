"""Approximate nearest neighbours by cosine along shifted Hilbert curves.

Vectors are projected at random to a few dimensions, shifted, and ordered
along a Hilbert curve, so that vectors close to each other tend to have close
keys. This is done for several projections. Each order is cut into cells of
equal size; a query is compared with the vectors of its own cell and the
cells next to it, in double precision on the original vectors, and the best of
all orders are merged.

The members of a dense group are about equally near to any vector outside it,
so a curve can't tell which of them are nearest. Every query therefore also
meets all cells of the first order whose vectors lie closer together than usual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.frames import staged

#: A cell is dense if its vectors spread less than this share of what those of the widest cell do.
DENSE_SPREAD = 0.75


@dataclass(frozen=True)
class CurveSettings:
    """How many orders are searched, and how much of each.

    A query meets ``(2 * reach + 1) / cells`` of the vectors in every order,
    whatever their number, which keeps recall from falling as they grow, and
    all dense cells of the first. Cells have ``least_rows`` vectors, so there
    are fewer of them for a small table.
    """

    curves: int = 24
    dimensions: int = 6
    bits: int = 8
    cells: int = 64
    least_rows: int = 64
    reach: int = 1
    piece_rows: int = 8192
    seed: int = 7


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``grid``, whose values lie in 0 to 2^bits - 1.

    The method of J. Skilling, "Programming the Hilbert curve" (2004): from
    the highest bit down, each axis reflects or exchanges the lower bits of the
    first; then the bits are Gray-coded across axes and read in turn.
    """
    axes = [column.astype(np.int64) for column in grid.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            reflect = (axis >> level) & 1 == 1
            swap = np.where(reflect, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(reflect, low, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> level) & 1
    return key


def curve_keys(unit: np.ndarray, settings: CurveSettings) -> np.ndarray:
    """A key for every vector (row) and curve (column)."""
    size, steps = unit.shape[1], 1 << settings.bits
    keys = []
    for curve in range(settings.curves):
        draw = np.random.default_rng([settings.seed, curve])
        basis = np.linalg.qr(draw.normal(size=(size, min(size, settings.dimensions))))[0]
        shift = draw.uniform(0, steps, basis.shape[1])  # up to the whole grid, which is twice as wide to hold it
        place = (unit @ basis) * np.sqrt(size) / 4 + 0.5  # two standard deviations to either side fill the grid
        keys.append(hilbert_keys(np.floor(np.clip(place * steps, 0, steps - 1) + shift), settings.bits + 1))
    return np.stack(keys, axis=1)


def usable(vector: str, size: int) -> Column:
    """Whether a vector can be compared: ``size`` finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of doubles."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.empty((0, size)), *(p.flatten().to_numpy().reshape(-1, size).astype(float) for p in parts)])


def _with_keys(size: int, settings: CurveSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size)
            keys = curve_keys(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), settings)
            ends = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * settings.curves)
            yield batch.append_column("keys", pa.ListArray.from_arrays(ends, pa.array(keys.ravel())))

    return run


def _best(size: int, k: int):
    """For the queries of a group, the ``k`` candidates with the largest cosine, ties to the smaller id."""

    def run(group: pa.Table) -> pa.Table:
        asked = group.column("asked").to_numpy()
        ids, vectors = group.column("id").to_numpy(), _matrix(group.column("vector"), size)
        order = np.argsort(ids[~asked])
        found, queries = ids[~asked][order], ids[asked]
        candidates, lengths = vectors[~asked][order], np.linalg.norm(vectors, axis=1)
        out = [[], [], []]
        for at in range(0, len(queries) if len(found) else 0, 512):
            q = vectors[asked][at : at + 512]
            score = (q @ candidates.T) / (lengths[asked][at : at + 512, None] * lengths[~asked][order][None, :])
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            out[0].append(np.repeat(queries[at : at + 512], best.shape[1]))
            out[1].append(found[best].ravel())
            out[2].append(np.take_along_axis(score, best, 1).ravel())
        kinds = (pa.int64(), pa.int64(), pa.float64())
        columns = [pa.array(np.concatenate(x) if x else [], kind) for x, kind in zip(out, kinds, strict=True)]
        return pa.table(columns, names=["query", "found", "score"])

    return run


def dense_cells(members: DataFrame) -> list[int]:
    """The cells of one order whose vectors lie close together; ``members`` has ``cell`` and ``vector``.

    The spread of a cell is how far the mean of its vectors, each scaled to
    length one, falls short of that length.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    unit = members.withColumn("length", length).select("cell", F.transform("vector", lambda x: x / F.col("length")).alias("unit"))
    means = unit.groupBy("cell").agg(Summarizer.mean(array_to_vector("unit")).alias("mean")).collect()
    spread = {r["cell"]: 1 - r["mean"].norm(2) for r in means}
    return sorted(cell for cell, x in spread.items() if x < DENSE_SPREAD * max(spread.values()))


def nearest_by_curves(
    vectors: DataFrame,
    is_query: Callable[[Column], Column],
    k: int = 5,
    settings: CurveSettings = CurveSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` makes a condition from the id column. A row is no neighbour of itself.
    The score is the cosine in double precision, ties go to the smaller id, and
    fewer than ``k`` rows come back only if there are no more candidates.

    Rows whose vector is null, zero, of another size than most, or holds nulls
    or infinite numbers take no part. Rows with equal vectors are searched as
    one, with the smallest ids standing for all, so copies crowd nobody out and
    never meet in one task. Repeated rows of one id count as one. An empty
    table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter("id is not null")
    size = rows.filter("size(vector) > 0").agg(F.mode(F.size("vector"))).first()[0] or 1
    rows = rows.filter(usable("vector", size))
    first = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("n", F.dense_rank().over(first)).filter(F.col("n") <= k + 1)
    classes = few.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    classes = classes.select(F.col("ids")[0].alias("id"), "ids", "vector")
    keyed = staged(
        classes.mapInArrow(_with_keys(size, settings), "id long, ids array<long>, vector array<float>, keys array<long>"),
        "curve-keys",
    )
    queries = rows.filter(is_query(F.col("id"))).distinct().withColumnRenamed("id", "query_id")
    queries = staged(queries.join(keyed.select("vector", "id"), "vector").select("query_id", "id"), "curve-queries")

    n_rows = keyed.count()
    cells = max(1, min(settings.cells, n_rows // settings.least_rows))
    shares = [i / cells for i in range(1, cells)] or [1.0]
    bounds = keyed.agg(*(F.percentile_approx(F.col("keys")[c], shares, 10_000) for c in range(settings.curves))).first()
    pieces = 1 + n_rows // (cells * settings.piece_rows)
    cuts = F.array(*(F.array(*(F.lit(x).cast("long") for x in b or [])) for b in bounds))

    place = F.posexplode(F.transform("keys", lambda key, c: F.size(F.filter(cuts[c], lambda x: x < key))))
    placed = keyed.select("id", "vector", place.alias("curve", "cell"))
    asked = placed.join(queries.select("id").distinct(), "id")
    dense = F.array(*map(F.lit, dense_cells(placed.filter("curve = 0")))).cast("array<int>")
    near = F.sequence(F.col("cell") - settings.reach, F.col("cell") + settings.reach)
    near = F.explode(F.when(F.col("curve") == 0, F.array_union(near, dense)).otherwise(near)).alias("cell")
    # All queries come to a dense cell, so they are dealt to more parts there.
    crowded = (F.col("curve") == 0) & F.array_contains(dense, F.col("cell"))
    parts = F.when(crowded, 1 + queries.count() // settings.piece_rows).otherwise(0)
    parts = F.greatest(parts, F.lit(pieces)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    asked = asked.select("id", "vector", "curve", near).withColumn("part", F.pmod(F.hash("id"), parts))
    asked = asked.withColumn("piece", every(F.lit(pieces))).withColumn("asked", F.lit(True))
    others = placed.withColumn("piece", F.pmod(F.hash("id"), F.lit(pieces))).withColumn("part", every(parts))
    met = asked.unionByName(others.withColumn("asked", F.lit(False)))
    scores = met.groupBy("curve", "cell", "piece", "part").applyInArrow(
        _best(size, k + 1), "query long, found long, score double"
    )

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    merged = scores.groupBy("query", "found").agg(F.max("score").alias("score"))
    merged = merged.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    members = merged.join(keyed.select(F.col("id").alias("found"), "ids"), "found").select(
        F.col("query").alias("id"), F.explode(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("less"), i.alias("vec_id")))).alias("member")
    )
    lists = members.groupBy("id").agg(F.array_sort(F.collect_list("member")).alias("members"))
    own = queries.join(lists, "id").select(
        "query_id", F.posexplode(F.slice(F.filter("members", lambda m: m["vec_id"] != F.col("query_id")), 1, k)).alias("at", "member")
    )
    return own.select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("member.vec_id").alias("vec_id"), (-F.col("member.less")).alias("score")
    )
