"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has 64 bits; two documents are linked if theirs
differ in at most ``radius`` bits. Distinct fingerprints are laid in tiles by
how many bits are set in each of four 16-bit parts. Two fingerprints differ in
at least as many bits as these counts do together, so only pairs of tiles
within the radius are compared; within such a pair, every fingerprint meets
every other by exclusive-or and bit count. Links are joined to groups by
passing on the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.frames import bytes_udf, staged, text_bytes

#: Most fingerprints in a tile; larger ones are split, and their parts compared with each other.
TILE_ROWS = 4096
PARTS, PART_BITS = 4, 16
#: The lowest bit of each byte; eight such words count the bits of many hashes at once.
LOW_BITS = np.uint64(0x0101010101010101)
SHIFTS = np.arange(8, dtype=np.uint64)


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    A-Z count as a-z, words end at ASCII white space, repeated shingles count
    again, and a text of fewer words is one shingle. A bit is set if it is set
    in over half the hashes. A text without words has fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    n = max(1, len(found) - words + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, n, 1 << 16):
        part = range(at, min(n, at + (1 << 16)))
        hashes = np.fromiter((digest(joined[starts[i] : stops[i]], seed) for i in part), np.uint64, len(part))
        bits = (hashes[:, None] >> SHIFTS) & LOW_BITS
        sums = np.add.reduceat(bits, np.arange(0, len(part), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    bit, byte = np.nonzero(2 * counts > n)
    value = sum(1 << int(8 * y + x) for x, y in zip(bit, byte, strict=True))
    return value - (1 << 64) if value >> 63 else value


def fingerprints(
    docs: DataFrame, words: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``content`` (a digest) of every document; a null text is an empty one."""

    def each(text: bytes) -> int:
        return fingerprint(text, words, seed)

    of_text = bytes_udf(each, "long", pa.int64())(text_bytes(text_col))
    return docs.select(F.col(id_col), of_text.alias("fingerprint"), _content(text_col).alias("content"))


def _content(text_col: str) -> Column:
    """A digest that tells apart texts under one id."""
    return F.xxhash64(text_bytes(text_col))


def _tile(values: str = "fingerprint"):
    """The tile of a fingerprint: its parts' bit counts, five bits each."""
    parts = [
        F.shiftleft(F.bit_count(F.shiftrightunsigned(values, p * PART_BITS).bitwiseAND(F.lit(0xFFFF))), 5 * p)
        for p in range(PARTS)
    ]
    return reduce(lambda a, b: a + b, parts).cast("int")


def _steps(radius: int) -> list[int]:
    """What to add to a tile to get those within the radius; of two opposite steps only one."""
    reach = range(-radius, radius + 1)
    near = [d for d in product(reach, repeat=PARTS) if sum(map(abs, d)) <= radius and d >= (0,) * PARTS]
    return [sum(x << (5 * p) for p, x in enumerate(d)) for d in near]


def _forest(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """For two lists of fingerprints, laid end to end, the first member that each is linked to, directly or not."""
    root = np.arange(len(left) + len(right))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for at in range(0, len(left), 64):
        a, b = np.nonzero(np.bitwise_count(left[at : at + 64, None] ^ right[None, :]) <= radius)
        if not len(a):
            continue
        a, b = root[a + at], root[b + len(left)]
        for pair in np.unique((a * len(root) + b)[a != b]).tolist():
            x, y = top(pair // len(root)), top(pair % len(root))
            root[max(x, y)] = min(x, y)
        while (root != root[root]).any():
            root = root[root]
    return root


def _links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tops = [], []
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                a, b = left.values, right.values
                prints = [x.field("fingerprint").to_numpy().view(np.uint64) for x in (a, b)]
                members = np.concatenate([x.field("id").to_numpy() for x in (a, b)])
                root = _forest(*prints, radius)
                linked = np.nonzero((root != np.arange(len(root))) & (members != members[root]))[0]
                ids.append(members[linked])
                tops.append(members[root[linked]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (ids, tops)], names=["a", "b"]
            )

    return run


def near_links(classes: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect the same classes as all pairs within ``radius`` bits do.

    ``classes`` has distinct fingerprints and an ``id`` for each. A pair of
    tiles gives at most one link for each of its members, however many of
    them are close to each other.
    """
    tiles = classes.withColumn("tile", _tile())
    sizes = tiles.groupBy("tile").agg(F.ceil(F.count("*") / F.lit(TILE_ROWS)).alias("pieces"))
    piece = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int").alias("piece")
    packed = staged(
        tiles.join(sizes, "tile")
        .select("tile", piece, F.struct("fingerprint", "id").alias("member"))
        .groupBy("tile", "piece")
        .agg(F.collect_list("member").alias("members")),
        "fingerprint-tiles",
    )
    step = F.explode(F.array(*map(F.lit, _steps(radius)))).alias("step")
    left = packed.select(F.col("tile").alias("from"), F.col("piece").alias("from_piece"), F.col("members").alias("left"), step)
    left = left.withColumn("tile", F.col("from") + F.col("step"))
    pairs = left.join(packed, "tile").filter((F.col("step") != 0) | (F.col("from_piece") <= F.col("piece")))
    return pairs.select("left", F.col("members").alias("right")).mapInArrow(_links(radius), "a long, b long").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (``a``, ``b``) the smallest id reachable: ``id``, ``component``.

    Each round first links larger neighbours of an id to the smallest one, then
    does so for smaller neighbours, until nothing changes. Rounds grow with the
    logarithm of the longest chain. Each round works with a minimum and a join,
    so an id with very many links is never gathered in one place.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def ordered(edges: DataFrame) -> DataFrame:
        pair = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return pair.filter("a <> b").distinct()

    edges = staged(ordered(links), "links")
    before = None
    while before != (now := state(edges)):
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = ordered(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = staged(ordered(small), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def near_duplicates(
    docs: DataFrame, words: int = 3, radius: int = 2, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document: ``id_col``, ``fingerprint``, ``content``, ``component_id``, ``group``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. ``group`` is the smallest fingerprint reachable, which tells
    groups apart even if ids are missing or repeated. One row for each input
    row. Ids are whole numbers; a group without any id has no ``component_id``.
    Null and empty texts have fingerprint 0 and are linked like others. An
    empty table gives an empty result; other columns are not read.
    """
    prints = staged(fingerprints(docs, words, seed, id_col, text_col), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("id")), "fingerprint-classes")
    links = near_links(classes.select("fingerprint", F.col("fingerprint").alias("id")), radius)
    groups = smallest_reachable(links).withColumnRenamed("id", "fingerprint")
    known = classes.join(groups, "fingerprint", "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("group")
    )
    least = known.groupBy("group").agg(F.min("id").alias("component_id"))
    known = known.join(least, "group").select("fingerprint", "component_id", "group")
    return prints.join(known, "fingerprint").select(id_col, "fingerprint", "content", "component_id", "group")


def first_of_each_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any if none has an id.

    ``groups`` is what ``near_duplicates`` gives. Documents are found again by id
    and a digest of their text, so those without an id, or with different texts
    under one id, stay if they are no near copies. All columns are kept.

    Only the list of rows to drop is joined to the documents. Spark sends it to
    all tasks while it is small, and then moves no text.
    """
    keyed = groups.select(
        "group", F.col(id_col).alias("id"), "content", F.col(id_col).eqNullSafe(F.col("component_id")).alias("leads")
    )
    # Nearly always a single row of a group has its smallest id, so a large group isn't gathered.
    leading = keyed.filter("leads")
    first = leading.groupBy("group").agg(F.min("content").alias("least"))
    chosen = leading.join(first, "group").select("id", "content", (F.col("content") == F.col("least")).alias("first"))
    others = keyed.filter("NOT leads").select("id", "content", F.lit(False).alias("first"))
    rows = chosen.union(others).groupBy("id", "content").agg(F.bool_or("first").alias("first"), F.count("*").alias("copies"))
    fates = staged(rows.filter("NOT first OR copies > 1").select("id", "content", "first"), "near-copies")

    marked = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), _content(text_col).alias("content"))
    known = lambda fates: marked["id"].eqNullSafe(fates["id"]) & (marked["content"] == fates["content"])
    kept = marked.join(fates, known(fates), "left_anti").select("document.*")
    repeated = fates.filter("first")
    if repeated.isEmpty():
        return kept
    # Rows that are there several times: one of each.
    again = marked.join(repeated, known(repeated), "left_semi").dropDuplicates(["id", "content"])
    return kept.union(again.select("document.*"))
