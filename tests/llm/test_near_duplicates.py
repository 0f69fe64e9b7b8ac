"""SimHash groups against all pairs."""

import random

import numpy as np
import xxhash

from clickwise.llm import simhash

from .odd_rows import TEXTS, documents, prose


def plain_fingerprint(text: str) -> int:
    """One bit after the other, as defined."""
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        before = dict(group)
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius:
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group
    return group


def test_fingerprints_and_groups_match_all_pairs(spark):
    near = [prose(5, 400), prose(5, 400).replace("river", "River", 3), prose(5, 399) + " end."]
    docs = documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(near)], "doc_id long, text string")
    )
    texts = {**dict(enumerate(TEXTS)), **{100 + i: t for i, t in enumerate(near)}}
    wanted = {i: plain_fingerprint(t or "") for i, t in texts.items()}
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == wanted
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(wanted, 2)


def test_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    draw = random.Random(3)
    prints = {i: draw.getrandbits(64) for i in range(150)}
    for i in range(150, 400):
        prints[i] = prints[draw.randrange(i)] ^ (1 << draw.randrange(64)) ^ (draw.randrange(2) << draw.randrange(64))
    prints = {i: p for i, p in prints.items() if p not in [prints[j] for j in range(i)]}
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in prints.items()]
    classes = spark.createDataFrame(rows, "id long, fingerprint long")
    found = simhash.smallest_reachable(simhash.near_links(classes, 2)).collect()
    wanted = plain_groups(prints, 2)
    assert {r["id"]: r["component"] for r in found} == {i: g for i, g in wanted.items() if i != g}


def test_long_chains_and_hubs_reach_their_smallest_id(spark):
    chain = [(i, i + 1) for i in range(100)]
    hub = [(500, i) for i in range(501, 900)] + [(500, 499)]
    found = simhash.smallest_reachable(spark.createDataFrame(chain + hub, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {i: 0 for i in range(1, 101)} | {i: 499 for i in range(500, 900)}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = simhash.first_of_each_group(docs, simhash.near_duplicates(docs))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 7 in ids and not {1, 2, 8, 9} & set(ids)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids_lose_no_text(spark):
    texts = [prose(i, 60) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.first_of_each_group(docs, simhash.near_duplicates(docs)).collect()
    wanted = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, wanted))
