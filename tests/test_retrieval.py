"""Blocked exact top-k against brute force, across several blocks, with ties and zero vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.operators import neighbours
from clickwise.operators.retrieval import DOT, EUCLIDEAN, blocked_top_k, dealt_to_blocks, pairs_in_blocks


def brute(q, x, q_ids, x_ids, k, metric):
    out = {}
    for i, qid in enumerate(q_ids):
        if metric == DOT:
            s = [float(sum(float(a) * float(b) for a, b in zip(q[i], x[j]))) for j in range(len(x))]
            order = sorted(range(len(x)), key=lambda j: (-s[j], x_ids[j]))
        else:
            s = [float(np.sqrt(sum((float(a) - float(b)) ** 2 for a, b in zip(q[i], x[j])))) for j in range(len(x))]
            order = sorted(range(len(x)), key=lambda j: (s[j], x_ids[j]))
        out[qid] = [(x_ids[j], s[j]) for j in order[:k]]
    return out


@pytest.mark.parametrize("metric", [DOT, EUCLIDEAN])
def test_blocked_top_k_equals_brute_force(spark, metric):
    rng = np.random.default_rng(3)
    x = np.round(rng.random((60, 4)), 1)  # coarse values make many exact ties
    x[5] = 0.0
    x[6] = x[7]
    q = np.round(rng.random((9, 4)), 1)
    x_ids = list(range(1000, 1060))
    q_ids = list(range(9))
    items = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in zip(x_ids, x)], "iid bigint, f array<double>")
    queries = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in zip(q_ids, q)], "qid bigint, f array<double>")
    got = blocked_top_k(queries, items, 7, metric, query_block_rows=4, item_block_rows=16).collect()
    want = brute(q, x, q_ids, x_ids, 7, metric)
    by_q = {}
    for r in got:
        by_q.setdefault(r.qid, []).append((r.position, r.iid, r.score))
    for qid, rows in by_q.items():
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1))
        assert [i for _, i, _ in rows] == [i for i, _ in want[qid]]
        assert [s for _, _, s in rows] == pytest.approx([s for _, s in want[qid]])
    assert set(by_q) == set(q_ids)


def test_fewer_items_than_k(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "iid bigint, f array<double>")
    queries = spark.createDataFrame([(7, [1.0, 1.0])], "qid bigint, f array<double>")
    got = blocked_top_k(queries, items, 50, DOT).collect()
    assert sorted((r.iid, r.position) for r in got) == [(1, 1), (2, 2)]


def test_short_items_are_skipped_only_if_they_cannot_win(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.random((300, 4)) * np.geomspace(1, 1e-3, 300)[:, None], 4)
    x[250] = x[3]  # a copy ties with the smaller id
    q = np.vstack([np.eye(4), rng.random((6, 4)) - 0.5])
    for part in (q[:4], q, np.vstack([q[:2], np.zeros((1, 4))])):
        ids = list(range(len(part)))
        queries = spark.createDataFrame([(i, part[i].tolist()) for i in ids], "qid bigint, f array<double>")
        items = spark.createDataFrame([(i, x[i].tolist()) for i in range(300)], "iid bigint, f array<double>")
        want = brute(part, x, ids, list(range(300)), 5, DOT)
        got = blocked_top_k(queries, items, 5, DOT).orderBy("qid", "position").collect()
        assert [(r.qid, r.iid) for r in got] == [(i, item) for i in ids for item, _ in want[i]]


def test_no_items_or_no_queries(spark):
    rows = spark.createDataFrame([(1, [1.0])], "id bigint, f array<double>")
    none = rows.filter("id > 1")
    for queries, items in ((rows, none), (none, rows)):
        found = blocked_top_k(queries.withColumnRenamed("id", "qid"), items.withColumnRenamed("id", "iid"), 3)
        assert found.count() == 0


def test_hash_buckets_in_pieces_give_the_same_neighbours(spark):
    rng = np.random.default_rng(4)
    factors = [(i, rng.random(6).tolist()) for i in range(200)] + [(200, [0.0] * 6)]
    vectors = neighbours.item_vectors(spark.createDataFrame(factors, "product_id int, features array<float>"))
    model = neighbours.fit_lsh(vectors)
    whole, pieces = (
        {tuple(r) for r in neighbours.lsh_neighbours(model, vectors, vectors, 5, piece_rows=n).collect()} for n in (1000, 7)
    )
    assert whole == pieces and len({a for a, _, _ in whole}) == 201


def test_lists_of_the_hash_index_are_complete_when_found(spark):
    """Nothing found in one hash table or piece waits to be sorted against the rest."""
    factors = [(i, [1.0, i / 50]) for i in range(50)]
    vectors = neighbours.item_vectors(spark.createDataFrame(factors, "product_id int, features array<float>"))
    found = neighbours.lsh_neighbours(neighbours.fit_lsh(vectors), vectors, vectors, 5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("MapInArrow") >= 1
    assert found.groupBy("anchor_id").count().where("count > 5").isEmpty()


@pytest.mark.parametrize("metric", [DOT, EUCLIDEAN])
def test_skipped_groups_lose_nothing(spark, metric):
    rng = np.random.default_rng(5)
    centres = rng.random((40, 5))
    x = np.round(np.repeat(centres, 50, axis=0) + rng.normal(size=(2000, 5)) * 0.02, 3)
    ids = list(range(len(x)))
    items = spark.createDataFrame([(i, x[i].tolist()) for i in ids], "iid bigint, f array<double>")
    queries = items.filter("iid % 40 = 0").withColumnRenamed("iid", "qid")
    want = brute(x[::40], x, ids[::40], ids, 9, metric)
    got = blocked_top_k(queries, items, 9, metric).orderBy("qid", "position").collect()
    assert [(r.qid, r.iid) for r in got] == [(q, i) for q in ids[::40] for i, _ in want[q]]
    everyone = items.withColumnRenamed("iid", "qid")
    work = pairs_in_blocks(*dealt_to_blocks(everyone, items), ["qb", "ib"], 9, metric).first()
    assert work.pairs == 2000 * 2000 and work.compared < work.pairs / 3


def test_stored_index_answers_like_the_hash_functions_and_reads_few_files(spark, scratch_dir):
    rng = np.random.default_rng(6)
    factors = [(i, rng.random(6).tolist()) for i in range(300)] + [(300, [0.0] * 6)]
    vectors = neighbours.item_vectors(spark.createDataFrame(factors, "product_id int, features array<float>"))
    model, path = neighbours.fit_lsh(vectors), f"{scratch_dir}/neighbour-index"
    neighbours.write_index(model, vectors, path)
    few = spark.createDataFrame([(7,), (7,), (300,), (999,)], "product_id bigint")
    anchors = vectors.join(few, "product_id", "left_semi")
    wanted = {tuple(r) for r in neighbours.lsh_neighbours(model, anchors, vectors, 5).collect()}
    assert {tuple(r) for r in neighbours.indexed_neighbours(spark, path, few, 5).collect()} == wanted
    files = lambda rows: rows.select(F.input_file_name()).distinct().count()
    buckets = neighbours.lsh_buckets(model, anchors)
    chosen = neighbours.bucket_rows(spark, path, buckets)
    assert files(chosen) == buckets.select("hash_table", "bucket").distinct().count() <= 10
    assert files(spark.read.parquet(f"{path}/buckets")) > 20


def test_search_work_is_reported_for_both_searches(spark):
    rng = np.random.default_rng(7)
    factors = [(i, (rng.random(4) + 4 * np.eye(4)[i % 4]).tolist()) for i in range(800)]
    vectors = neighbours.item_vectors(spark.createDataFrame(factors, "product_id int, features array<float>"))
    work = {r.search: r for r in neighbours.search_work(vectors, k=5).collect()}
    assert set(work) == {"exact", "hash_index"}
    assert all(r.pairs == 800 * 800 and 0 < r.compared == r.share * r.pairs for r in work.values())
    assert work["exact"].share < 0.5


def test_a_pair_in_several_hash_tables_is_compared_once(spark):
    alike = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(64)], "product_id int, features array<float>")
    work = {r.search: r for r in neighbours.search_work(neighbours.item_vectors(alike), k=5).collect()}
    assert 0 < work["hash_index"].compared <= 64 * 64
