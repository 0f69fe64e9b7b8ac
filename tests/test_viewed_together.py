"""Products that share visits, counted from lists of each visit's products."""

from __future__ import annotations

from clickwise.operators import together


def test_visits_keep_products_alone_and_pairs_are_dealt_to_several_tasks(spark):
    rows = [(1, "a", 1), (1, "a", 2), (1, "a", 2), (1, "b", 1), (2, "a", 1), (2, "a", 2), (2, "a", 3), (3, None, 9), (4, "c", 4)]
    visits = together.product_visits(spark.createDataFrame(rows, "user_id int, user_session string, product_id int"))
    assert sorted(sorted(r.products) for r in visits.collect()) == [[1], [1, 2], [1, 2, 3], [4]]
    assert visits.columns == ["products"]
    for task_pairs in (1, 1000):
        found = together.viewed_together(visits, k=1, task_pairs=task_pairs).collect()
        assert sorted((r.product_id, r.other_id, r.visits, r.overlap, r["rank"]) for r in found) == [
            (1, 2, 2, 2 / 3, 1),
            (2, 1, 2, 2 / 3, 1),
            (3, 2, 1, 1 / 2, 1),
        ]


def test_no_visits_give_no_rows(spark):
    assert together.viewed_together(spark.createDataFrame([], "products array<int>")).isEmpty()
