"""Budgets and seeded selection against a plain recursion."""

from collections import defaultdict

import pytest

from clickwise.llm import mixing


def plain_budgets(tokens: dict[tuple, int], weights, total: float, epochs: int) -> dict[tuple, float]:
    """Hand out the budget one level after the other, filling siblings until they are full."""

    def weight(name, level):
        return weights[level].get(name, 1.0) if level < len(weights) else 1.0

    def give(budget, prefix):
        level = len(prefix)
        if level == 3:
            return {prefix: budget}
        most = defaultdict(float)
        for leaf, n in tokens.items():
            if leaf[:level] == prefix and all(weight(x, i) > 0 for i, x in enumerate(leaf)):
                most[leaf[level]] += n * epochs
        part, open_ = dict.fromkeys(most, 0.0), set(most)
        while open_ and budget > 1e-9:
            unit = budget / sum(weight(c, level) for c in open_)
            full = {c for c in open_ if most[c] - part[c] <= unit * weight(c, level)}
            for c in full or open_:
                more = most[c] - part[c] if full else unit * weight(c, level)
                part[c] += more
                budget -= more
            open_ = open_ - full if full else set()
        return {k: v for c, b in part.items() for k, v in give(b, (*prefix, c)).items()}

    return {leaf: 0.0 for leaf in tokens} | give(total, ())


LEAVES = {
    ("web", "en", "a"): 1000, ("web", "en", "b"): 50, ("web", "de", "a"): 10, ("web", "fr", None): 300,
    ("books", "en", "c"): 200, ("books", None, "c"): 5, ("code", "en", "d"): 0, ("spam", "en", "e"): 900,
}
WEIGHTS = ({"web": 1, "books": 3, "spam": 0}, {"en": 5})


@pytest.mark.parametrize("share,epochs", [(0.1, 1), (0.5, 1), (0.8, 3), (9.0, 2)])
def test_budgets_match_a_plain_recursion(spark, share, epochs):
    mixture = mixing.Mixture(weights=WEIGHTS, share=share, epochs=epochs)
    sizes = spark.createDataFrame([(*k, v) for k, v in LEAVES.items()], "domain string, lang string, source string, tokens long")
    found = {tuple(r)[:3]: r["budget"] for r in mixing.budgets(sizes, mixture).collect()}
    assert found == pytest.approx(plain_budgets(LEAVES, WEIGHTS, share * sum(LEAVES.values()), epochs))


def corpus(spark):
    rows = [(i, "web" if i % 3 else "books", ["en", None][i % 2], f"s{i % 5 // 4}", i % 97, -1) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n_tokens long, copies int")


def test_each_source_gives_its_budget_to_within_one_document(spark):
    docs = corpus(spark)
    mixture = mixing.Mixture(weights=({"web": 1, "books": 4},), share=1.2, epochs=3)
    cuts = mixing.mixture_cuts(docs, mixture)
    taken = mixing.take_mixture(docs, cuts, mixture)
    assert taken.columns == [*docs.columns, "epoch"]
    given, epochs = defaultdict(int), defaultdict(list)
    for r in taken.collect():
        given[r["domain"], r["lang"], r["source"]] += r["n_tokens"]
        epochs[r["doc_id"]].append(r["epoch"])
    for c in cuts.collect():
        assert c["budget"] - 1 <= given[c["domain"], c["lang"], c["source"]] <= c["budget"] + 97
    assert all(sorted(e) == list(range(len(e))) and len(e) <= 3 for e in epochs.values())
    again = mixing.take_mixture(docs.repartition(3), mixing.mixture_cuts(docs, mixture), mixture)
    assert taken.exceptAll(again).count() == 0 and again.exceptAll(taken).count() == 0


def test_no_documents(spark):
    docs = corpus(spark).limit(0)
    assert mixing.take_mixture(docs, mixing.mixture_cuts(docs, mixing.Mixture()), mixing.Mixture()).count() == 0
