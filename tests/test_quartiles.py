"""Exact quartiles against sorted lists, for groups of all sizes and shapes."""

from __future__ import annotations

import math
import random

from clickwise.operators.features import price_quartiles


def test_quartiles_match_sorted_prices(spark):
    draw = random.Random(8)
    groups = {
        "wide": [round(math.exp(draw.uniform(-6, 12)), 3) for _ in range(3000)],
        "narrow": [100 + draw.random() for _ in range(2000)],
        "one price": [7.5] * 500,
        "repeated": [float(draw.choice([1, 2, 50])) for _ in range(400)],
        "single": [3.0],
        "pair": [9.0, 4.0],
    }
    rows = [(name, p) for name, prices in groups.items() for p in prices]
    found = {r.g: r for r in price_quartiles(spark.createDataFrame(rows, "g string, price double"), "g").collect()}
    for name, prices in groups.items():
        at = lambda p: sorted(prices)[math.ceil(p * len(prices)) - 1]
        assert tuple(found[name]) == (name, len(prices), at(0.25), at(0.5), at(0.75))
