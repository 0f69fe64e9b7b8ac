"""Spelling variants against every pair of words."""

import random
import re
from collections import Counter

from clickwise.llm import spelling

from .odd_rows import TEXTS, documents


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_variants(texts: list[str]) -> dict[str, tuple]:
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    rows = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit_apart(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form = best if near and counts[best] >= 10 * n else None
        rows[w] = [form, w, n, len(near), counts.get(form)]
    for w, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(row) for w, row in rows.items()}


def found_variants(docs) -> dict[str, tuple]:
    rows = spelling.spelling_variants(docs).collect()
    assert len(rows) == len({r["word"] for r in rows})
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def varied_texts(seed: int) -> list[str]:
    """Words of few letters, so that most have near ones, some of them frequent."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(6, 9))) for _ in range(700)]
    return [" ".join([draw.choice(words).title()] * draw.choice([1, 2, 30, 400])) for _ in range(900)] + [
        " ".join(["lantern"] * 3000 + ["lanterne"] * 300 + ["lamterne"] * 30 + ["lamternes"] * 3)
    ]


def test_variants_match_all_pairs(spark):
    texts = varied_texts(1)
    found = found_variants(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert found == plain_variants(texts)
    assert found["lamternes"][1] == "lantern"


def test_blocks_in_pieces_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE_WORDS", 8)
    texts = varied_texts(2)
    assert found_variants(spark.createDataFrame([(t,) for t in texts], "text string")) == plain_variants(texts)


def test_odd_documents(spark):
    docs = documents(spark)
    assert found_variants(docs) == plain_variants([*TEXTS, TEXTS[7]])
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
