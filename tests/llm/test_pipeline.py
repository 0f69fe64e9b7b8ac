"""The corpus pipeline on odd documents, with columns named like what its stages work out."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from clickwise.llm.packing import PackLimits, Packer, Piece

from .odd_rows import TEXTS, documents, prose

# Made up for the test.
SECRET = prose(50, 60) + ' password = "Abcdefgh12345678" ' + prose(51, 60)


def folder_of(spark, scratch_dir, name, rows):
    path = f"{scratch_dir}/{name}"
    rows.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 > 0), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def made_documents(spark):
    """Odd rows, plain ones of two sources, and one text in three that is made-up junk."""
    texts = [prose(i, 50 + i % 40) if i % 3 else " ".join(w.upper() + "$$#" for w in prose(i, 60).split()) for i in range(100, 400)]
    rows = [(i, t, "en", f"src{i % 2}", i, "mine") for i, t in enumerate(texts, 100)]
    rows += [(1000, SECRET, "en", "src1", 0, "mine"), (None, prose(60, 90), None, None, None, None)]
    odd = documents(spark)
    docs = odd.union(spark.createDataFrame(rows, odd.schema))
    return docs.selectExpr("*", "score AS print", "score AS domain", "score AS epoch", "score AS content", "score AS document")


def test_every_stage_keeps_columns_and_clean_documents(spark, scratch_dir):
    docs = made_documents(spark)
    path = folder_of(spark, scratch_dir, "pipeline", docs)
    columns = docs.columns
    docs = spark.read.parquet(f"{path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        docs.write.parquet(f"{path}/{name}".replace(" ", "-"))
        docs = spark.read.parquet(f"{path}/{name}".replace(" ", "-"))
        assert docs.columns == columns
        seen[name] = docs.collect()
        assert all(r["print"] == r["domain"] == r["epoch"] for r in seen[name])
    good, single, clean, mixed = seen.values()
    assert {i for i in range(100, 400) if i % 3} <= {r["doc_id"] for r in good}
    assert not {i for i in range(100, 400) if i % 3 == 0} & {r["doc_id"] for r in good}
    assert max(Counter(r["doc_id"] for r in single).values()) == 1 and None in {r["doc_id"] for r in single}
    assert "Abcdefgh12345678" not in " ".join(r["text"] or "" for r in clean) and len(clean) == len(single)
    assert {r["doc_id"] for r in mixed} <= {r["doc_id"] for r in clean}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path).collect()
    starts = Counter((r["doc_id"], r["sequence_id"]) for r in packed if r["start"] == 0 and r["doc_id"] is not None)
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in mixed} and max(starts.values()) == 1


def test_a_folder_without_documents(spark, scratch_dir):
    path = folder_of(spark, scratch_dir, "empty-pipeline", documents(spark).limit(0))
    assert corpus_pipeline.run(spark, path).count() == 0


@pytest.mark.parametrize("copies", [1, 2, 5])
def test_copies_of_a_document_lie_in_different_sequences(copies):
    written = []
    packer = Packer(PackLimits(tokens=64, pool=100), lambda piece, sequence, offset: written.append((piece, sequence)))
    for i in range(60 * copies):
        packer.add(Piece(i // copies, 0, np.arange(1 + i // copies % 30, dtype="<u4"), 0, 1 + i // copies % 30))
    packer.pack()
    assert sum(len(p.ids) for p, _ in written) == copies * sum(1 + i % 30 for i in range(60))
    assert max(Counter((p.doc, s) for p, s in written if p.start == 0).values()) == 1
