"""Token counts and packing against the tokenizer libraries."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickwise.llm import vocabularies
from clickwise.llm.packing import Packer, PackLimits, Piece, pack_documents, sequence_lengths
from clickwise.llm.token_counts import count_tokens
from clickwise.llm.vocabularies import Vocabulary

from .odd_rows import TEXTS, documents, prose


@pytest.fixture(scope="module")
def pieces(spark):
    return Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def bytes_bpe(spark):
    return Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def sentence_counts(texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [len(model.encode(t or "")) for t in texts]


def test_counts_match_the_library_and_are_cached(spark, scratch_dir, pieces):
    cache = f"{scratch_dir}/counts"
    first = count_tokens(documents(spark), pieces, cache).collect()
    assert len(first) == len(TEXTS) + 1
    wanted = sentence_counts(TEXTS)
    assert {r["doc_id"]: r["n_tokens"] for r in first} == dict(enumerate(wanted))
    assert all(r["n_bytes"] == len((TEXTS[r["doc_id"]] or "").encode()) for r in first)
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in TEXTS})
    more = spark.createDataFrame([(1, "one"), (2, "something new"), (3, "something new")], "doc_id long, text string")
    assert {r["n_tokens"] for r in count_tokens(more, pieces, cache).filter("doc_id > 1").collect()} == set(sentence_counts(["something new"]))
    assert spark.read.parquet(cache).count() == stored + 1


def test_no_documents_have_no_counts(spark, scratch_dir, pieces):
    assert count_tokens(documents(spark).limit(0), pieces, f"{scratch_dir}/none").count() == 0


def test_ids_match_the_library_even_when_cut(monkeypatch, bytes_bpe, pieces):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t or "" for t in TEXTS]
    for stretch in (vocabularies.STRETCH, 7):
        monkeypatch.setattr(vocabularies, "STRETCH", stretch)
        for text in texts:
            assert bytes_bpe.load().ids(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert [pieces.load().count(t) for t in texts] == sentence_counts(texts)


def test_every_token_lies_in_one_piece(spark, bytes_bpe):
    limits = PackLimits(tokens=256, segments=8, loss_tokens=256, pool=16)
    rows = pack_documents(documents(spark).coalesce(2), bytes_bpe, limits).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
        assert len(r["ids"]) == 4 * r["length"]
    for doc, parts in by_doc.items():
        copies = 2 if doc == 7 else 1
        wanted = [*bytes_bpe.load().ids(TEXTS[doc] or "").tolist(), 0]
        assert sum(p["length"] for p in parts) == copies * len(wanted)
        for p in parts:
            ids = np.frombuffer(p["ids"], "<u4").tolist()
            assert ids == wanted[p["start"] : p["start"] + p["length"]] and p["doc_tokens"] == len(wanted)
    assert set(by_doc) == set(range(len(TEXTS)))
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r["offset"])
        ends = np.cumsum([p["length"] for p in parts]).tolist()
        assert [p["offset"] for p in parts] == [0, *ends[:-1]]
        assert len(parts) <= 8 and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_prompts_bear_no_loss_and_limits_hold_together(spark, bytes_bpe):
    rows = [(i, prose(i, 5 + i % 50), prose(-i, i % 70)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(1)
    limits = PackLimits(tokens=128, segments=5, loss_tokens=64, pool=64)
    sequences = defaultdict(lambda: [0, 0, 0])
    prompts = {i: len(bytes_bpe.load().ids(p)) for i, _, p in rows}
    for r in pack_documents(docs, bytes_bpe, limits, prompt_col="prompt").collect():
        loss = max(0, r["start"] + r["length"] - max(r["start"], prompts[r["doc_id"]]))
        for i, x in enumerate((r["length"], 1, loss)):
            sequences[r["sequence_id"]][i] += x
    assert all(a <= 128 and b <= 5 and c <= 64 for a, b, c in sequences.values())


def test_short_sequences_have_lengths_of_powers_of_two():
    assert sequence_lengths(1024, 1024) == [1024]
    assert sequence_lengths(700, 1024) == [512, 128, 32, 16, 8, 4]
    written = []
    packer = Packer(PackLimits(tokens=8, segments=2, loss_tokens=8), lambda p, s, o: written.append((s, o, len(p.ids))))
    for i in range(5):
        packer.add(Piece(i, 0, np.arange(3), 0, 3))
    packer.pack()
    assert sum(n for _, _, n in written) == 15


def test_digest_of_ids_is_little_endian():
    assert zlib.crc32(np.array([1, 2], "<u4").tobytes()) == zlib.crc32(b"\1\0\0\0\2\0\0\0")
