"""Public tokenizer files, read once by the driver and sent to the workers.

A file's path is a parameter; workers need no copy of it. ``sentencepiece``
reads ``.model`` files. ``.json`` files of byte-level BPE vocabularies are
read by ``tiktoken``, which gives the same ids as ``tokenizers`` several
times as fast.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import SparkSession

#: The split pattern of byte-level BPE vocabularies with the standard pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Longest stretch of text given to the tokenizer at once, in characters, where it can be cut.
STRETCH = 1 << 18
_LOADED: dict[str, object] = {}


class Vocabulary:
    """A tokenizer file by content: ``digest`` names its version, workers load it from a broadcast."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self.kind = os.path.splitext(path)[1]
        if self.kind not in LOADERS:
            raise ValueError(f"{path}: a tokenizer file ends in {' or '.join(LOADERS)}")
        self.digest = hashlib.sha256(self.kind.encode() + b"\n" + data).hexdigest()
        self._data = spark.sparkContext.broadcast(data)

    def load(self):
        """The tokenizer; each worker process builds it once."""
        if self.digest not in _LOADED:
            _LOADED[self.digest] = LOADERS[self.kind](self._data.value)
        return _LOADED[self.digest]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    return letters | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}


class ByteLevelBpe:
    """A byte-level BPE vocabulary whose ids follow the order of its merges."""

    def __init__(self, data: bytes):
        import tiktoken

        file = json.loads(data)
        steps = file["pre_tokenizer"] or {}
        vocab, merges = file["model"]["vocab"], file["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        made = [vocab[a + b] for a, b in pairs]
        if file["normalizer"] or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space") or made != sorted(made):
            raise ValueError("only plain byte-level BPE files with ids in the order of merges can be read")
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(letters[x] for x in token): i for token, i in vocab.items() if token not in special}
        self._encoding = tiktoken.Encoding(
            "file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of special tokens become those tokens."""
        parts = [self._encoding.encode_to_numpy(x, allowed_special="all") for x in stretches(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def count(self, text: str) -> int:
        return len(self.ids(text))


class SentencePieces:
    """A sentencepiece model; texts are encoded without begin and end tokens."""

    def __init__(self, data: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=data)
        pieces = (self._model.id_to_piece(i) for i in range(len(self._model)))
        words_apart = not any(re.search("[^▁]▁", p) for p in pieces)
        self._can_cut = words_apart and self._model.encode("a  b", out_type=str)[0] == "▁a"

    def count(self, text: str) -> int:
        """Number of tokens of a whole text.

        No piece reaches over the start of a word, and the model puts a space
        before the text itself, so a long text may be cut at single spaces.
        """
        if not self._can_cut:
            return len(self._model.encode(text))
        return sum(len(self._model.encode(x[1:] if i else x)) for i, x in enumerate(stretches(text)))


def stretches(text: str) -> Iterator[str]:
    """Cut a long text before single spaces between two words; tokens never reach over such a cut."""
    start = 0
    while len(text) - start > STRETCH:
        cut = re.compile(r"(?<=[^\W_]) (?=[^\W_])").search(text, start + STRETCH)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


LOADERS: dict[str, Callable[[bytes], object]] = {".json": ByteLevelBpe, ".model": SentencePieces}
