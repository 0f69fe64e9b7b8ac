"""Packing tokenised examples into training sequences under several limits at once.

A sequence may hold a limited number of tokens, of segments and of tokens that
bear loss. Each example is a vector of these three. Examples that fill a
sequence alone are cut off first. What remains goes to a pool, from which a
sequence repeatedly takes the fitting piece with the largest dot product with
the room it has left; when none fits, a piece is cut to fill the last tokens.
A document that is there several times has at most one of its copies in a sequence.
A sequence that must end early is written as shorter ones whose lengths are
powers of two, so no padding is needed anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.frames import text_bytes
from clickwise.llm.vocabularies import Vocabulary


@dataclass(frozen=True)
class PackLimits:
    """What one sequence may hold; ``pool`` pieces at most wait for a place in a task."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    pool: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` onwards of a document; those from ``loss_from`` on bear loss."""

    doc: object
    start: int
    ids: np.ndarray
    loss_from: int
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = Piece(self.doc, self.start, self.ids[:length], self.loss_from, self.doc_tokens)
        return head, Piece(self.doc, self.start + length, self.ids[length:], self.loss_from, self.doc_tokens)

    def loss(self) -> int:
        return max(0, self.start + len(self.ids) - max(self.start, self.loss_from))

    def longest(self, tokens: int, loss: int) -> int:
        """Length of the longest start of this piece within so many tokens and loss-bearing tokens."""
        return min(len(self.ids), tokens, max(0, self.loss_from - self.start) + loss)


def sequence_lengths(tokens: int, most: int) -> list[int]:
    """One full sequence, or powers of two that add up to what there is."""
    return [most] if tokens == most else [1 << b for b in range(tokens.bit_length() - 1, -1, -1) if tokens >> b & 1]


class Packer:
    """Packs pieces one after the other; ``write`` gets each piece with its sequence's number and its offset there."""

    def __init__(self, limits: PackLimits, write: Callable[[Piece, int, int], None]):
        self.limits, self.write = limits, write
        self.pool: list[Piece] = []
        self.sequences = 0

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.limits.tokens:
            length = piece.longest(self.limits.tokens, self.limits.loss_tokens)
            head, piece = piece.cut(length)
            if length == self.limits.tokens:
                self._write([head])
            else:
                self.pool.append(head)
        if len(piece.ids):
            self.pool.append(Piece(piece.doc, piece.start, piece.ids.copy(), piece.loss_from, piece.doc_tokens))
        if len(self.pool) >= self.limits.pool:
            self.pack(self.limits.pool // 8)

    def pack(self, leave: int = 0) -> None:
        """Write sequences until at most ``leave`` pieces remain."""
        most = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        sizes = np.array([[len(p.ids), 1, p.loss()] for p in self.pool], float).reshape(-1, 3)
        waiting = np.ones(len(self.pool), bool)
        places: dict[object, list[int]] = {}
        for i, piece in enumerate(self.pool):
            places.setdefault(piece.doc, []).append(i)
        copies = {doc: at for doc, at in places.items() if len(at) > 1 and doc is not None}
        while waiting.sum() > leave:
            room, taken = most.copy(), []
            free = waiting.copy()
            while room[0] > 0 and room[1] > 0 and free.any():
                fits = free & (sizes <= room).all(axis=1)
                if fits.any():
                    at = int(np.argmax(np.where(fits, sizes @ (room / most**2), -1)))
                    taken.append(self.pool[at])
                    waiting[at] = False
                else:
                    at = int(np.argmax(np.where(free, sizes[:, 0], -1)))
                    length = self.pool[at].longest(int(room[0]), int(room[2]))
                    if not length:
                        break
                    head, self.pool[at] = self.pool[at].cut(length)
                    taken.append(head)
                    sizes[at] = len(self.pool[at].ids), 1, self.pool[at].loss()
                free[[at, *copies.get(taken[-1].doc, [])]] = False
                room -= [len(taken[-1].ids), 1, taken[-1].loss()]
            self._write(taken)
        self.pool = [p for p, left in zip(self.pool, waiting, strict=True) if left]

    def _write(self, pieces: list[Piece]) -> None:
        lengths = sequence_lengths(sum(len(p.ids) for p in pieces), self.limits.tokens)
        offset = 0
        for piece in pieces:
            while len(piece.ids):
                head, piece = piece.cut(lengths[0] - offset)
                self.write(head, self.sequences, offset)
                offset += len(head.ids)
                if offset == lengths[0]:
                    self.sequences, offset = self.sequences + 1, 0
                    lengths.pop(0)


PACKED = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Rows and sequences of a task are numbered from its partition's number times this.
TASK_STEP = 1 << 36
BATCH_TOKENS = 1 << 21


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limits: PackLimits = PackLimits(),
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Pieces of documents laid in sequences, one row each.

    Returns ``id_col``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where the piece lies in its sequence).
    ``end_id`` follows every document. Every token lies in exactly one piece.
    Tokens of ``prompt_col``, which come before the text, bear no loss.

    Each input partition is packed by itself, without a shuffle, holding only
    the documents of one batch and the pool. A null or empty text is just
    ``end_id``; repeated rows are packed again; an empty table gives an empty
    result; other columns are not read.
    """
    columns = [F.col(id_col).alias("id"), text_bytes(text_col).alias("text")]
    if prompt_col:
        columns.append(text_bytes(prompt_col).alias("prompt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first = vocabulary.load(), TaskContext.get().partitionId() * TASK_STEP
        rows: list[tuple] = []
        packer = Packer(
            limits,
            lambda p, sequence, offset: rows.append(
                (p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, first + sequence, offset)
            ),
        )

        def written(kind: pa.DataType) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            made = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(made, names=names)

        kind, tokens = None, 0
        for batch in batches:
            kind = batch.column("id").type
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py().decode("utf-8", "replace")
                prompt = batch.column("prompt")[row].as_py().decode("utf-8", "replace") if prompt_col else ""
                before = tokenizer.ids(prompt) if prompt else np.empty(0, np.uint32)
                ids = np.concatenate([before, tokenizer.ids(text), [end_id]]).astype("<u4")
                packer.add(Piece(batch.column("id")[row].as_py(), 0, ids, len(before), len(ids)))
                tokens += len(ids)
                if tokens >= BATCH_TOKENS and rows:
                    yield written(kind)
                    tokens = 0
        packer.pack()
        if rows:
            yield written(kind)

    return docs.select(*columns).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {PACKED}")
