"""Secrets in documents: keyword prefilter, anchored patterns, embedded checksums.

One Aho-Corasick automaton finds every keyword a secret can start with. A
pattern is only tried at such a hit, anchored to it, so texts without keywords
are read once and cost no pattern matching. Token formats that carry their own
checksum are kept only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from clickwise.llm.frames import bytes_udf, text_bytes

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Bytes of lower-case hexadecimal digits become "0" and all others a space, so a run of digits is a keyword too.
HEX_SHAPE = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def base62_crc32(token: bytes) -> bool:
    """Whether the last six characters are the CRC-32 of the part after the prefix, in base 62."""
    body, digits = token[token.index(b"_") + 1 : -6], []
    left = zlib.crc32(body)
    for _ in range(6):
        left, digit = divmod(left, 62)
        digits.append(BASE62[digit])
    return "".join(reversed(digits)).encode() == token[-6:]


@dataclass(frozen=True)
class Kind:
    """A kind of secret: where it can start, what it looks like, and what makes a match one."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    holds: Callable[[re.Match[bytes]], bool]
    any_case: bool = False


#: In the order in which spans that start together are listed.
KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[2]) >= 12,
        any_case=True,
    ),
    Kind("access", ("AKIA",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    Kind("hex", (), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    Kind(
        "checked",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(rb"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda m: base62_crc32(m[0]),
    ),
)
BASE_KINDS = ("assign", "access", "hex")
HEX_RUN = b"0" * 16


@cache
def _automaton():
    """Keywords in lower case, each with the kinds that can start there."""
    import ahocorasick

    words = ahocorasick.Automaton()
    for rank, kind in enumerate(KINDS):
        for word in kind.keywords:
            words.add_word(word.lower(), (len(word), rank, None if kind.any_case else word.encode()))
    words.make_automaton()
    return words


def _starts(text: bytes) -> Iterator[tuple[int, int]]:
    """Start and kind of every keyword hit."""
    for last, (length, rank, exact) in _automaton().iter(text.lower().decode("latin-1")):
        start = last + 1 - length
        if exact is None or text.startswith(exact, start):
            yield start, rank
    shape, end = text.translate(HEX_SHAPE), 0
    rank = next(i for i, k in enumerate(KINDS) if k.name == "hex")
    while (start := shape.find(HEX_RUN, end)) >= 0:
        yield start, rank
        end = shape.find(b" ", start)
        if end < 0:
            return


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets of a text, by start and then kind.

    Offsets count code points; matches of one kind are the leftmost ones that
    don't overlap. Bytes that aren't UTF-8 count as one character each.
    """
    hits = sorted(_starts(text))
    found, ends = [], [0] * len(KINDS)
    for start, rank in hits:
        if start < ends[rank] or not (match := KINDS[rank].pattern.match(text, start)):
            continue
        ends[rank] = match.end()
        if KINDS[rank].holds(match):
            found.append((start, rank, match.end()))
    spans, at, chars = [], 0, 0
    for start, rank, end in found:  # text before a start is counted once, however many secrets follow
        chars += len(text[at:start].decode("utf-8", "replace"))
        at = start
        spans.append((KINDS[rank].name, chars, chars + end - start))
    return spans


SPANS = "array<struct<kind:string,start:long,end:long>>"


def secret_spans(text: str | Column) -> Column:
    """Spans of the secrets in a text column; a null or clean text has none."""
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def spans(value: bytes) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(value)]

    return bytes_udf(spans, SPANS, pa.list_(item))(text_bytes(text))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every document: ``id_col`` and ``secrets``, an array of (kind, start, end).

    One row for each input row, in one pass and without a shuffle; repeated
    rows are each scanned, an empty table gives an empty result, and other
    columns are not read.
    """
    return docs.select(F.col(id_col), secret_spans(text_col).alias("secrets"))


def _redact(text: str) -> str:
    spans = sorted((a, b, k) for k, a, b in find_secrets(text.encode("utf-8", "replace")))
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind} removed]"]
        elif end > at:
            parts.append("")
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(text: str | Column) -> Column:
    """The text with each secret replaced by a note of its kind; overlapping secrets get one note, null stays null."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([None if x is None else _redact(x) for x in texts.to_pylist()], pa.string())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(run, "string")(F.col(text) if isinstance(text, str) else text)
