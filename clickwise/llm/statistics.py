"""Statistics of whole texts that quality operators decide by."""

from __future__ import annotations

import numpy as np

ASCII_SPACE = [9, 10, 11, 12, 13, 32]
SYMBOLS = [ord(c) for c in "#*$%&|<>"]
ENDS = [ord(c) for c in ".,;:!?"]
DIGITS = list(range(ord("0"), ord("9") + 1))
CAPITALS = list(range(ord("A"), ord("Z") + 1))
#: Length of the windows in which words count as repeated.
WINDOW = 5


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words lie in a window of ``width`` words that occurs more than once.

    Windows get numbers, equal ones the same, by numbering words and then
    pairs of numbers; memory is a few numbers a word, whatever the text holds.
    """
    n = len(words) - width + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    number, covers = codes, 1
    while covers < width:
        more = min(covers, width - covers)
        ahead = number[more : more + len(words) - covers - more + 1]
        pairs = number[: len(ahead)] * len(words) + ahead
        number = np.unique(pairs, return_inverse=True)[1]
        covers += more
    again = np.bincount(number)[number] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[width:] -= again
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word in them that are equal to an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def text_statistics(text: bytes) -> dict[str, int]:
    """Whole-number counts of one text; an empty text has zeros.

    Words end at ASCII white space; characters are code points.
    """
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    chars = len(text) - int(counts[0x80:0xC0].sum())
    return {
        "n_chars": chars,
        "n_words": len(words),
        "word_chars": chars - int(counts[ASCII_SPACE].sum()),
        "n_symbols": int(counts[SYMBOLS].sum()),
        "n_ends": int(counts[ENDS].sum()),
        "n_digits": int(counts[DIGITS].sum()),
        "n_capitals": int(counts[CAPITALS].sum()),
        "n_lines": int(counts[10]) + 1,
        "n_dup_lines": repeated_lines(text),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": repeated_words(words),
    }


#: Names of the counts, in order.
COUNTS = tuple(text_statistics(b""))
