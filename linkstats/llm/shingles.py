"""Word shingles of texts as 64-bit hashes, computed for many texts at once.

A word is a run of letters and digits, in lower case; a shingle is ``width`` successive
words. A text with fewer words, but at least one, has one shingle of all its words. The
hashes are the same on every machine and in every run."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from linkstats.llm.rows import kept, release_memory

WIDTH = 5
CHARS_AT_ONCE = 1 << 19
LAST_LETTER = 0x323B0
BASE = np.uint64(0x9E3779B97F4A7C15)
UNDO = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(keys: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit keys that spreads every bit over all others."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


class HashTables:
    """What all texts are hashed with: ``characters``, a random key for each letter and digit, the
    same for both cases, and 0 for the rest; and the powers of the base and of its inverse."""

    def __init__(self) -> None:
        folded = np.zeros(0x110000, np.uint64)
        for code in range(LAST_LETTER):
            if chr(code).isalnum():
                folded[code] = ord(chr(code).lower()[0]) + 1
        self.characters = np.where(folded > 0, mixed(folded * BASE) | np.uint64(1), np.uint64(0))
        self.longest: dict[np.uint64, np.ndarray] = {}

    def powers(self, base: np.uint64, size: int) -> np.ndarray:
        """At least ``size`` powers; only the longest row of each base is held."""
        if size > len(self.longest.get(base, ())):
            self.longest[base] = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64))))
        return self.longest[base]


def word_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words, text after text, and where each text's words start."""
    joined, tables = "\n".join(t or "" for t in texts), kept(HashTables)
    chars = np.concatenate((tables.characters[np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")], np.zeros(1, np.uint64)))
    inside = chars != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begin, end = edges[::2], edges[1::2]
    size = 1 << max(20, int(len(chars)).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chars * tables.powers(BASE, size)[: len(chars)])))
    keys = mixed((sums[end] - sums[begin]) * tables.powers(UNDO, size)[begin])
    places = np.cumsum([0, *(len(t or "") + 1 for t in texts)])
    return keys, np.searchsorted(begin, places)


def shingle_keys(words: np.ndarray, starts: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all shingles in text order, and where each text's shingles start."""
    counts = np.diff(starts)
    if not len(words):
        return words, np.zeros(len(starts), np.int64)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    text = np.repeat(np.arange(len(counts)), counts)
    left = starts[1:][text] - np.arange(len(words))  # words from here to the text's end
    keys = np.zeros(len(words), np.uint64)
    for i in range(width):
        keys = keys * BASE + np.where(left > i, padded[i : i + len(words)], np.uint64(0))
    keep = (left >= width) | (np.arange(len(words)) == starts[:-1][text])
    totals = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    return mixed(keys[keep]), np.concatenate(([0], np.cumsum(totals)))


def portions(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Successive runs of texts of about CHARS_AT_ONCE characters, each with the place of its
    first text, so that the arrays above stay small. Texts are never cut."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > CHARS_AT_ONCE:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text or "") + 1
    if start < len(texts):
        yield start, texts[start:]
    release_memory()
