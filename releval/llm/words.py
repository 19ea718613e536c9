"""Words of many texts at once, as arrays, for vectorized work on them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: What separates words: space and the characters 9 to 13.
SPACES = b"\t\n\v\f\r "
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value hashed to another one."""
    with np.errstate(over="ignore"):
        v = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)


@dataclass(frozen=True)
class Words:
    """``line`` holds all texts in UTF-8, A-Z in lower case, with a line feed after each.
    For every word: where it starts and ends there, its hash, and the place of its
    text in the list."""

    line: bytes
    first: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    text: np.ndarray

    def string(self, first: int, end: int) -> str:
        """The line from ``first`` to ``end``."""
        return self.line[first:end].decode("utf-8", "surrogatepass")


def split_words(texts: list[str], separators: bytes = SPACES) -> Words:
    """The words of the texts: runs without a separator, of which a line feed must be one."""
    encoded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    line = b"\n".join([*encoded, b""])
    letters = np.frombuffer(line, np.uint8)
    separates = np.zeros(256, bool)
    separates[list(separators)] = True
    inside = ~separates[letters]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0))
    first, end = edges[::2], edges[1::2]
    if not len(first):
        return Words(line, first, end, np.zeros(0, np.uint64), first)
    # A polynomial of the word's bytes, modulo 2^64.
    lengths = end - first
    begins = np.cumsum(lengths) - lengths
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(lengths.max(), _STEP))
        terms = _LETTERS[letters[inside]] * powers[np.arange(begins[-1] + lengths[-1]) - np.repeat(begins, lengths)]
        hashes = mixed(np.add.reduceat(terms, begins))
    ends = np.cumsum([len(t) + 1 for t in encoded])
    return Words(line, first, end, hashes, np.searchsorted(ends, first, side="right"))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of each pair of hashes, in this order."""
    with np.errstate(over="ignore"):
        return mixed(left * _STEP + right)


class Sums:
    """Numbers added up by key, with the columns of each key's first row.

    Rows are gathered and combined from time to time, so that the memory needed
    grows with the distinct keys.
    """

    def __init__(self, gathered: int = 2_000_000):
        self.gathered, self.rows, self.combined, self.parts = gathered, 0, 0, []

    def add(self, keys: np.ndarray, n: np.ndarray, *columns: np.ndarray) -> None:
        self.parts.append((keys, n, *columns))
        self.rows += len(keys)
        if self.rows > 2 * self.combined + self.gathered:
            self.parts = [self.take()]
            self.rows = self.combined = len(self.parts[0][0])

    def take(self) -> tuple[np.ndarray, ...]:
        """(keys, sums, *columns), sorted by key; nothing is left here."""
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, n, *columns = (np.concatenate(c) for c in zip(*self.parts, strict=True))
        self.parts, self.rows, self.combined = [], 0, 0
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
        return keys[new], np.add.reduceat(n[order], new) if len(keys) else n, *(c[order[new]] for c in columns)
