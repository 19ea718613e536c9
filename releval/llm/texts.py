"""Texts of a batch as one array of code points, for vectorized work on them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts are handled in groups of about so many code points, which bounds the
#: memory of a task whatever the lengths of its texts.
GROUP_CHARS = 4_000_000


def grouped(texts: Iterable[str | None], most: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of at most ``most`` code points or of one
    text; a null text becomes an empty one."""
    group: list[str] = []
    size = 0
    for text in texts:
        text = "" if text is None or text is pd.NA else text
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and where each text starts; the
    last start is the end of the array."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=starts[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), starts


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` in each text."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


@F.pandas_udf(T.BinaryType())
def packed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each text compressed, for a shuffle that carries whole texts: smaller than what
    the shuffle's own compression leaves.  A null text stays null."""
    compress = zstandard.ZstdCompressor().compress
    for batch in texts:
        yield pd.Series([None if t is None else compress(t.encode("utf-8", "surrogatepass")) for t in batch], dtype=object)


def unpacked(text: bytes | None) -> str:
    """A text that ``packed`` has compressed; null becomes an empty one."""
    return "" if text is None else zstandard.decompress(text).decode("utf-8", "surrogatepass")
