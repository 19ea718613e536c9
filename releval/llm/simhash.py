"""Group texts whose SimHash fingerprints differ in a few bits.

A fingerprint is cut into 32 segments of two bits.  The segments' bit counts are
a point whose Manhattan distance from another point is at most the number of
bits in which the fingerprints differ.  Points within the range fall into a
common cell of at least one of several grids; there they are compared, first by
that distance and then bit by bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from releval.llm.cells import links_within, whole_cells
from releval.llm.components import smallest_keys

#: The lower bit of every segment.
LOW_BITS = 0x5555555555555555
#: Fingerprints of a cell that are compared with each other at once; those of a
#: larger cell go to finer cells.
CELL = 4096


def simhash(text: str | None, words: int = 4, seed: int = 42) -> int:
    """The fingerprint of a text: a bit is set if more than half of the hashes of
    its shingles have it.

    Shingles are ``words`` consecutive words of the text with A-Z in lower case,
    joined by a space; a shorter text is one shingle.  A text without words has
    fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words, len(tokens))
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in zip(starts.tolist(), ends[k - 1 :].tolist())], np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)).tobytes())


@F.pandas_udf(T.LongType())
def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The ``simhash`` of each text, as a signed number."""
    for batch in texts:
        yield pd.Series(np.array([simhash(t) for t in batch], np.uint64).view(np.int64))


def segment_counts(fingerprint: Column) -> Column:
    """The number of set bits in each segment, written as 00, 01 or 11, so that the
    Manhattan distance of two points is the number of bits that differ."""
    upper = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(upper).bitwiseAND(F.lit(LOW_BITS))
    both = fingerprint.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(n: int) -> int:
    return n - (1 << 64) if n >> 63 else n


def grid_cells(point: Column, groups: int, distance: int) -> Column:
    """The cells of a point, one in each grid.

    Coordinates are taken in ``groups`` of 64 / ``groups`` bits.  Points within
    the distance differ in at most ``distance`` groups, so they agree in all
    coordinates of one choice of the others, and each choice is a grid.
    """
    width = 64 // groups
    masks = [_signed(sum(((1 << width) - 1) << (width * g) for g in chosen)) for chosen in combinations(range(groups), groups - distance)]
    return F.transform(F.lit(masks), lambda mask, i: F.xxhash64(point.bitwiseAND(mask), i))


def _links_in_cells(distance: int, most: int | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links within each cell of rows sorted by cell; a tree of them, not all
    pairs.  Members of cells with more than ``most`` are returned unlinked."""

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_cells(batches):
            cells, value = rows["cell"].to_numpy(), rows["fingerprint"].to_numpy()
            _, first, sizes = np.unique(cells, return_index=True, return_counts=True)
            crowded = sizes > (most or len(cells))
            for a, n in zip(first[crowded], sizes[crowded], strict=True):
                yield pd.DataFrame({"a": value[a : a + n], "b": None}).astype({"b": "Int64"})
            kept = np.repeat((sizes > 1) & ~crowded, sizes)
            value = value[kept]
            f, low = value.view(np.uint64), np.uint64(LOW_BITS)
            upper = f >> np.uint64(1)
            points = ((f | upper) & low) | (((f & upper) & low) << np.uint64(1))

            def near(i: np.ndarray, j: np.ndarray, points: np.ndarray = points, f: np.ndarray = f) -> np.ndarray:
                found = np.bitwise_count(points[i] ^ points[j]) <= distance
                found[found] = np.bitwise_count(f[i[found]] ^ f[j[found]]) <= distance
                return found

            links = np.array(links_within(cells[kept], near), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"a": value[links[:, 0]], "b": value[links[:, 1]]}).astype("Int64")

    return linked


def near_fingerprints(points: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` that differ in
    at most ``distance`` bits, directly or over others of them."""

    def linked(rows: DataFrame, point: Column, groups: int, most: int | None) -> DataFrame:
        cells = rows.select("fingerprint", F.explode(grid_cells(point, groups, distance)).alias("cell"))
        return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(_links_in_cells(distance, most), "a long, b long")

    found = linked(points, segment_counts(F.col("fingerprint")), 8, CELL).checkpoint()
    crowded = found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    # The finer cells are cut by the bits themselves, and only 4 * distance bits are
    # free in each: that bounds their size, however many texts there are.
    return found.where("b is not null").unionAll(linked(crowded, F.col("fingerprint"), 16, None))


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", distance: int = 4) -> DataFrame:
    """The ``key``, ``fingerprint`` and ``component_id`` of each document.

    Documents whose fingerprints differ in at most ``distance`` (up to 7) bits
    are linked, and ``component_id`` is the smallest key that links lead to.
    Texts without words, null ones included, all have fingerprint zero.  Equal
    rows each give a row; a null key is never the smallest, unless a component
    has no other.
    """
    docs = docs.select(F.col(f"`{key}`").alias("key"), fingerprints(F.col(f"`{text}`")).alias("fingerprint")).checkpoint()
    points = docs.groupBy("fingerprint").agg(F.min("key").alias("least"))
    groups = smallest_keys(points.toDF("node", "least"), near_fingerprints(points, distance)).toDF("fingerprint", "component_id")
    return docs.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
