"""Link members of a cell that are near each other."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

#: Up to this size, cells are compared pair by pair, many cells at once.
SMALL = 64


def whole_cells(batches: Iterator[pd.DataFrame], column: str = "cell") -> Iterator[pd.DataFrame]:
    """The rows, which are sorted by cell, in frames that split no cell."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            end = int(np.searchsorted(rows[column].to_numpy(), rows[column].iloc[-1]))
            rest = rows.iloc[end:]
            if end:
                yield rows.iloc[:end]
    if rest is not None and len(rest):
        yield rest


def links_within(cells: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links (i, j) between rows of the same cell that connect all rows that are near
    each other, directly or over others: a tree for each group, not all pairs.

    ``cells`` is sorted; ``near`` tells for two arrays of rows which pairs are near.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (above := parent.setdefault(x, x)) != x:
            parent[x] = parent[above]
            x = above
        return x

    def link(some: np.ndarray, others: np.ndarray) -> None:
        found = near(some, others)
        for i, j in zip(some[found].tolist(), others[found].tolist(), strict=True):
            parent[root(i)] = root(j)

    _, first, sizes = np.unique(cells, return_index=True, return_counts=True)
    rows = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL), sizes))
    for step in range(1, SMALL):
        same = np.flatnonzero(cells[rows[step:]] == cells[rows[:-step]]) if step < len(rows) else rows[:0]
        if not same.size:
            break
        link(rows[same], rows[same + step])
    for a, n in zip(first[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist(), strict=True):
        # What is near the first row is connected already and needs no comparison
        # with each other; the others are compared with every row.
        members = np.arange(a, a + n)
        close = near(np.full(n, a), members)
        close[0] = True
        for i in members[close].tolist():
            parent[root(i)] = root(a)
        for i in members[~close]:
            link(np.full(n, i), members)
    return [(x, r) for x in list(parent) if (r := root(x)) != x]
