"""Bitmaps of fixed size that tell which 64-bit hashes are in a large set.

They may also say so of a hash that is not, the more often the larger the set is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releval.llm.words import joined

#: 64-bit words of a bitmap.
BITMAP_WORDS = 1 << 21


def in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which hashes are in the bitmap, or look as if they were."""
    place, bit = _place(hashes, len(bitmap))
    return bitmap[place] >> bit & np.uint64(1) == 1


def _place(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The word and the bit of each hash.  The highest bits don't count, as they are the
    same in all hashes that were chosen for being small."""
    return hashes % np.uint64(size), hashes // np.uint64(size) % np.uint64(64)


def bitmap_of(rows: DataFrame, columns: list[str], size: int = BITMAP_WORDS) -> np.ndarray:
    """A bitmap of the rows' hashes: that in the one of ``columns``, or of all joined."""

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = reduce(joined, (batch[c].to_numpy().view(np.uint64) for c in columns))
            place, bit = _place(hashes, size)
            yield pd.DataFrame({"place": place.astype(np.int64), "bits": (np.uint64(1) << bit).view(np.int64)})

    words = rows.select(*columns).mapInPandas(marked, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(size, np.uint64)
    bitmap[words["place"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap
