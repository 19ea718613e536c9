"""Which documents are kept out of learning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """The fold, from 0, of each key: the CRC-32 of its text modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds
