"""Reproducible per-row randomness.

``rand(seed)`` depends on how rows are partitioned, so samples drawn with it
change when the cluster or the input layout changes.  Instead every random
number is derived from the row itself:

    u(purpose, keys...) = (H + 0.5) / 2**52

where H is the integer value of the first 13 hex digits of
``md5("<seed>|<purpose>|<key1>|<key2>...")`` over UTF-8 text.  u lies strictly
inside (0, 1), is uniform for distinct inputs, and two engines that follow the
formula draw the same sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2 ** 52)


def hash_uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """Uniform double in (0, 1) derived from (seed, purpose, keys)."""
    text = F.concat_ws(
        "|", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in keys]
    )
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_52)


def exponential_key(u: Column, weight: Column) -> Column:
    """Efraimidis-Spirakis key -ln(u) / w.

    Taking the rows with the smallest keys draws without replacement with each
    draw proportional to the weight (Information Processing Letters 97(5),
    2006).
    """
    return -F.log(u) / weight.cast("double")
