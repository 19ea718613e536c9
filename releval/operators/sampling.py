"""Reproducible sampling of search terms.

Random numbers come from ``functions.hashing.hash_uniform``, so a sample
depends only on the rows and the seed, never on partitioning or row order.

* ``weighted_sample`` draws n rows without replacement, each draw
  proportional to a weight, by keeping the n smallest exponential keys.
  Spark plans ``orderBy(...).limit(n)`` as a per-partition top-n followed by a
  merge of at most n rows per partition, so no full sort or shuffle happens.
* ``pick_language`` picks one element of an array uniformly.
* ``head_tail_sample`` takes such a top-n, with uniform keys, of the popular
  and of the rare terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releval.functions.hashing import exponential_key, hash_uniform
from releval.operators.ids import number_bounded

SEED = 1984
N_SAMPLES = 1000


def weighted_sample(
    df: DataFrame,
    key: str = "term",
    weight: str = "freq",
    n: int = N_SAMPLES,
    seed: int = SEED,
    purpose: str = "term",
    rank_col: str = "draw_rank",
) -> DataFrame:
    """Exactly min(n, eligible) rows, drawn without replacement with
    probability proportional to ``weight``; rows of weight 0 or NULL are never
    drawn.  ``rank_col`` numbers the rows 1..n in draw order.  ``key`` must be
    unique."""
    sort_key = exponential_key(hash_uniform(seed, purpose, F.col(key)), F.col(weight))
    top = (
        df.where(F.col(weight) > 0)
        .withColumn("_draw_key", sort_key)
        .orderBy("_draw_key", key)
        .limit(n)
    )
    return number_bounded(top, ["_draw_key", key], start=1, col=rank_col).drop("_draw_key")


def pick_language(
    df: DataFrame,
    langs: str = "langs",
    key: str = "term",
    seed: int = SEED,
    out: str = "language",
) -> DataFrame:
    """One element of ``langs`` chosen uniformly (not weighted by traffic);
    NULL when the array is empty."""
    u = hash_uniform(seed, "lang", F.col(key))
    idx = (F.floor(u * F.size(langs)) + 1).cast("int")
    return df.withColumn(out, F.when(F.size(langs) > 0, F.try_element_at(langs, idx)))


def uniform_sample(
    df: DataFrame, n: int, key: str = "term", seed: int = SEED, purpose: str = "stratum", rank_col: str = "draw_rank"
) -> DataFrame:
    """The ``n`` rows with the smallest uniform key (ties by ``key``), unweighted;
    ``rank_col`` numbers them from 1."""
    top = df.withColumn("_u", hash_uniform(seed, purpose, F.col(key))).orderBy("_u", key).limit(n)
    return number_bounded(top, ["_u", key], start=1, col=rank_col).drop("_u")


def head_tail_sample(
    stats: DataFrame, n: int = N_SAMPLES, threshold: int = 50, seed: int = SEED
) -> DataFrame:
    """Half of the sample from popular terms (freq >= threshold), half from
    rare ones, each uniformly; ``stratum`` tells which."""
    popular = F.coalesce(F.col("freq") >= threshold, F.lit(False))
    head = uniform_sample(stats.where(popular), n // 2, seed=seed).withColumn("stratum", F.lit("head"))
    tail = uniform_sample(stats.where(~popular), n // 2, seed=seed).withColumn("stratum", F.lit("tail"))
    return head.unionByName(tail)
