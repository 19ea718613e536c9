"""Mix the documents of several sources to target weights.

Every document is expected to be taken (target of its source) / (size of its
source) times.  Within a source the expected copies are summed up from document
to document, starting from a random offset, and a document is taken once for
every integer that the sum crosses at it: systematic sampling.  Documents are
ordered by size, so that every stretch of sizes is taken in proportion.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a source that are about equally large are numbered in so many
#: parts, so that no task has to number a large source alone.
PARTS = 256
#: Random offsets tried for each source; the one that comes closest to the
#: target is used, which matters where a source has few documents.
OFFSETS = 32


def mixture_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """How much to take of each source so that the total is that of all sizes.

    Sources share it by weight, but none gives more than ``most`` times its
    size; what is over goes to the others by weight until none is above.
    """
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), {i for i, n in enumerate(sizes) if n > 0}
    while open_:
        by_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if by_weight * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else by_weight * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def cycled_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order of the sources."""
    return [float(1 + i % 3) for i in range(len(sources))]


def mix_sources(
    docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id", weigh: Callable[[Sequence[str | None]], Sequence[float]] = cycled_weights, most: float = 3.0, seed: int = 17
) -> DataFrame:
    """How often to take each document: its ``key``, ``size``, ``source_size``,
    the ``target`` of its source and the number of ``copies``, 0 to ``most``.

    ``weigh`` gives a weight for each source; it gets their names by code point,
    the null source last.  A null size counts as 0.  Equal rows are documents of
    their own.  The same documents and ``seed`` always give the same mix.  Only
    one row per source reaches the driver.
    """
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("long").alias("size"), F.col(f"`{source}`").alias("source"))
    # An eighth of an octave is one stretch of sizes; the documents in it are
    # spread over parts by a hash of the key.
    docs = docs.select("*", F.floor(F.log2(F.col("size") + 1) * 8).cast("int").alias("stretch"), F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(PARTS)).cast("int").alias("part")).checkpoint()

    sources = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    targets = mixture_targets([r["size"] for r in sources], weigh([r["source"] for r in sources]), most)
    rows = [(r["source"], r["size"], target, min(target / r["size"], most) if r["size"] else 0.0) for r, target in zip(sources, targets, strict=True)]
    plan = docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double, expected double")

    by_part = Window.partitionBy("source").orderBy("stretch", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = docs.groupBy("source", "stretch", "part").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(by_part), F.lit(0)))
    parts = parts.alias("p").join(plan.alias("s"), F.expr("p.source <=> s.source")).select("p.*", "source_size", "target", "expected")
    within = Window.partitionBy("source", "stretch", "part").orderBy("size", "key")
    same = F.expr("d.source <=> p.source and d.stretch = p.stretch and d.part = p.part")
    ranked = docs.withColumn("rank", F.row_number().over(within)).alias("d").join(parts.alias("p"), same)
    ranked = ranked.select("key", "d.source", "d.size", "source_size", "target", "expected", (F.col("before") + F.col("rank")).alias("rank")).checkpoint()

    def copies(offset: Column) -> Column:
        return F.floor(F.col("rank") * F.col("expected") + offset) - F.floor((F.col("rank") - 1) * F.col("expected") + offset)

    tried = [_offset(seed, i) for i in range(OFFSETS)]
    taken = {r[0]: r[1:] for r in ranked.groupBy("source").agg(*(F.sum(copies(F.lit(u)) * F.col("size")) for u in tried)).collect()}
    best = [(r["source"], min(zip(tried, taken[r["source"]], strict=True), key=lambda x: abs(x[1] - target))[0]) for r, target in zip(sources, targets, strict=True)]
    chosen = docs.sparkSession.createDataFrame(best, "source string, offset double")
    mixed = ranked.alias("r").join(chosen.alias("o"), F.expr("r.source <=> o.source"))
    return mixed.select(F.col("key").alias(key), "size", "source_size", "target", copies(F.col("offset")).alias("copies"))


def _offset(seed: int, i: int) -> float:
    """A reproducible random number from 0 to 1, exclusive."""
    return int.from_bytes(hashlib.sha256(f"{seed}:{i}".encode()).digest()[:6]) / (1 << 48)
