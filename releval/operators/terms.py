"""Per-term statistics of the search log.

Everything here is a hash aggregation with map-side partial aggregation, so a
term that carries a large share of the traffic is combined on every map task
before the shuffle and never lands in one task whole.  Exact distinct counts
are planned by Spark as a two-level aggregation keyed first on (term, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from releval.operators.ids import assign_row_ids


def term_frequencies(queries: DataFrame) -> DataFrame:
    """Per term, the number of requests that carry a client IP (requests,
    not distinct IPs).  A term whose IPs are all NULL keeps freq 0."""
    return queries.groupBy("term").agg(F.count("ip").alias("freq"))


def term_languages(queries: DataFrame) -> DataFrame:
    """Per term, its distinct languages sorted by code point."""
    return term_stats(queries).select("term", "langs")


def term_stats(queries: DataFrame) -> DataFrame:
    """Frequency and sorted languages of each term; no IP leaves it.

    The log is first counted by (term, language), which needs no list per
    group; lists are built from one row per language.
    """
    counts = queries.groupBy("term", "lang").agg(F.count("ip").alias("freq"))
    return counts.groupBy("term").agg(
        F.sum("freq").alias("freq"), F.array_sort(F.collect_list("lang")).alias("langs")
    )


def sort_terms_by_frequency(stats: DataFrame) -> DataFrame:
    """Rank terms 1..N by freq descending, ties by term (code points)."""
    ranked = assign_row_ids(
        stats, order=[F.col("freq").desc(), F.col("term").asc()], start=1, col="rank", unique_order=True
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def term_stats_by_language(queries: DataFrame) -> DataFrame:
    """Requests and IP-carrying requests per (term, lang)."""
    return queries.groupBy("term", "lang").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("ip").alias("n_with_ip"),
    )


def top_terms_per_language(queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most searched terms of each language.

    Spark plans the row-number filter as a partial per-language limit before
    the shuffle, so even a language holding most of the traffic sends at most
    ``top`` rows per map task.
    """
    counts = queries.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("lang").orderBy(F.col("n").desc(), F.col("term").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("int").alias("rank"), "term", "n")
    )


def term_variants(queries: DataFrame) -> DataFrame:
    """How many distinct raw spellings merge into each normalized term."""
    return queries.groupBy("term").agg(
        F.countDistinct("raw").alias("n_variants"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def distinct_clients(queries: DataFrame) -> DataFrame:
    """Exact distinct client IPs per term and its IP-carrying request count."""
    return queries.groupBy("term").agg(
        F.countDistinct("ip").alias("n_clients"),
        F.count("ip").alias("n_requests"),
    )


def approx_distinct_clients(queries: DataFrame, log2_size: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct client IPs per term.  Sketches merge
    map-side and grow to ``2 ** log2_size`` slots at most; those of rare terms
    stay small and exact."""
    return queries.groupBy("term").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("ip", log2_size)), F.lit(0)).cast("bigint").alias("n_clients_est")
    )


def frequency_quantiles(
    stats: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of term frequency (rank error about N/accuracy),
    one row per probability."""
    q = stats.agg(F.percentile_approx("freq", list(probs), accuracy).alias("q"))
    p = F.array(*[F.lit(float(x)) for x in probs])
    return q.select(F.arrays_zip(p.alias("p"), F.col("q").alias("freq_q")).alias("z")).select(
        F.explode("z").alias("r")
    ).select(F.col("r.p").alias("p"), F.col("r.freq_q").cast("bigint").alias("freq_q"))


def utc_day(ts: str = "dt"):
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def daily_term_frequencies(queries: DataFrame) -> DataFrame:
    """Requests and distinct clients per (day, term); expects a ``day`` column."""
    return queries.groupBy("day", "term").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("ip").alias("n_clients"),
    )
