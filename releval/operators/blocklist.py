"""Blocklist of words whose presence in a search term excludes the term.

A term is blocked when it contains a word as a literal substring (so 'a.b'
matches only a dot, and 'cum' also blocks 'document').  Words are compared
lower-cased and trimmed; empty and repeated words act once.

Terms meet the words in an equi-join: each term is cut into its substrings of
the lengths that words have, and those are joined with the words.  The work
grows with the length of the terms, not with the number of words, and Spark
chooses how to join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releval.functions.text import normalize_word


def blocklist_words(blocklist: DataFrame, col: str = "word") -> DataFrame:
    """Distinct normalized, non-empty words as a one-column frame ``word``."""
    return (
        blocklist.select(normalize_word(col).alias("word"))
        .where(F.col("word").isNotNull() & (F.length("word") > 0))
        .distinct()
    )


def _pieces(text: Column, words: DataFrame) -> Column:
    """Distinct substrings of ``text`` that are as long as some word."""
    # One number per distinct word length: bounded by the longest word.
    lengths = sorted(r[0] for r in words.select(F.length("word")).distinct().collect())

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - n + 1)
        return F.when(F.length(text) >= n, F.transform(starts, lambda i: F.substring(text, i, n)))

    none = F.array().cast("array<string>")
    return F.array_distinct(F.flatten(F.array(none, *[F.coalesce(of_length(n), none) for n in lengths])))


def term_word_matches(terms: DataFrame, words: DataFrame, term: str = "term", keep: tuple[str, ...] = ()) -> DataFrame:
    """(term, word, *keep) for every word contained in a term; ``terms``
    must hold distinct terms."""
    pieces = terms.select(term, *keep, F.explode(_pieces(F.col(term), words)).alias("word"))
    return pieces.join(words, "word").select(term, "word", *keep)


def drop_blocked_terms(df: DataFrame, words: DataFrame, term: str = "term") -> DataFrame:
    """Rows of ``df`` whose term contains none of ``words``; ``df`` must hold
    distinct terms.

    The pieces of a term are counted where the term is, so that the term
    statistics below are computed once and need no further shuffle when Spark
    broadcasts the words.
    """
    pieces = df.withColumn("_piece", F.explode_outer(_pieces(F.col(term), words)))
    found = pieces.join(words.select(F.col("word").alias("_piece"), F.lit(1).alias("_found")), "_piece", "left")
    return found.groupBy(*df.columns).agg(F.count("_found").alias("_found")).where("_found = 0").drop("_found")


def blocklist_hits(stats: DataFrame, words: DataFrame) -> DataFrame:
    """Per word, how many distinct terms it blocks and their total freq;
    words that match nothing get zeros."""
    per_word = (
        term_word_matches(stats, words, "term", keep=("freq",))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_terms"), F.sum("freq").alias("n_requests"))
    )
    return words.join(per_word, "word", "left").select(
        "word",
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
    )
