"""Group search terms that differ by one typing error.

Two terms that differ by one character become equal when one character is taken
out of one or both of them.  So every term is listed under all texts that it leaves
without one character, and terms meet in an equi-join instead of being compared
with each other.  A term needs only its best neighbour, which is the least of such
a list, so no pairs are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releval.session import ensure_checkpoint_dir

#: Terms with fewer characters have no neighbours.
SHORTEST = 5
#: Bytes of listed terms that one task sorts, about.
TASK_BYTES = 100_000_000


def _rank(freq: str = "freq", term: str = "term") -> Column:
    """The more frequent term comes first, then the smaller by code points."""
    return F.struct((-F.col(freq)).alias("order"), F.col(term).alias("term"))


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def better_spellings(stats: DataFrame, shortest: int = SHORTEST, task_bytes: int = TASK_BYTES) -> DataFrame:
    """(term, better) for each term of ``stats`` (term, freq) with a neighbour that ranks
    better than itself; ``better`` is the best of them.

    A term of n characters is listed n + 1 times, so the lists are much larger than the
    terms.  They are dealt to as many tasks as their size needs.
    """
    terms = stats.where((F.length("term") >= shortest) & ~F.col("term").rlike("[0-9]")).select(_rank().alias("rank"))
    # A row has the term and the text that is left of it, and about 100 bytes more.
    size = terms.agg(F.sum((F.length("rank.term") + 1.0) * (2 * F.octet_length("rank.term") + 100))).first()[0] or 0
    term = F.col("rank.term")
    # Place 0 lists a term under its whole text.
    listed = terms.select("rank", F.explode(F.sequence(F.lit(0), F.length(term))).alias("place"))
    listed = listed.withColumn("left", F.when(F.col("place") == 0, term).otherwise(_without(term, F.col("place"))))
    # One sort serves both windows.
    listed = listed.repartition(int(size // task_bytes) + 1, "left").sortWithinPartitions("left", "place")
    whole, by_text = F.col("place") == 0, Window.partitionBy("left")
    # Under one text, a whole term is the neighbour of all that lost a character; those
    # that lost it in the same place are neighbours of each other.
    shorter, longer = F.min(F.when(whole, F.col("rank"))).over(by_text), F.min(F.when(~whole, F.col("rank"))).over(by_text)
    listed = listed.withColumn("other", F.when(whole, longer).otherwise(shorter))
    same_place = F.min("rank").over(Window.partitionBy("left", "place"))
    better = listed.withColumn("best", F.least(same_place, "other")).where("best < rank")
    return better.groupBy(term.alias("term")).agg(F.min("best").alias("best")).select("term", F.col("best.term").alias("better"))


def spelling_groups(stats: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(term, freq, spelling, group_freq): every term goes to its best neighbour while that
    ranks better, and ``spelling`` is where this ends.

    The way is halved in every round, so the number of rounds grows with the logarithm of
    the longest way.  ``stats`` has each term once.
    """
    ensure_checkpoint_dir(stats.sparkSession)
    stats = stats.select("term", "freq").checkpoint()
    ways = better_spellings(stats, shortest).checkpoint()
    while True:
        onward = ways.select(F.col("term").alias("better"), F.col("better").alias("next"))
        ways = ways.join(onward, "better", "left").select("term", F.coalesce("next", "better").alias("better"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    spelled = stats.join(ways, "term", "left").select("term", "freq", F.coalesce("better", "term").alias("spelling"))
    return spelled.join(spelled.groupBy("spelling").agg(F.sum("freq").alias("group_freq")), "spelling").select("term", "freq", "spelling", "group_freq")


def merge_spellings(stats: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Term statistics (term, freq, langs) with one row for each group of spellings, so that a
    sample drawn from them has no search twice.  Frequencies add up, and so do languages."""
    ensure_checkpoint_dir(stats.sparkSession)
    stats = stats.checkpoint()
    spelled = stats.join(spelling_groups(stats, shortest).select("term", "spelling"), "term")
    merged = spelled.select("spelling", F.explode_outer("langs").alias("lang")).groupBy("spelling").agg(F.array_sort(F.collect_set("lang")).alias("langs"))
    return spelled.groupBy("spelling").agg(F.sum("freq").alias("freq")).join(merged, "spelling").select(F.col("spelling").alias("term"), "freq", "langs")
