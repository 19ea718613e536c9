"""Search results judged by people's ratings."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releval.functions import json as js
from releval.operators import responses as rs
from releval.operators.labeling import KEY


def result_titles(classified: DataFrame, top: int = rs.TOP) -> Column:
    """The titles of an answer's first ``top`` hits, NULL where a hit has none.  NULL
    for answers of a failed call or without a hit list."""
    failed = F.col("status").isin(js.HTTP_ERROR, js.INVALID_JSON)
    return F.when(~failed, F.transform(F.slice(classified["hits"], 1, top), js.title_text))


def result_opinions(*ratings: DataFrame) -> DataFrame:
    """(term, language, result, opinion) for results whose mean rating over all given
    tables is above (1) or below (-1) zero."""
    rows = reduce(DataFrame.unionByName, [r.select(*KEY, F.col("rating").cast("long").alias("rating")) for r in ratings])
    return rows.groupBy(*KEY).agg(F.signum(F.sum("rating")).cast("int").alias("opinion")).where("opinion <> 0")


def ranking_quality(rankings: DataFrame, opinions: DataFrame, first: int = 10) -> DataFrame:
    """Precision, recall and average precision of each (term, language) whose ranking,
    the array ``titles``, has results with an opinion.

    Results without one are left out but keep their positions; a repeated title
    counts where it comes first.
    """
    ranked = rankings.select("term", "language", "titles", F.posexplode("titles").alias("pos", "result"))
    ranked = ranked.where(F.array_position("titles", F.col("result")) == F.col("pos") + 1).drop("titles")
    good = F.col("opinion") == 1
    by_position = Window.partitionBy("term", "language").orderBy("pos")
    judged = ranked.join(opinions, KEY).withColumn("precision", F.count_if(good).over(by_position) / F.count("*").over(by_position))
    early = F.col("pos") < first
    found = judged.groupBy("term", "language").agg(
        F.count_if(good).alias("n_good"),
        F.count_if(~good).alias("n_bad"),
        F.avg(F.when(early, good.cast("int"))).alias(f"precision_{first}"),
        F.coalesce(F.avg(F.when(good, F.col("precision"))), F.lit(0.0)).alias("average_precision"),
    )
    known = opinions.where(good).groupBy("term", "language").agg(F.count("*").alias("n_known"))
    return found.join(known, ["term", "language"], "left").select(
        "term", "language", "n_good", "n_bad", f"precision_{first}", (F.col("n_good") / F.col("n_known")).alias("recall"), "average_precision"
    )


def synonym_calls(answers: DataFrame, top: int = rs.TOP) -> DataFrame:
    """The recorded calls that differ only in whether the service expands synonyms, with
    ``term``, ``language`` and the flag ``synonyms``.  Calls with other parameters
    are left out."""
    synonyms, params = "mediasearch_synonyms", F.col("params")
    fixed = {"limit": str(top)} | {k: str(v) for k, v in rs.SEARCH_FLAGS.items() if k != synonyms}
    same = reduce(Column.__and__, [params[k] == v for k, v in fixed.items()])
    with_synonyms = (F.size(params) == len(fixed) + 3) & (params[synonyms] == str(rs.SEARCH_FLAGS[synonyms]))
    without = F.size(params) == len(fixed) + 2
    calls = answers.where(same & (without | with_synonyms)).withColumn("synonyms", F.size(params) == len(fixed) + 3)
    calls = calls.withColumns({"term": params["search"], "language": params["uselang"]})
    return calls.where("term IS NOT NULL AND language IS NOT NULL")


def compare_synonyms(calls: DataFrame, opinions: DataFrame) -> DataFrame:
    """What synonyms add to and take from the results of each (term, language), and how
    people rated it.

    ``calls`` has ``titles`` for usable answers.  The latest call of each kind
    counts, and only searches with two usable answers are compared.
    """
    latest = calls.groupBy("term", "language").agg(
        F.max_by("titles", F.when(F.col("synonyms"), F.col("answer_id"))).alias("expanded"),
        F.max_by("titles", F.when(~F.col("synonyms"), F.col("answer_id"))).alias("plain"),
    )
    pairs = latest.where("expanded IS NOT NULL AND plain IS NOT NULL").select(
        "term", "language", *(F.array_distinct(F.array_compact(c)).alias(c) for c in ("expanded", "plain"))
    )
    changed = F.concat(
        F.transform(F.array_except("expanded", "plain"), lambda t: F.struct(F.lit(True).alias("gained"), t.alias("result"))),
        F.transform(F.array_except("plain", "expanded"), lambda t: F.struct(F.lit(False).alias("gained"), t.alias("result"))),
    )
    results = pairs.select("term", "language", F.size(F.array_intersect("expanded", "plain")).cast("long").alias("n_both"), F.explode_outer(changed).alias("c"))
    judged = results.select("term", "language", "n_both", "c.gained", "c.result").join(opinions, KEY, "left")
    gained, good, bad = F.col("gained"), F.col("opinion") == 1, F.col("opinion") == -1
    return judged.groupBy("term", "language", "n_both").agg(
        F.count_if(gained).alias("n_gained"), F.count_if(~gained).alias("n_lost"),
        F.count_if(gained & good).alias("gained_good"), F.count_if(gained & bad).alias("gained_bad"),
        F.count_if(~gained & good).alias("lost_good"), F.count_if(~gained & bad).alias("lost_bad"),
    )


def search_precision(calls: DataFrame, opinions: DataFrame) -> DataFrame:
    """(term, language, precision_with, precision_without) of every search whose latest calls
    with and without synonyms both have results with an opinion.

    ``calls`` has ``titles`` for usable answers, as for ``compare_synonyms``.
    """
    latest = calls.groupBy("term", "language", "synonyms").agg(F.max_by("titles", "answer_id").alias("titles"))
    results = latest.select("term", "language", "synonyms", F.explode(F.array_distinct("titles")).alias("result")).join(opinions, KEY)
    good = (F.col("opinion") == 1).cast("int")
    both = results.groupBy("term", "language").agg(
        F.avg(F.when(F.col("synonyms"), good)).alias("precision_with"), F.avg(F.when(~F.col("synonyms"), good)).alias("precision_without")
    )
    return both.dropna(subset=["precision_with", "precision_without"])


#: The chances that a row is drawn at most 0, 1, 2, ... times when as many rows are drawn as
#: there are: the Poisson distribution with mean 1.
DRAWN_AT_MOST = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(k + 1)) for k in range(12)]


def mean_difference(searches: DataFrame, resamples: int = 2000, fewest: int = 20, chance: float = 0.05) -> DataFrame:
    """Mean precision with and without synonyms, for each language and for all searches, with
    the interval (low, high) that holds the mean difference when searches are drawn
    anew, but for ``chance``.  Groups of fewer than ``fewest`` searches have none.

    Each search counts in each resample as often as a hash of it and of the resample says,
    so all resamples are made in one pass, and reruns agree.
    """
    uniform = F.shiftrightunsigned(F.xxhash64("term", "language", "resample"), 11) / F.lit(float(2**53))
    times = F.size(F.filter(F.lit(DRAWN_AT_MOST), lambda p: p <= F.col("uniform")))
    drawn = searches.withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples)))).withColumn("uniform", uniform).withColumn("times", times)
    difference = F.col("precision_with") - F.col("precision_without")
    sums = drawn.groupBy("language", "resample").agg(F.sum("times").alias("times"), F.sum(F.col("times") * difference).alias("sum"))
    means = searches.groupBy("language").agg(F.count("*").alias("n"), F.sum("precision_with").alias("with"), F.sum("precision_without").alias("without"))
    found = []
    for scope, language in (("language", F.col("language")), ("all", F.lit(""))):
        group = means.groupBy(language.alias("language")).agg(
            F.sum("n").alias("n_searches"), (F.sum("with") / F.sum("n")).alias("precision_with"), (F.sum("without") / F.sum("n")).alias("precision_without")
        )
        resampled = sums.groupBy(language.alias("language"), "resample").agg(F.try_divide(F.sum("sum"), F.sum("times")).alias("mean"))
        ends = resampled.groupBy("language").agg(F.percentile("mean", F.lit([chance / 2, 1 - chance / 2])).alias("ends"))
        enough = F.col("n_searches") >= fewest
        low, high = (F.when(enough, F.get("ends", F.lit(i))).alias(name) for i, name in enumerate(("low", "high")))
        found.append(group.join(ends, "language").select(F.lit(scope).alias("scope"), "language", "n_searches", "precision_with", "precision_without", low, high))
    return found[0].unionByName(found[1])
