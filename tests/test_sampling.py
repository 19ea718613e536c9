import collections

import pytest
from pyspark.sql import functions as F
from releval.operators import blocklist as bl
from releval.operators import sampling as sp
from tests.conftest import data_dir

EXACT = [
    "weighted_term_sample", "blocked_terms_removed", "blocklist_hits", "sampled_search_queries",
    "weighted_sample_after_blocklist", "language_pick", "search_request_params",
    "head_tail_term_sample",
]


def test_weighted_sample_skips_zero_weights(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 5)], "term string, freq bigint")
    got = {r.term for r in sp.weighted_sample(df, n=3).collect()}
    assert got == {"b", "c"}


def test_weighted_sample_independent_of_partitioning(spark):
    rows = [(f"t{i}", i % 7 + 1) for i in range(300)]
    df = spark.createDataFrame(rows, "term string, freq bigint")
    one = sp.weighted_sample(df.coalesce(1), n=40).collect()
    seven = sp.weighted_sample(df.repartition(7), n=40).collect()
    assert one == sorted(seven, key=lambda r: r.draw_rank)
    assert [r.draw_rank for r in one] == list(range(1, 41))
    assert len({r.term for r in one}) == 40


def test_weighted_sample_inclusion_rates(spark):
    # Drawing 2000 of 6000 terms of weight 6 and 54000 of weight 1 one by one
    # takes 773 heavy ones on average: 6000 (1 - x^6) with
    # 6000 (1 - x^6) + 54000 (1 - x) = 2000.
    df = spark.range(60_000).selectExpr("concat('t', id) AS term", "IF(id % 10 = 0, 6L, 1L) AS freq")
    heavy = [sp.weighted_sample(df, n=2000, seed=seed).where("freq = 6").count() for seed in range(5)]
    assert abs(sum(heavy) / 5 - 773) < 40


def test_pick_language_keeps_values_whole_and_is_uniform(spark):
    rows = [(f"t{i}", ["de", "en"]) for i in range(2000)] + [("x", ["a,b"]), ("y", [])]
    df = spark.createDataFrame(rows, "term string, langs array<string>")
    got = dict(sp.pick_language(df).select("term", "language").collect())
    assert got["x"] == "a,b"
    assert got["y"] is None
    share = collections.Counter(v for k, v in got.items() if k.startswith("t"))["de"] / 2000
    assert 0.45 < share < 0.55


def test_blocklist_matches_substrings(spark):
    terms = spark.createDataFrame(
        [("cold ring",), ("axb",), ("a.b c",), ("document",), ("ok",)], "term string"
    )
    words = bl.blocklist_words(spark.createDataFrame(
        [("old",), (" OLD ",), ("a.b",), ("cum",), ("",)], "word string"
    ))
    kept = {r.term for r in bl.drop_blocked_terms(terms, words).collect()}
    assert kept == {"axb", "ok"}
    stats = terms.withColumn("freq", F.lit(2).cast("bigint"))
    hits = {r.word: (r.n_terms, r.n_requests) for r in bl.blocklist_hits(stats, words).collect()}
    assert hits == {"old": (1, 2), "a.b": (1, 2), "cum": (1, 2)}
