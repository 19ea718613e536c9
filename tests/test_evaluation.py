import numpy as np
import pytest
from pyspark.sql import functions as F

from releval.jobs import evaluation as jobs
from releval.jobs import result_sql
from releval.operators import evaluation as ev
from tests.conftest import data_dir
from tests.sql_compare import assert_same


def rounded(df):
    """Means are sums of fractions, whose last digits depend on the order."""
    return df.select(*(F.round(c, 9).alias(c) if t == "double" else c for c, t in df.dtypes))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["search_result_quality", "synonyms_search_comparison"])
def test_matches_sql(spark, name, scale):
    d = data_dir(scale)
    sql = result_sql(name)
    if name == "search_result_quality":
        sql = f"SELECT * REPLACE (round(precision_10, 9) AS precision_10, round(recall, 9) AS recall, round(average_precision, 9) AS average_precision) FROM ({sql})"
    got = rounded(getattr(jobs, name)(spark, d)).cache()
    assert_same(got, d, sql)
    assert got.count() or scale == "odd"


def test_quality_of_a_ranking(spark):
    # made-up results: x good, y bad, z unrated; w is good but not found
    rankings = spark.createDataFrame([("t", "en", ["x", "z", "x", None, "y", "v"]), ("u", "en", ["z"]), ("n", "en", None)], "term string, language string, titles array<string>")
    ratings = [("t", "en", "x", 1), ("t", "en", "x", 0), ("t", "en", "y", -1), ("t", "en", "w", 1), ("t", "en", "v", 1), ("t", "en", "z", None), ("u", "en", "z", 0)]
    opinions = ev.result_opinions(spark.createDataFrame(ratings, "term string, language string, result string, rating int"))
    (row,) = ev.ranking_quality(rankings, opinions).collect()
    assert tuple(row) == ("t", "en", 2, 1, pytest.approx(2 / 3), pytest.approx(2 / 3), pytest.approx((1 + 2 / 3) / 2))


def test_synonyms_add_and_lose_results(spark):
    # made-up answers; the first call with synonyms was repeated
    calls = [(1, "t", "en", True, ["a"]), (2, "t", "en", True, ["a", "b", "b", None]), (3, "t", "en", False, ["a", "c"]), (4, "u", "en", True, []), (5, "u", "en", False, []), (6, "v", "en", True, None), (7, "v", "en", False, ["a"])]
    calls = spark.createDataFrame(calls, "answer_id long, term string, language string, synonyms boolean, titles array<string>")
    opinions = spark.createDataFrame([("t", "en", "b", 1), ("t", "en", "c", -1), ("t", "en", "a", 1)], "term string, language string, result string, opinion int")
    assert sorted(map(tuple, ev.compare_synonyms(calls, opinions).collect())) == [("t", "en", 1, 1, 1, 1, 0, 0, 1), ("u", "en", 0, 0, 0, 0, 0, 0, 0)]


def test_interval_of_the_mean_difference(spark):
    # made-up precisions of 60 searches in one language and 5 in another
    random = np.random.default_rng(8)
    rows = [(f"t{i}", "en" if i < 60 else "de", float(a), float(b)) for i, (a, b) in enumerate(random.random((65, 2)) * [1, 0.8])]
    searches = spark.createDataFrame(rows, "term string, language string, precision_with double, precision_without double")
    found = {(r["scope"], r["language"]): r for r in ev.mean_difference(searches).collect()}
    assert set(found) == {("language", "en"), ("language", "de"), ("all", "")}
    assert found["language", "de"]["low"] is None and found["language", "de"]["n_searches"] == 5
    for key, some in ((("language", "en"), rows[:60]), (("all", ""), rows)):
        difference = np.array([a - b for *_, a, b in some])
        means = random.choice(difference, (40_000, len(some))).mean(axis=1)
        low, high = np.percentile(means, [2.5, 97.5])
        assert (found[key]["low"], found[key]["high"]) == pytest.approx((low, high), abs=0.1 * (high - low))
        assert found[key]["precision_with"] - found[key]["precision_without"] == pytest.approx(difference.mean())


def test_intervals_hold_the_true_difference(spark):
    # made-up languages, each a sample of searches whose true mean difference is 0.1
    random = np.random.default_rng(9)
    rows = [(str(i), f"l{i % 200}", float(random.random() + 0.1), float(random.random())) for i in range(200 * 30)]
    searches = spark.createDataFrame(rows, "term string, language string, precision_with double, precision_without double")
    held = [r["low"] <= 0.1 <= r["high"] for r in ev.mean_difference(searches, resamples=400).where("scope = 'language'").collect()]
    assert len(held) == 200 and 0.88 <= sum(held) / 200 <= 0.99


def test_precision_counts_each_result_once(spark):
    # made-up answers; the second call with synonyms counts
    calls = [(1, "t", "en", True, ["a"]), (2, "t", "en", True, ["a", "a", "b", "x", None]), (3, "t", "en", False, ["b"]), (4, "u", "en", True, ["a"]), (5, "u", "en", False, ["x"])]
    calls = spark.createDataFrame(calls, "answer_id long, term string, language string, synonyms boolean, titles array<string>")
    opinions = spark.createDataFrame([("t", "en", "a", 1), ("t", "en", "b", -1), ("u", "en", "a", 1)], "term string, language string, result string, opinion int")
    assert [tuple(r) for r in ev.search_precision(calls, opinions).collect()] == [("t", "en", 0.5, 0.0)]
