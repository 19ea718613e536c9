"""The learned content filter on labels and words that it has not seen."""

import pytest
from pyspark.sql import functions as F

from releval.jobs import sampling as jobs
from releval.operators import content as c
from releval.sources.tables import read_table
from tests.conftest import data_dir


def test_labels_are_settled_by_majority(spark):
    # made-up labels
    labels = [("Cat ", True), ("cat", True), ("cat", False), ("dog", True), ("dog", False), ("bird", None), (None, True), ("fish", False), ("fish", None)]
    found = c.settled_labels(spark.createDataFrame(labels, "text string, unwanted boolean")).collect()
    assert sorted(map(tuple, found)) == [("cat", True), ("fish", False)]


def test_words_and_runs(spark):
    titles = spark.createDataFrame([("File:Été d'or_12 (1999).JPG",), (" a cat a ",), ("12 .",), (None,)], "text string")
    words, runs = zip(*titles.select(c.content_words(F.col("text")), c.letter_runs(F.col("text"))).collect())
    assert words == (["été", "d", "or"], ["a", "cat"], [], None)
    assert runs[1] == ["<a>", "<ca", "cat", "at>", "<cat", "cat>", "<cat>"] and runs[2:] == ([], None)


def test_held_out_labels_and_new_forms_of_words(spark):
    labels = c.settled_labels(read_table(spark, data_dir("sf0.1"), "content_labels")).cache()
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    learned = c.learn_content_filter(labels.where(~held_out))
    known = {w for (words,) in labels.where(~held_out & F.col("unwanted")).select(c.content_words(F.col("text"))).collect() for w in words}
    rows = learned.with_chance(labels.where(held_out), "text").select("unwanted", F.col("unwanted_chance") >= learned.threshold, c.content_words(F.col("text"))).collect()
    found = [unwanted for unwanted, flagged, _ in rows if flagged]
    assert sum(found) / len(found) > 0.9
    assert sum(found) / sum(r[0] for r in rows) > 0.85
    # Unwanted texts without any word that an unwanted text had in learning.
    new = [flagged for unwanted, flagged, words in rows if unwanted and not known & set(words)]
    assert sum(new) / len(new) >= 0.5


def test_filter_keeps_odd_texts(spark):
    # made-up words
    labels = [(f"{w}{e} {h}", w == "zorb") for w in ("zorb", "kind") for e in ("", "s", "ing") for h in ("house", "tree", "lake")]
    learned = c.learn_content_filter(spark.createDataFrame(labels, "text string, unwanted boolean"))
    texts = spark.createDataFrame([("zorber boat",), ("kinder boat",), ("",), (None,), ("12",), ("x" * 100_000,)], "text string")
    assert {r["text"] for r in learned.keep_wanted(texts, "text").collect()} >= {"kinder boat", None}
    assert "zorber boat" not in {r["text"] for r in learned.keep_wanted(texts, "text").collect()}
    with pytest.raises(ValueError):
        c.learn_content_filter(spark.createDataFrame([("a", True)], "text string, unwanted boolean"))


def test_job_keeps_most_and_drops_some(spark):
    d = data_dir("sf0.01")
    kept = jobs.learned_content_filter(spark, d).cache()
    terms = jobs.sampled_search_queries(spark, d).count()
    assert {r["kind"] for r in kept.select("kind").distinct().collect()} == {"term", "image"}
    assert 0.6 * terms < kept.where("kind = 'term'").count() < terms
    assert kept.agg(F.max("unwanted_chance")).first()[0] < 0.3
