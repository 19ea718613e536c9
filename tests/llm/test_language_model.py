"""Language-model scores against exact counts, on made-up texts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from releval.llm import language_model as lm


def tokens(text):
    return [*re.findall(r"[^ \t-\r]+", (text or "").translate({i: i + 32 for i in range(65, 91)})), ""]


def made_up_texts():
    draw = random.Random(7)
    follows = {w: draw.sample(range(60), 6) for w in range(60)}
    texts = [None, "", " \n", "É é ONE", "word " * 30_000]
    for _ in range(300):
        w, text = draw.randrange(60), []
        for _ in range(draw.randrange(200)):
            w = draw.choice(follows[w])
            text.append(f"W{w}" if draw.random() < 0.97 else f"rare{draw.randrange(10**6)}")
        texts.append(" ".join(text))
    return [(i, t, -1.0) for i, t in enumerate([*texts, *texts[:9]])]


def test_exact_columns_and_better_scores(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)
    taught = F.col("doc_id") % 10 != 0
    counts = Counter(t for i, text, _ in rows if i % 10 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    results = []
    # Many parts of text, and words that are too many to be sent, change nothing.
    for limits in ({}, {"part_bytes": 3000, "common_words": 20}):
        found = {r["doc_id"]: r for r in lm.score_texts(docs, taught, **limits).collect()}
        for i, text, _ in rows:
            mine = tokens(text)
            base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in mine)
            assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(mine), sum(t in counts for t in mine), total)
            assert found[i]["base_score"] == pytest.approx(base)
        results.append({i: r["score"] for i, r in found.items()})
    assert results[0] == pytest.approx(results[1])
    new = [r for i, r in found.items() if i % 10 == 0 and r["n_tokens"] > 1]
    assert sum(r["score"] for r in new) > 0.8 * sum(r["base_score"] for r in new)


def test_work_is_in_proportion_to_the_texts(spark, monkeypatch):
    # Many parts and segments take no further passes over the texts.
    docs = spark.createDataFrame(made_up_texts(), "doc_id long, text string, score double").repartition(3)
    jobs = []
    for part_bytes, segment_bytes in ((10**7, 10**7), (3000, 50_000)):
        monkeypatch.setattr(lm, "SEGMENT_BYTES", segment_bytes, raising=False)
        group = f"passes-{part_bytes}"
        spark.sparkContext.setJobGroup(group, "scores")
        found = lm.score_texts(docs, F.col("doc_id") % 10 != 0, part_bytes=part_bytes).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        assert len(found) == len(made_up_texts())
    assert abs(jobs[0] - jobs[1]) <= 3, jobs


def test_memory_for_reading_a_part_is_that_of_a_group():
    peaks = []
    for n in (200, 1600):
        rows = pa.table({"kept": range(n), "text": ["some words of a text " * 250] * n, "taught": [True] * n})
        tracemalloc.start()
        assert sum(sizes.sum() for _, _, sizes in lm.gram_groups(rows, 2)) == n * 1251
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0] < 60_000_000, peaks


def test_filter_returns_every_count():
    random = np.random.default_rng(1)
    grams = random.integers(0, 2**63, 50_000).astype(np.uint64)
    counts = np.floor(random.pareto(0.7, 50_000) + 1).clip(max=2**40).astype(np.int64)
    blocks = lm.filter_blocks(grams, counts)
    powers = np.floor(np.log2(counts)) + 1
    assert (lm.powers_in(blocks, grams) >= powers).all()
    assert (lm.powers_in(blocks, grams) > powers).mean() < 0.02
    assert (lm.powers_in(blocks, random.integers(0, 2**63, 50_000).astype(np.uint64)) > 0).mean() < 0.02


def test_nothing_to_learn_from_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None), (1, "a b")], "doc_id long, text string")
    rows = lm.score_texts(docs, F.lit(False)).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 3, 3]
    assert all(r["n_known"] == r["train_tokens"] == 0 and r["base_score"] == pytest.approx(0) for r in rows)
    assert lm.score_texts(docs.where("false"), F.lit(True)).count() == 0
