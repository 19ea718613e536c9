"""The stages that make a training corpus, on made-up documents."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
DRAW = random.Random(6)


def prose(n):
    return " ".join("".join(DRAW.choices("abcdefghijklmno", k=DRAW.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    good = [prose(120) for _ in range(60)]
    junk = ["$$ 123 !! 99 ## " * 30 + str(i) for i in range(40)]
    item = prose(20)
    texts = {i: t for i, t in enumerate(good + junk)}
    texts |= {200: good[3], 201: good[3], 202: prose(60) + " " + item + " " + prose(60), 203: prose(90) + " password = aB3dE5gH7jK9mN1p " + prose(40)}
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in texts.items()]
    rows += [(None, good[4], None, None, None), (204, None, None, None, None), (205, prose(100), "en", None, 5), (205, prose(100), "en", None, 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(100)] + [(None, 1, 1), (200, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (None, prose(9)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = ids(cp.good_quality(spark, docs, folder))
    assert not set(range(60, 100)) & set(good) and {*range(60), 202, 203, None} <= set(good) and good[205] == 2
    single = ids(cp.one_of_near_duplicates(spark, docs, folder))
    assert single[3] == 1 and not {200, 201} & set(single) and single[None] == 1 and single[205] == 2
    assert set(ids(docs)) - set(ids(cp.without_benchmark_items(spark, docs, folder))) == {202}
    clean = {r["doc_id"]: r for r in cp.without_secrets(spark, docs, folder).collect()}
    assert "aB3dE5gH7jK9mN1p" not in clean[203]["text"] and clean[203]["n_chars"] == len(clean[203]["text"])
    assert clean[204]["text"] is None and clean[7]["text"] == docs.where("doc_id = 7").first()["text"]
    mixed = cp.mixed_sources(spark, docs, folder)
    assert mixed.columns == [*docs.columns, "copy"]
    copies = ids(mixed)
    assert copies[None] == 1 and copies[205] % 2 == 0 and max(copies.values()) <= 6


def test_texts_are_scored_by_one_python_worker(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plan = cp.good_quality(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"^[ :+*()\d-]*ArrowEvalPython", plan, re.M)) == 1, plan


def test_all_stages_together_and_no_documents(spark, folder, tmp_path):
    made = cp.run(spark, folder)
    assert {3, None} <= set(ids(made)) and not {60, 200, 201, 202} & set(ids(made))
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").where("false").write.parquet(f"{tmp_path}/{table}.parquet")
    assert cp.run(spark, str(tmp_path)).count() == 0
