"""Operators compared with brute force, or with the truth of made-up texts."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from releval.llm import simhash as simhashes
from releval.llm.contamination import find_contained_items
from releval.llm.edits import BEST, WALKS, edit_fingerprint, edit_fingerprints, group_by_edits, likeness
from releval.llm.language import fit_languages
from releval.llm.mixing import mix_sources, mixture_targets
from releval.llm.quality import fit_quality, quality_statistics
from releval.llm.queries import archived_pages, document_fingerprints
from releval.llm.simhash import group_near_duplicates, simhash
from releval.llm.toxicity import fit_toxicity, maximal_segments
from releval.llm.warc import merge_runs, read_index, write_archives
from releval.session import new_output_dir

RNG = random.Random(3)


def prose(n, letters="abcdefghij"):
    return " ".join("".join(RNG.choices(letters, k=RNG.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, nulls and an extra column whose name an
    operator uses itself."""
    texts = [prose(RNG.randint(5, 300)) for _ in range(80)]
    texts += texts[:10] + [t + " more" for t in texts[:20]] + [None, "", "", "one", prose(30_000)]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4).cache()


@pytest.mark.parametrize("crowded", [4096, 2])
def test_near_duplicates_as_by_comparing_all_pairs(docs, monkeypatch, crowded):
    monkeypatch.setattr(simhashes, "CELL", crowded)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {i: simhash(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        new = {i: min(root[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
        if new == root:
            break
        root = new
    assert {r["doc_id"]: r["component_id"] for r in group_near_duplicates(docs).collect()} == root
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_contained_items(spark, docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    words = texts[3].split()
    items = spark.createDataFrame([(1, texts[3]), (2, prose(30)), (3, None), (4, "a b"), (5, " ".join(words[: len(words) // 2]) + " " + prose(len(words)))], "item_id long, text string")
    found = {(r[0], r[1]): r[2] for r in find_contained_items(docs, items).collect()}
    assert found == {(3, 1): 1.0, (83, 1): 1.0, (93, 1): 1.0}
    assert find_contained_items(docs.limit(0), items).count() == 0 == find_contained_items(docs, items.limit(0)).count()


def test_edit_fingerprints(docs):
    prints = docs.select("doc_id", edit_fingerprint("text").alias("fingerprint")).cache()
    groups = {r["doc_id"]: r["group_id"] for r in group_by_edits(prints).collect()}
    assert all(groups[80 + i] == i == groups[i] for i in range(10)) and groups[112] == groups[111] == 110
    pair = prints.where("doc_id = 114").select(likeness("fingerprint", "fingerprint")).first()
    assert pair[0] == 1.0


def test_edit_fingerprint_depends_on_the_text_alone():
    draw = random.Random(11)
    texts = ["".join(draw.choices("abcdefgh \né😀", k=draw.choice([0, 1, 2, 3, 17, 60, 400]))) for _ in range(120)]
    alone = [edit_fingerprints([t])[0].tobytes() for t in texts]
    for _ in range(5):
        order = draw.sample(range(len(texts)), len(texts))
        together = edit_fingerprints([texts[i] for i in order])
        assert [row.tobytes() for row in together] == [alone[i] for i in order]


def edit_distance(a, b):
    b, places = np.array(list(b)), np.arange(len(b) + 1)
    row = places
    for i, letter in enumerate(a, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (b != letter))
        row = np.minimum.accumulate(np.concatenate([[i], best]) - places) + places
    return row[-1]


def test_near_copies_are_grouped_as_by_edit_distances(spark):
    """Made-up texts, each with two copies in which five words are replaced."""
    texts = [prose(150) for _ in range(12)]
    for text in texts[:12] * 2:
        words = text.split()
        for i in RNG.sample(range(len(words)), 5):
            words[i] = prose(1)
        texts.append(" ".join(words))
    near = [[j for j in range(len(texts)) if edit_distance(texts[i], texts[j]) <= 0.1 * len(texts[i])] for i in range(len(texts))]
    assert all(len(some) == 3 for some in near)
    prints = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", edit_fingerprint("text").alias("fingerprint"))
    groups = {r["doc_id"]: r["group_id"] for r in group_by_edits(prints).collect()}
    # Walks are random: a few copies may be missed, but no other texts are grouped.
    assert all(groups[i] in some for i, some in enumerate(near))
    assert sum(groups[i] == min(some) for i, some in enumerate(near)) >= 0.95 * len(texts)


def test_insertions_near_the_start_of_a_long_text_change_few_notes():
    text = prose(15_000)
    for n in (30, 60):
        notes = edit_fingerprints([text, text[:50] + prose(n)[:n] + text[50:]])
        assert len(text) > 80_000 and (notes[0] == notes[1]).mean() > 0.9


def test_fingerprints_of_documents_without_an_id_or_with_the_same(spark):
    texts = [(None, prose(50)), (1, prose(60)), (1, prose(70)), (2, prose(80)), (None, prose(90))]
    path = new_output_dir(spark, "test-documents")
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    rows = document_fingerprints(spark, path).collect()
    assert sorted((r["doc_id"] or 0, r["n_chars"], r["group_id"] or 0) for r in rows) == sorted((i or 0, len(t), i or 0) for i, t in texts)


def test_edited_copies_take_the_start_of_the_next_document(spark, tmp_path):
    texts = {3: prose(40), 8: None, 9: "é😀" * 30, 11: "x", 20: prose(2), 21: prose(40), 35: prose(5_000)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for i, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        own, changed, following = edit_fingerprints([text, edited, other])
        row = found[i]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row["fingerprint"], row["edited_fingerprint"]) == (own.tobytes().hex(), changed.tobytes().hex())

        def alike(a, b):
            walks = sorted((x == y).mean() for x, y in zip(a.reshape(WALKS, -1), b.reshape(WALKS, -1), strict=True))
            return pytest.approx(sum(walks[-BEST:]) / BEST)

        assert row["near_edited"] == alike(own, changed) and row["near_next"] == alike(own, following)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_fingerprints(spark, f"{tmp_path}/none").count() == 0


def test_fingerprints_are_made_where_the_texts_meet_and_move_no_more(spark, tmp_path):
    text = prose(200)
    texts = [(5, text), (7, prose(90)), (7, text), (9, text[:-1]), (None, text), (12, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_fingerprints(spark, str(tmp_path))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan.split("fingerprints_with_edited_copy")[0]
    assert sorted((r["doc_id"] or 0, r["n_chars"], r["group_id"]) for r in found.collect()) == sorted((i or 0, len(t or ""), 5 if t and t[:50] == text[:50] else i) for i, t in texts)


def test_archives_round_trip(spark):
    rows = [(1, "http://www.a.example/x", "<p>é</p>"), (2, "http://b.a.example", "<p>é</p>"), (3, None, None), (4, "bad://[", ""), (5, "http://c.example/", "WARC/1.1\r\n\r\nx\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds("page_id"))
    path = new_output_dir(spark, "test-archives")
    write_archives(pages, path)
    found = {r["capture_id"]: r for r in read_index(spark, path).collect()}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert found[i]["payload_bytes"] == len(payload)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 8])
def test_loser_tree_merges_runs(n):
    rows = [[(RNG.choice("abc"), str(RNG.randint(0, 9)), i) for i in range(RNG.randint(0, 12))] for _ in range(n)]
    assert list(merge_runs([sorted(r) for r in rows])) == sorted(x for r in rows for x in r)


def test_mixture():
    assert mixture_targets([10, 10, 80], [1, 1, 1]) == [30.0, 30.0, 40.0]
    assert mixture_targets([0, 0], [1, 2]) == [0.0, 0.0]


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, RNG.randint(0, 500), RNG.choice(["a", "b", None])) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, size long, source string")
    mixed = mix_sources(frame).cache()
    sums = mixed.groupBy("target").agg(F.sum(F.col("copies") * F.col("size"))).collect()
    assert len(sums) == 3 and all(abs(taken / target - 1) < 0.02 for target, taken in sums)
    assert sorted(mixed.collect()) == sorted(mix_sources(frame.repartition(7)).collect())
    assert mix_sources(frame.limit(0)).count() == 0


def test_segments_are_those_of_the_definition():
    scores = {0: 4.0, 3: 3.0, 4: 1.0, 12: 5.0}
    found = maximal_segments(sorted(scores.items()), -1.0)
    assert found == [(0, 4, 6.0), (12, 12, 5.0)]


@pytest.mark.parametrize("gap", [-1.0, -0.25])
def test_segments_as_by_comparing_all_ranges(gap):
    """A maximal segment is the best range of what the better ones leave, again and again."""
    draw = random.Random(8)

    def best_ranges(scores, first):
        ranges = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        total, _, a, b = max(ranges, default=(0, 0, 0, 0))
        if total <= 0:
            return []
        return [*best_ranges(scores[:a], first), (first + a, first + b - 1, total), *best_ranges(scores[b:], first + b)]

    for _ in range(60):
        scores = {i: draw.randint(1, 4000) / 1024 for i in range(24) if draw.random() < 0.3}
        assert maximal_segments(sorted(scores.items()), gap) == best_ranges([scores.get(i, gap) for i in range(24)], 0)


def test_a_toxic_word_that_few_examples_have_is_found(spark):
    """Made-up examples: a tenth is toxic; one of those in 250 has the word, and no clean one."""
    rows = [(i, ("snarkel " if i % 2500 == 1 else "grob " if i % 10 == 1 else "") + prose(20), int(i % 10 == 1)) for i in range(20_000)]
    rows += [(i, None, 0) for i in (20_000, 20_000)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    texts = spark.createDataFrame([(0, prose(20)), (1, prose(9) + " snarkel " + prose(9)), (2, None), (3, prose(100_000))], "doc_id long, text string")
    judged = {r[0]: r[1] for r in texts.select("doc_id", model.judged("text")).collect()}
    assert judged[1]["score"] > 0.5 > max(judged[i]["score"] for i in (0, 2, 3))
    assert not judged[0]["passages"] and texts.limit(0).select(model.judged("text")).count() == 0


def test_classifiers_on_held_out_texts(spark):
    rows = []
    for i in range(400):
        text, other = prose(80), i % 2
        rows.append((i, text.upper() + "!!" if other else text, "grob " + text if other else text, prose(40, "klmnopqr") if other else text, other))
    rows += [(400, None, None, None, 0), (401, "", "", "123", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, loud string, rude string, text string, label int").withColumn("lang", F.when(F.col("label") == 1, "x").otherwise("y"))
    frame = frame.withColumn("statistics", quality_statistics("loud"))
    learned = frame.where("doc_id % 3 > 0 and doc_id < 400")
    quality, toxic, languages = fit_quality(learned), fit_toxicity(learned, text="rude"), fit_languages(learned)
    scored = frame.select("doc_id", "label", "lang", quality.score("statistics"), toxic.judged("rude")["score"], languages.language(F.col("text"))["lang"]).collect()
    for doc, label, lang, good, rude, told in scored:
        assert 0 <= good <= 1 and 0 <= rude <= 1
        if doc >= 400:
            assert told == "und"
        elif doc % 3 == 0:
            assert (good > 0.5, rude > 0.5, told) == (label == 1, label == 1, lang)
    empty = fit_quality(learned.limit(0))
    assert np.allclose(empty.values, 0.5) and fit_languages(learned.limit(0)).languages == ()


def test_pages_with_huge_ids_are_archived(spark, tmp_path):
    pages = [(2**62, "http://a.example/", "x"), (5, "http://a.example/", "x"), (7, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archived_pages(spark, str(tmp_path)).collect()}
    assert found == {2**62: (1, "revisit", 5), 5: (1, "response", None), 7: (0, "response", None)}
