"""Collocations against counts by brute force, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from releval.llm import collocations as co


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def brute_force(rows, least, top, most_words=4):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, most_words + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        several, inside = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, Counter()
        for p, a in several.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        scored = []
        for p, a in several.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_texts():
    draw = random.Random(5)
    words = ["a", "b", "New", "york", "city", "é", "😀", "x\x85y", "The", "of"] + [f"w{i}" for i in range(30)]
    weights = [9, 8, 7, 7, 5, 3, 2, 1, 9, 9] + [1] * 30
    texts = []
    for i in range(400):
        text = "".join(w + draw.choice(["  ", " ", " ", " ", "\t", ", ", ".\n", "\r\n"]) for w in draw.choices(words, weights, k=draw.choice([0, 1, 2, 3, 40, 90])))
        texts.append((draw.choice(["en", "en", "de", None, ""]), text))
    shared = "new york city is far, " * 40
    return texts + [("en", shared + t) for _, t in texts[:50]] + [("en", None), (None, "..., ;"), ("de", "same " * 5000)]


@pytest.mark.parametrize("chunk_words", [3, 32])
def test_equals_brute_force(spark, monkeypatch, chunk_words):
    monkeypatch.setattr(co, "CHUNK_WORDS", chunk_words)
    rows = made_up_texts()
    docs = spark.createDataFrame([(lang, text, 1, 2) for lang, text in rows], "lang string, text string, n int, rank int").repartition(3)
    for top in (2000, 5):
        found = sorted(map(tuple, co.mine_collocations(docs, least=5, top=top).collect()))
        assert found == brute_force(rows, 5, top)


def test_copies_are_parsed_once(spark):
    text = " ".join(f"w{i % 97}" for i in range(3000))
    docs = spark.createDataFrame([("en", text)] * 30 + [("en", "before " + text)] * 5, "lang string, text string")
    rows = co.parse_chunks(docs, 3).collect()
    assert sum(r["starts"] * r["times"] for r in rows) == 35 * 3000 + 5
    assert sum(r["starts"] for r in rows) < 2 * 3000


def test_full_bitmap_only_costs_time(spark, monkeypatch):
    docs = spark.createDataFrame([r for r in made_up_texts() if r[0]], "lang string, text string")
    expected = sorted(map(tuple, co.mine_collocations(docs, least=5).collect()))
    monkeypatch.setattr(co, "in_bitmap", lambda hashes, bitmap: hashes == hashes)
    assert sorted(map(tuple, co.mine_collocations(docs, least=5).collect())) == expected != []


def test_no_texts(spark):
    assert co.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    n = 2**62
    phrases = spark.createDataFrame([("en", "a", 1, n + 1), ("en", "b", 1, n), ("en", "a b", 2, n - 1)], "lang string, phrase string, length int, times long")
    assert [tuple(r) for r in co.score_phrases(phrases).collect()] == [("en", "a b", n - 1, n + 1, n, 2_000_000 * (n - 1) // (2 * n + 1))]
