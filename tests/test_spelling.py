"""Spelling groups against a comparison of all pairs."""

import random
import re

import pytest

from releval.jobs import sampling as jobs
from releval.operators.spelling import better_spellings, merge_spellings, spelling_groups
from releval.operators.terms import term_frequencies
from releval.operators.requests import search_queries
from releval.sources.tables import scan_search_requests
from tests.conftest import data_dir


def neighbours(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def brute_force(freqs):
    order = sorted(freqs, key=lambda t: (-freqs[t], t))
    place = {t: i for i, t in enumerate(order)}
    eligible = [t for t in order if len(t) >= 5 and not any("0" <= c <= "9" for c in t)]
    by_length = {n: [t for t in eligible if len(t) == n] for n in {len(t) for t in eligible}}
    better = {}
    for t in eligible:
        near = [place[u] for n in (-1, 0, 1) for u in by_length.get(len(t) + n, ()) if place[u] < place[t] and neighbours(t, u)]
        better[t] = order[min(near)] if near else t
    spelling = {}
    for t in order:
        end = t
        while better.get(end, end) != end:
            end = better[end]
        spelling[t] = end
    group = {}
    for t, s in spelling.items():
        group[s] = group.get(s, 0) + freqs[t]
    return sorted((t, freqs[t], s, group[s]) for t, s in spelling.items())


def test_made_up_terms(spark):
    draw = random.Random(4)
    terms = {"lighthouse": 90, "lighthose": 4, "lighthoses": 1, "lghthose": 2, "aaaaa": 3, "aaaa": 9, "aaaaaa": 3, "cats1": 5, "cats2": 6, "😀😀😀😀a": 1, "😀😀😀😀b": 1, "": 7}
    for _ in range(600):
        terms["".join(draw.choices("abc", k=draw.choice([4, 5, 6, 7, 9])))] = draw.randrange(6)
    stats = spark.createDataFrame(list(terms.items()), "term string, freq long").repartition(3)
    found = sorted(map(tuple, spelling_groups(stats).collect()))
    assert found == brute_force(terms)
    assert ("lghthose", 2, "lighthouse", 97) in found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_terms_of_the_log(spark, scale):
    d = data_dir(scale)
    freqs = {r["term"]: r["freq"] for r in term_frequencies(search_queries(scan_search_requests(spark, d))).collect()}
    assert sorted(map(tuple, jobs.term_spelling_groups(spark, d).collect())) == brute_force(freqs)


def test_tasks_grow_in_number_with_the_terms(spark):
    # made-up terms, many of them neighbours
    draw = random.Random(5)
    terms = {"".join(draw.choices("abcd", k=8)): draw.randrange(9) for _ in range(2000)}
    stats = spark.createDataFrame(list(terms.items()), "term string, freq long")
    whole = sorted(map(tuple, better_spellings(stats).collect()))
    assert sorted(map(tuple, better_spellings(stats, task_bytes=100_000).collect())) == whole
    plans = [better_spellings(some, task_bytes=100_000)._jdf.queryExecution().toString() for some in (stats.limit(500), stats)]
    few, many = (int(re.search(r"hashpartitioning\(left#\d+, (\d+)\), REPARTITION_BY_NUM", plan)[1]) for plan in plans)
    assert 3 * few < many


def test_no_terms(spark):
    assert spelling_groups(spark.createDataFrame([], "term string, freq long")).count() == 0


def test_a_sample_has_one_spelling_of_a_search(spark):
    # made-up statistics
    stats = [("lighthouse", 9, ["de", "en"]), ("lighthose", 2, ["en", "fr"]), ("harbour", 3, []), ("cat", 1, ["en"])]
    merged = merge_spellings(spark.createDataFrame(stats, "term string, freq long, langs array<string>")).collect()
    assert sorted(map(tuple, merged)) == [("cat", 1, ["en"]), ("harbour", 3, []), ("lighthouse", 11, ["de", "en", "fr"])]
