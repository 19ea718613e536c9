"""Hand-written edge cases of the request-log filters and term counts."""

from releval.operators import requests as rq
from releval.operators import terms as tm
from releval.sources import schemas


def _row(rid, params, ip="10.0.0.1", referer="https://example.org/w/index.php", hits=(), database="commonswiki",
         source="web"):
    headers = None if referer is None else {"referer": referer}
    hit_list = None if hits is None else [("File:a.jpg", 1, 1.0) for _ in hits]
    return (rid, None, None, database, source, None, params, ("GET", ip, True, headers), hit_list, None, {})


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.SEARCH_REQUESTS)


def test_validity_tests_only_for_null(spark):
    rows = [
        _row("empty hits", {"uselang": "en", "search": "a"}, hits=()),
        _row("empty lang", {"uselang": "", "search": "a"}),
        _row("no lang key", {"search": "a"}),
        _row("null hits", {"uselang": "en"}, hits=None),
        _row("api", {"uselang": "en"}, source="api"),
    ]
    kept = {r.request_id for r in rq.filter_valid_requests(_log(spark, rows)).collect()}
    assert kept == {"empty hits", "empty lang"}


def test_title_and_referer_are_case_sensitive_substrings(spark):
    rows = [
        _row("lower title", {"uselang": "en", "title": "special:search"}),
        _row("sub page", {"uselang": "en", "title": "Special:Search/x"}),
        _row("media", {"uselang": "en", "title": "Special:MediaSearch"}),
        _row("no referer", {"uselang": "en", "title": "Special:Search"}, referer=None),
        _row("upper referer", {"uselang": "en", "title": "Special:Search"}, referer="https://x/W/INDEX.PHP"),
    ]
    kept = {r.request_id for r in rq.valid_search_requests(_log(spark, rows)).collect()}
    assert kept == {"sub page", "media"}


def test_frequency_counts_requests_with_an_ip(spark):
    page = {"uselang": "en", "title": "Special:Search"}
    rows = [
        _row("1", {**page, "search": "Cat"}), _row("2", {**page, "search": " cat"}),
        _row("3", {**page, "search": "cat\t"}), _row("4", {**page, "search": "CAT"}, ip=None),
        _row("5", {**page, "search": "dog"}, ip=None), _row("6", page),
    ]
    freqs = dict(tm.term_frequencies(rq.search_queries(_log(spark, rows))).collect())
    assert freqs == {"cat": 3, "dog": 0}
