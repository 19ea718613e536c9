import pytest
from pyspark.sql import functions as F

from releval.functions.json import decode_json_string
from releval.operators import responses as rs
from tests.conftest import data_dir

EXACT = [
    "response_status", "parsed_response_hits", "top_hits", "hit_sample",
    "candidates_from_responses", "response_status_summary", "response_hit_counts",
    "replay_search_responses", "response_outcome_changes",
]


def _body(hits):
    import json
    return json.dumps({"__main__": {"result": {"hits": {"hits": hits}}}})


def test_classification_order(spark):
    good = [{"_source": {"title": "File:a.jpg"}, "_score": 1.5}]
    # Answers made up for the test, most of them deliberately malformed.
    rows = [
        (1, 404, _body(good)),
        (2, 200, ""),
        (3, 200, "[1]"),
        (4, 200, _body(None)),
        (5, 200, _body([{"_score": 2}])),
        (6, 200, _body({"x": 1})),
        (7, 200, _body([])),
        (8, None, None),
        (9, 200, _body(good)),
        (10, 200, "<html>"),
        (11, 200, _body(good) + " junk"),
        (12, 200, _body(good) + _body(good)),
        (13, 200, _body(good) + ", 1"),
        (14, 200, _body(good)[:-1] + ', "a": 1, "a": 2}'),
        (15, 200, " " + _body(good) + "\n"),
        (16, 200, _body(good) + "] junk"),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, http_status int, body string")
    got = {r.response_id: (r.status, r.n_hits) for r in rs.classify_responses(df).collect()}
    assert got == {
        1: ("http_error", None), 2: ("invalid_json", None), 3: ("missing_keys", None),
        4: ("no_results", 0), 5: ("malformed_hit", 1), 6: ("missing_keys", None),
        7: ("no_results", 0), 8: ("http_error", None), 9: ("ok", 1), 10: ("invalid_json", None),
        11: ("invalid_json", None), 12: ("invalid_json", None), 13: ("invalid_json", None),
        14: ("ok", 1), 15: ("ok", 1), 16: ("invalid_json", None),
    }


def test_json_strings_are_decoded_only_when_whole(spark):
    stored = ['"a.jpg"', '"a.jpg" (old)', '"b \\"c\\".jpg"', "a.jpg", "7", None]
    df = spark.createDataFrame([(s,) for s in stored], "value string")
    got = [r[0] for r in df.select(decode_json_string(F.col("value"))).collect()]
    assert got == ["a.jpg", '"a.jpg" (old)', 'b "c".jpg', "a.jpg", "7", None]


@pytest.mark.parametrize("n", [1, 12, 13, 60])
def test_hit_sample_sizes_and_pool(spark, n):
    hits = [{"_source": {"title": f"File:{i}.jpg"}, "_score": float(100 - i)} for i in range(n)]
    df = spark.createDataFrame([(1, "cat", "en", 200, _body(hits))],
                               "response_id bigint, term string, language string, http_status int, body string")
    ok = rs.classify_responses(df)
    rows = rs.sample_hits(ok).collect()
    assert len(rows) == min(n, 12)
    assert all(r.pos < 50 for r in rows)
    assert len({r.pos for r in rows}) == len(rows)
    # the same input in more partitions samples the same hits
    again = rs.sample_hits(rs.classify_responses(df.repartition(3))).collect()
    assert sorted(rows) == sorted(again)


def test_latest_response_prefers_later_fetch_then_larger_id(spark):
    from datetime import datetime
    rows = [(1, "a", "en", datetime(2022, 1, 1), "x"), (2, "a", "en", datetime(2022, 1, 2), "y"),
            (3, "a", "en", datetime(2022, 1, 2), "z"), (4, "A", "en", datetime(2022, 1, 3), "w")]
    df = spark.createDataFrame(rows, "response_id bigint, term string, language string, fetched_at timestamp, body string")
    got = {(r.term, r.response_id) for r in rs.latest_responses(df, ["response_id", "body"]).collect()}
    assert got == {("a", 3), ("A", 4)}


def test_search_params_map(spark):
    df = spark.createDataFrame([("cat", "de")], "term string, language string")
    params = rs.build_search_params(df).select("params").first()[0]
    assert params == {"search": "cat", "uselang": "de", "limit": "50",
                      "mediasearch_synonyms": "1", "cirrusDumpResult": "1", "ns6": "1"}
