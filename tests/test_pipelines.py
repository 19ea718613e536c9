import json
import os
import tempfile
import uuid

import pytest

from releval.jobs import result_sql
from releval.jobs import responses as response_jobs
from releval.operators import ids
from releval.operators import responses as rs
from releval.plans import candidates as cand
from releval.plans.calls import fetch_search_responses
from releval.sources import schemas
from releval.sources.tables import read_blocklist, scan_search_requests, scan_search_responses
from tests.conftest import data_dir
from tests.sql_compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_search_candidates_match_sql(spark, scale):
    d = data_dir(scale)
    assert_same(response_jobs.search_candidates(spark, d), d, result_sql("search_candidates"))


class StubTransport:
    """Answers made up for the test: a body with three hits for terms
    starting with 'a', an HTTP error for 'b', and a connection error (no
    answer) otherwise."""

    def __call__(self, params):
        term = params["search"]
        if term.startswith("a"):
            hits = [{"_source": {"title": f"File:{term}-{i}.jpg"}, "_score": 10.0 - i} for i in range(3)]
            return 200, json.dumps({"__main__": {"result": {"hits": {"hits": hits}}}})
        if term.startswith("b"):
            return 503, ""
        return None, None


def test_live_fetch_path_with_stub_transport(spark):
    queries = spark.createDataFrame(
        [("apple", 5, "en", 1), ("banana", 4, "de", 2), ("cherry", 3, "fr", 3), ("avocado", 2, "en", 4)],
        "term string, freq bigint, language string, draw_rank int",
    )
    answered = fetch_search_responses(queries, StubTransport(), num_partitions=2)
    got = {r.term: (r.http_status, r.body is not None) for r in answered.collect()}
    assert got == {"apple": (200, True), "banana": (503, True), "cherry": (None, False), "avocado": (200, True)}
    out = cand.candidates_from_answers(answered).collect()
    assert {(r.search_id, r.term) for r in out} == {(1, "apple"), (2, "avocado")}
    assert len(out) == 6
    classified = {r.term: r.status for r in rs.classify_responses(answered).collect()}
    assert classified["cherry"] == "http_error" and classified["banana"] == "http_error"


def test_pipeline_with_failed_searches_only_keeps_schema(spark):
    d = data_dir("sf0.001")
    empty = cand.search_candidates(
        scan_search_requests(spark, d), read_blocklist(spark, d),
        answer=lambda q: fetch_search_responses(q, lambda p: (500, ""), num_partitions=1),
    )
    assert empty.count() == 0
    assert empty.schema.simpleString() == schemas.CANDIDATES.simpleString()


def test_replayed_answers_are_stored(spark):
    d = data_dir("sf0.001")
    q = spark.createDataFrame([("lighthouse", "en", 1)], "term string, language string, draw_rank int")
    answered = cand.replay_search_responses(q, scan_search_responses(spark, d))
    plan_text = answered._jdf.queryExecution().analyzed().toString()
    assert "LogicalRDD" in plan_text


def test_assign_row_ids_gapless_ordered_and_partition_independent(spark):
    rows = [(i % 17, f"k{i % 5}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string")
    for parts in (1, 7):
        got = ids.assign_row_ids(df.repartition(parts), order=["a", "b"], start=10).collect()
        assert sorted(r.id for r in got) == list(range(10, 510))
        by_id = [(r.a, r.b) for r in sorted(got, key=lambda r: r.id)]
        assert by_id == sorted(by_id)
    unordered = ids.assign_row_ids(df.repartition(5)).collect()
    assert sorted(r.id for r in unordered) == list(range(500))


def test_row_ids_spread_a_large_group_of_copies(spark):
    from pyspark.sql import functions as F

    # a third of the rows are copies of one row
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(-0.0)).otherwise(F.lit(float("nan"))).alias("x"),
    )
    out = ids.assign_row_ids(df, order=["k"], num_partitions=8)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 2 * 30000 / 8
    rows = out.collect()
    assert sorted(r.id for r in rows) == list(range(30000))
    assert sum(1 for r in rows if str(r.x) == "-0.0") == 10000


def test_a_transport_that_raises_gives_no_status(spark):
    def broken(params):
        raise ConnectionError("made up for the test")

    q = spark.createDataFrame([("apple", 1, "en", 1)], "term string, freq bigint, language string, draw_rank int")
    answered = fetch_search_responses(q, broken).collect()
    assert [(r.http_status, r.body) for r in answered] == [(None, None)]
