"""The log of search calls."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import PythonException

from releval.jobs import responses as jobs
from releval.plans import calls
from tests.conftest import data_dir
from tests.sql_compare import duck


class CountedService:
    """Made up for the test: writes a file for every call and dies at one of them, once."""

    def __init__(self, folder, dies_at=None):
        self.folder, self.dies_at = folder, dies_at

    def __call__(self, params):
        number = len(os.listdir(self.folder))
        with open(os.path.join(self.folder, str(number)), "w") as f:
            f.write(params["search"])
        if number == self.dies_at:
            raise RuntimeError("made up for the test")
        return 200, f"answer to {params['search']}"

    def made(self):
        return Counter(open(os.path.join(self.folder, f)).read() for f in os.listdir(self.folder))


def queries(spark, n):
    return spark.createDataFrame([(f"t{i % (n - 5)}", "en", i) for i in range(n)], "term string, language string, draw_rank int")


def test_a_failed_run_goes_on_without_repeating_stored_calls(spark):
    log, folder = os.path.join(tempfile.mkdtemp(prefix="calls-"), "log"), tempfile.mkdtemp(prefix="service-")
    asked = queries(spark, 65)
    with pytest.raises(PythonException, match="made up"):
        calls.fetch_search_responses(asked, CountedService(folder, dies_at=47), log=log, stored_at_once=10)
    stored = {r["body"].removeprefix("answer to ") for r in calls.read_calls(spark, log).collect()}
    assert 20 < len(stored) < 47
    service = CountedService(folder)
    answered = calls.fetch_search_responses(asked, service, log=log, stored_at_once=10).collect()
    assert {(r["draw_rank"], r["body"]) for r in answered} == {(i, f"answer to t{i % 60}") for i in range(65)}
    made = service.made()
    assert set(made) == {f"t{i}" for i in range(60)} and all(made[term] == 1 for term in stored)
    assert sum(made.values()) <= 60 + 47 - len(stored) + 1
    calls.fetch_search_responses(asked, service, log=log).collect()
    assert service.made() == made


def test_parameters_match_in_any_order_and_exactly(spark):
    recorded = [(1, {"search": "a", "limit": "50"}, 200, "old"), (3, {"limit": "50", "search": "a"}, 200, "new"), (4, {"limit": "50", "search": "a", "offset": "1"}, 200, "other"), (5, {"search": None}, 500, None)]
    answers = spark.createDataFrame(recorded, "answer_id long, params map<string,string>, http_status int, body string")
    asked = spark.createDataFrame([({"limit": "50", "search": "a"},), ({"search": None},), ({"search": "b"},)], "params map<string,string>")
    service = calls.recorded_transport(answers, asked)
    assert [service({"search": "a", "limit": "50"}), service({"search": None}), service({"search": "b"})] == [(200, "new"), (500, None), (None, None)]
    assert len(service.answers) == 2


def test_sampled_searches_are_answered_from_the_recording(spark):
    d = data_dir("sf0.01")
    rows = jobs.fetch_search_responses(spark, d).collect()
    sample = duck(d).sql("SELECT params['search'], params['uselang'], http_status, body FROM service_answers WHERE cardinality(params) = 6 AND params['limit'] = '50' AND params['cirrusDumpResult'] = '1' AND params['ns6'] = '1' AND params['mediasearch_synonyms'] = '1' ORDER BY answer_id").fetchall()
    latest = {tuple(r[:2]): r[2:] for r in sample}
    assert len(rows) == len({(r["term"], r["language"]) for r in rows}) > 100
    assert sum(r["body"] is not None for r in rows) > 10
    assert all((r["http_status"], r["body"]) == latest.get((r["term"], r["language"]), (None, None)) for r in rows)
