"""Physical-plan properties that keep the jobs fast at scale."""

import re

import pytest

from releval.jobs import entities as entity_jobs
from releval.jobs import logs as log_jobs
from releval.jobs import responses as response_jobs
from releval.jobs import sampling as sampling_jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    """The formatted physical plan, with full scan details."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_validity_filters_reach_the_scan_and_prune_hits(spark):
    plan = plan_of(log_jobs.term_stats(spark, data_dir("sf0.01")))
    assert "EqualTo(database,commonswiki)" in plan and "EqualTo(source,web)" in plan
    read = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert "page_title" not in read and "geocoded_data" not in read and "identity" not in read


def test_log_rows_meet_plain_hash_aggregates(spark):
    plan = plan_of(log_jobs.term_stats(spark, data_dir("sf0.01")))
    tree = plan.split("\n\n", 1)[0]
    aggregates = re.findall(r"(\w*Aggregate)", tree)  # from the result down to the scan
    assert aggregates[-2:] == ["HashAggregate", "HashAggregate"]
    assert re.search(r"HashAggregate", tree.rsplit("Exchange", 1)[1])


def test_top_terms_limit_each_language_before_shuffle(spark):
    plan = optimized(log_jobs.top_terms_per_language(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
    tree = plan_of(log_jobs.top_terms_per_language(spark, data_dir("sf0.01"))).split("\n\n", 1)[0]
    last_exchange = tree.rsplit("Exchange", 1)[1]
    assert "WindowGroupLimit" in tree.split("Exchange", 1)[0]
    assert "WindowGroupLimit" in tree.split("Exchange")[1]
    assert last_exchange


def test_weighted_sample_is_a_top_n_not_a_full_sort(spark):
    plan = plan_of(sampling_jobs.weighted_term_sample(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [
    log_jobs.term_stats, log_jobs.ranked_terms, sampling_jobs.sampled_search_queries,
    response_jobs.response_status, response_jobs.hit_sample, entity_jobs.claim_rank_counts,
    entity_jobs.judgments_snapshot_diff,
])
def test_no_python_in_jvm_jobs(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_each_answer_is_parsed_at_most_twice(spark):
    plan = plan_of(response_jobs.hit_sample(spark, data_dir("sf0.001")))
    details = plan.split("\n\n", 1)[1]
    assert details.count("parseJson") <= 2
