import math

import pytest
from releval.operators import terms as tm
from tests.conftest import data_dir

EXACT = [
    "valid_requests", "search_page_requests", "index_php_referrals", "query_fields",
    "normalized_terms", "request_filter_funnel", "term_frequencies", "term_languages",
    "term_stats", "ranked_terms", "top_terms_per_language", "term_variants",
    "term_stats_by_language", "distinct_clients_per_term", "daily_term_frequencies",
    "late_request_report",
]


def test_client_estimates_of_rare_terms_are_exact(spark):
    queries = spark.range(100_000).selectExpr("concat('t', id DIV 2) AS term", "concat('10.0.', id) AS ip")
    alone = spark.createDataFrame([("no client", None)], "term string, ip string")
    found = tm.approx_distinct_clients(queries.unionByName(alone)).groupBy("n_clients_est").count().collect()
    assert dict(map(tuple, found)) == {2: 50_000, 0: 1}
