"""Jobs over the raw search-request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releval.functions.text import normalize_term
from releval.operators import requests as rq
from releval.operators import terms as tm
from releval.operators.sessions import reformulations
from releval.sources.tables import scan_search_requests


def _queries(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return rq.search_queries(scan_search_requests(spark, data_dir), keep)


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the wiki's web traffic with parameters, hits and a language."""
    return rq.filter_valid_requests(scan_search_requests(spark, data_dir))


def search_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose title parameter names a search special page."""
    return rq.filter_search_pages(scan_search_requests(spark, data_dir))


def index_php_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows referred by the wiki's index.php entry page."""
    return rq.filter_referrer(scan_search_requests(spark, data_dir))


def query_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw search text, client IP and language of each valid request."""
    return rq.project_query_fields(rq.valid_search_requests(scan_search_requests(spark, data_dir)))


def normalized_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request id and normalized search text of each valid request."""
    valid = rq.valid_search_requests(scan_search_requests(spark, data_dir))
    return valid.select("request_id", normalize_term(F.col("params")["search"]).alias("term"))


def request_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each validity filter, counted in one pass."""
    log = scan_search_requests(spark, data_dir)
    valid = rq.is_valid_request()
    page = valid & rq.is_search_page()
    ref = page & rq.has_referer()
    counts = log.agg(
        F.count(F.lit(1)).alias("n0"),
        F.count(F.when(valid, True)).alias("n1"),
        F.count(F.when(page, True)).alias("n2"),
        F.count(F.when(ref, True)).alias("n3"),
    )
    return counts.selectExpr(
        "stack(4, 0, 'all', n0, 1, 'valid', n1, 2, 'search_page', n2, 3, 'referer', n3)"
        " AS (step, name, n)"
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized term, the valid requests that carry a client IP
    (requests, not distinct IPs): the sampling weight.
    """
    return tm.term_frequencies(_queries(spark, data_dir))


def term_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized term, its distinct interface languages, sorted by code
    point.
    """
    return tm.term_languages(_queries(spark, data_dir))


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized term, its IP-carrying request count and sorted distinct
    languages, in one aggregation; no IP leaves it.
    """
    return tm.term_stats(_queries(spark, data_dir))


def ranked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms ranked 1..N from most to least frequent."""
    return tm.sort_terms_by_frequency(tm.term_frequencies(_queries(spark, data_dir))).select(
        "term", "freq", "rank"
    )


def top_terms_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most searched normalized terms of each interface language."""
    return tm.top_terms_per_language(_queries(spark, data_dir), top=10)


def term_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct raw spellings merge into each normalized term, and its
    row count.
    """
    return tm.term_variants(_queries(spark, data_dir))


def term_stats_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and IP-carrying requests per (normalized term, interface
    language).
    """
    return tm.term_stats_by_language(_queries(spark, data_dir))


def distinct_clients_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct client IPs per normalized term, next to its IP-carrying
    request count.
    """
    return tm.distinct_clients(_queries(spark, data_dir))


def approx_distinct_clients_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct client IPs per normalized term (about
    2% relative error), cheap at full log scale.
    """
    return tm.approx_distinct_clients(_queries(spark, data_dir))


def approx_term_frequency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of term frequency, to
    choose the split between popular and rare terms.
    """
    return tm.frequency_quantiles(tm.term_frequencies(_queries(spark, data_dir)))


def daily_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day and normalized term, requests and distinct clients, to
    follow trending searches.
    """
    q = _queries(spark, data_dir, keep=[tm.utc_day("dt").alias("day")])
    return tm.daily_term_frequencies(q)


def late_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of log rows per event day, to size streaming lateness."""
    log = scan_search_requests(spark, data_dir)
    delay = (F.unix_micros("ingested") - F.unix_micros("dt")) / F.lit(1e6)
    return (
        log.select(tm.utc_day("dt").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay") > 3600, True)).alias("n_late_1h"),
            F.count(F.when(F.col("delay") > 86400, True)).alias("n_late_1d"),
            F.max("delay").cast("double").alias("max_delay_s"),
        )
    )


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people search for next, and how many of them found something only then."""
    kept = ["request_id", "ingested", "dt", "identity", (F.size("hits.page_id") > 0).alias("found")]
    searches = rq.search_queries(scan_search_requests(spark, data_dir), keep=kept).where("term <> '' AND identity IS NOT NULL")
    columns = ["identity", "dt", "term", "found"]
    first = searches.groupBy("request_id").agg(F.min_by(F.struct(*columns), "ingested").alias("s"))
    return reformulations(first.select("request_id", "s.*"))
