"""Jobs over the recorded answers of the search service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releval.operators import requests as rq
from releval.operators import responses as rs
from releval.operators.ids import assign_row_ids
from releval.operators import terms as tm
from releval.operators.blocklist import blocklist_words
from releval.plans import calls
from releval.plans import candidates as cand
from releval.session import new_output_dir
from releval.sources.csv import read_candidates_csv, write_candidates_csv
from releval.sources.tables import read_blocklist, read_table, scan_search_requests, scan_search_responses

K, TOP, SEED = rs.K, rs.TOP, rs.SEED


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.classify_responses(scan_search_responses(spark, data_dir), top=TOP)


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and hit count of every distinct recorded call.  Copies of a
    call classify alike, so only the small result columns are deduplicated."""
    return _classified(spark, data_dir).select("response_id", "status", "n_hits").distinct()


def parsed_response_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hit of every answer that holds a hit array, any status."""
    c = _classified(spark, data_dir)
    return rs.explode_hits(c.select("response_id", "hits")).distinct()


def top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``TOP`` hits of each usable answer."""
    ok = rs.usable_hits(_classified(spark, data_dir)).select("response_id", "hits")
    return rs.explode_hits(rs.limit_top_hits(ok, TOP)).distinct()


def hit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to K of the first TOP hits of each usable answer, drawn uniformly
    and reproducibly."""
    ok = rs.usable_hits(_classified(spark, data_dir)).select(
        "response_id", "term", "language", "hits"
    )
    return rs.sample_hits(ok, k=K, top=TOP, seed=SEED).distinct()


def _latest_classified(spark: SparkSession, data_dir: str, extra=None) -> DataFrame:
    c = _classified(spark, data_dir)
    cols = ["response_id", "fetched_at", "status", "n_hits"]
    if extra is not None:
        c = c.withColumn("sampled", extra)
        cols.append("sampled")
    return rs.latest_responses(c, cols)


def candidates_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered candidate rows from the latest usable answer of each
    (term, language), as the candidates CSV holds them.  Hits are sampled
    inside each answer before the latest answer is chosen, so bodies never
    travel through a shuffle."""
    usable = F.when(F.col("status") == "ok", F.col("hits"))
    latest = _latest_classified(
        spark, data_dir, rs.sampled_hit_rows(usable, F.col("term"), K, TOP, SEED)
    ).where(F.col("status") == "ok")
    # One latest answer per pair and distinct response ids: the order is unique.
    searches = assign_row_ids(
        latest, order=["fetched_at", "response_id", "term", "language"], start=1, col="search_id",
        unique_order=True,
    )
    rows = searches.select(
        F.col("search_id").cast("int").alias("search_id"), "term", "language",
        F.explode("sampled").alias("h"),
    ).select("search_id", "term", "language", F.col("h.result").alias("result"), F.col("h.score").alias("score"))
    return assign_row_ids(
        rows, order=["search_id", F.col("score").desc(), F.col("result").asc()], start=1, col="line"
    )


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest answers per language and outcome."""
    latest = _latest_classified(spark, data_dir)
    return latest.groupBy("language", "status").agg(F.count(F.lit(1)).alias("n"))


def response_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit-list sizes of the latest answers, bucketed around K and TOP."""
    n = F.col("n_hits")
    counts = _latest_classified(spark, data_dir).agg(
        F.count(F.when(n == 0, True)).alias("b0"),
        F.count(F.when((n >= 1) & (n < K), True)).alias("b1"),
        F.count(F.when((n >= K) & (n <= TOP), True)).alias("b2"),
        F.count(F.when(n > TOP, True)).alias("b3"),
    )
    return counts.selectExpr(
        f"stack(4, '0', b0, '1-{K - 1}', b1, '{K}-{TOP}', b2, '{TOP + 1}+', b3) AS (bucket, n)"
    )


def replay_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (term, language) of the valid log answered from the
    recorded calls; the answers are stored before any reuse."""
    pairs = rq.search_queries(scan_search_requests(spark, data_dir)).select(
        "term", F.col("lang").alias("language")
    )
    answered = cand.replay_search_responses(pairs.distinct(), scan_search_responses(spark, data_dir))
    return answered.select("term", "language", "response_id", "http_status", "body")


def search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidates pipeline end to end, answering the sampled searches
    from the recorded calls, written as CSV and read back."""
    responses = scan_search_responses(spark, data_dir)
    candidates = cand.search_candidates(
        scan_search_requests(spark, data_dir),
        read_blocklist(spark, data_dir),
        n=cand.sp.N_SAMPLES,
        answer=lambda q: cand.replay_search_responses(q, responses),
    )
    path = new_output_dir(spark, "candidates")
    write_candidates_csv(candidates, path)
    return read_candidates_csv(spark, path)


def response_outcome_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, language) pairs the service was called for more than once:
    how many distinct calls and outcomes, the first and the latest outcome,
    and whether they differ.  Shows how stable recorded answers are before
    one is replayed in their place."""
    calls = _classified(spark, data_dir).select(
        "term", "language", "response_id", "fetched_at", "status"
    ).distinct()
    order = F.struct("fetched_at", "response_id")
    return (
        calls.groupBy("term", "language")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.countDistinct("status").alias("n_outcomes"),
            F.min_by("status", order).alias("first_status"),
            F.max_by("status", order).alias("latest_status"),
        )
        .where(F.col("n_calls") >= 2)
        .withColumn("changed", F.col("first_status") != F.col("latest_status"))
    )


def fetch_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and body of one search call for every sampled (term, language).

    The calls are made as on the live service, but a recording of it answers them.
    Calls that it lacks have neither status nor body.
    """
    stats = tm.term_stats(rq.search_queries(scan_search_requests(spark, data_dir)))
    sample = cand.sample_search_queries(stats, blocklist_words(read_blocklist(spark, data_dir)), seed=SEED).checkpoint()
    recording = calls.recorded_transport(read_table(spark, data_dir, "service_answers"), rs.build_search_params(sample, top=TOP))
    return calls.fetch_search_responses(sample, recording, top=TOP).select("term", "language", "draw_rank", "http_status", "body")
