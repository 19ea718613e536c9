"""Jobs that sample search terms for people to rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releval.jobs.responses import candidates_from_responses
from releval.operators import blocklist as bl
from releval.operators import requests as rq
from releval.operators import sampling as sp
from releval.operators import terms as tm
from releval.operators.content import learn_content_filter
from releval.operators.responses import build_search_params
from releval.operators.spelling import spelling_groups
from releval.plans.samples import SAMPLES, sample_periods, store_daily_samples
from releval.session import new_output_dir
from releval.sources.tables import read_blocklist, read_table, scan_search_requests

N = sp.N_SAMPLES
SEED = sp.SEED
TOP = 50


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.term_stats(rq.search_queries(scan_search_requests(spark, data_dir)))


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.blocklist_words(read_blocklist(spark, data_dir))


def weighted_term_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """n terms drawn without replacement, proportionally to frequency."""
    return sp.weighted_sample(_stats(spark, data_dir), n=N, seed=SEED).select(
        "term", "freq", "langs", "draw_rank"
    )


def blocked_terms_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term statistics without the terms that contain a blocklisted word."""
    return bl.drop_blocked_terms(_stats(spark, data_dir), _words(spark, data_dir)).select(
        "term", "freq", "langs"
    )


def blocklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms and requests each blocklist word removes."""
    return bl.blocklist_hits(_stats(spark, data_dir), _words(spark, data_dir))


def sampled_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted sample, then the blocklist (no refill), then one language
    per term: the query side of candidate building."""
    sample = sp.weighted_sample(_stats(spark, data_dir), n=N, seed=SEED)
    kept = bl.drop_blocked_terms(sample, _words(spark, data_dir))
    return sp.pick_language(kept, seed=SEED).select("term", "freq", "language", "draw_rank")


def weighted_sample_after_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """n unblocked terms: the blocklist applies before drawing, so the
    sample is refilled up to n."""
    kept = bl.drop_blocked_terms(_stats(spark, data_dir), _words(spark, data_dir))
    return sp.weighted_sample(kept, n=N, seed=SEED).select("term", "freq", "draw_rank")


def language_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """One language per term, uniform over its distinct languages."""
    return sp.pick_language(_stats(spark, data_dir), seed=SEED).select("term", "language")


def search_request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters of the search call for each term and its picked language."""
    picked = sp.pick_language(_stats(spark, data_dir), seed=SEED)
    return build_search_params(picked, top=TOP).select("term", "language", "params")


def head_tail_term_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular and rare terms sampled separately, half of n each."""
    return sp.head_tail_sample(_stats(spark, data_dir), n=N, threshold=50, seed=SEED).select(
        "term", "freq", "stratum", "draw_rank"
    )


def term_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that differ by one typing error, under their most frequent spelling."""
    return spelling_groups(tm.term_frequencies(rq.search_queries(scan_search_requests(spark, data_dir))))


def weekly_term_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """A traffic-weighted sample of terms for each week, from stored daily samples."""
    path = new_output_dir(spark, "daily_term_samples")
    store_daily_samples(rq.search_queries(scan_search_requests(spark, data_dir), keep=["request_id", "dt"]), path, N, SEED)
    days = spark.read.schema(SAMPLES).parquet(path)
    week = F.to_date(F.date_trunc("week", "day"))
    return sample_periods(days, week, N).withColumnRenamed("period", "week")


def learned_content_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled search terms and the result images that a filter learned from people's
    labels does not find to be unwanted, each with the chance that it is."""
    content = learn_content_filter(read_table(spark, data_dir, "content_labels"))
    terms = sampled_search_queries(spark, data_dir).select(F.lit("term").alias("kind"), F.col("term").alias("text"))
    images = candidates_from_responses(spark, data_dir).select(F.lit("image").alias("kind"), F.col("result").alias("text")).distinct()
    return content.keep_wanted(terms.unionByName(images), "text")
