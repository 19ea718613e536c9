"""Jobs that judge the search service by people's ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from releval.operators import evaluation as ev
from releval.operators import responses as rs
from releval.plans.evaluation import write_evaluation_set
from releval.plans.judgments import SNAPSHOT
from releval.session import ensure_checkpoint_dir, new_output_dir
from releval.sources.tables import read_labeling_rows, read_table, scan_entity_snapshot, scan_search_responses


def _opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.result_opinions(read_labeling_rows(spark, data_dir), read_table(spark, data_dir, "rated_results"))


def search_result_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and average precision of the latest recorded answer to each
    (term, language), by the ratings of both labeling tables."""
    classified = rs.classify_responses(scan_search_responses(spark, data_dir))
    rankings = rs.latest_responses(classified.withColumn("titles", ev.result_titles(classified)), ["titles"])
    return ev.ranking_quality(rankings, _opinions(spark, data_dir))


def synonyms_search_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which results the service's synonyms add and lose per (term, language), and how
    many of them people rated good or bad."""
    classified = rs.classify_responses(ev.synonym_calls(read_table(spark, data_dir, "service_answers")))
    return ev.compare_synonyms(classified.withColumn("titles", ev.result_titles(classified)), _opinions(spark, data_dir))


def synonyms_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision with and without the service's synonyms, per language and overall, with
    an interval for the difference."""
    classified = rs.classify_responses(ev.synonym_calls(read_table(spark, data_dir, "service_answers")))
    searches = ev.search_precision(classified.withColumn("titles", ev.result_titles(classified)), _opinions(spark, data_dir))
    ensure_checkpoint_dir(spark)
    return ev.mean_difference(searches.checkpoint())


def evaluation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated results from people's ratings and editors' judgments together, as written."""
    columns = ["term", "language", "result", "rating"]
    ratings = read_labeling_rows(spark, data_dir).select(columns).unionByName(read_table(spark, data_dir, "rated_results").select(columns))
    return write_evaluation_set(ratings, scan_entity_snapshot(spark, data_dir, SNAPSHOT, "item"), new_output_dir(spark, "evaluation_set"))
