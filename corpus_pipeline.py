"""Make a training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before it has written and returns
those it keeps: texts of low quality go, one document of each group of
near-duplicates stays, documents with benchmark items go, secrets are replaced,
and the sources are mixed by weight.

Documents are told apart by ``doc_id``.  Those without one are never taken for
copies of others and come once in the mix; those that share one stay or go together.
A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releval.llm.contamination import find_contained_items
from releval.llm.mixing import mix_sources
from releval.llm.quality import quality_statistics
from releval.llm.queries import GOOD_QUALITY, WORD, learned_quality
from releval.llm.secrets import redacted
from releval.llm.simhash import group_near_duplicates
from releval.session import new_output_dir
from releval.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    statistics = docs.select("doc_id", quality_statistics("text").alias("statistics")).checkpoint()
    return docs.where(learned_quality(statistics, data_dir).text_score("text") >= GOOD_QUALITY)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    kept = group_near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = find_contained_items(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found, "doc_id", "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind of each secret in its place."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A row for every copy of a document that the mix takes, numbered by ``copy``."""
    mix = mix_sources(docs.withColumn("size", F.regexp_count("text", F.lit(WORD)))).where("copies > 0")
    taken = docs.join(mix.groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")), "doc_id")
    taken = taken.unionByName(docs.where("doc_id IS NULL").withColumn("copies", F.lit(1)))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")


STAGES = [
    ("good_quality", good_quality),
    ("one_of_near_duplicates", one_of_near_duplicates),
    ("without_benchmark_items", without_benchmark_items),
    ("without_secrets", without_secrets),
    ("mixed_sources", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.  Every stage's result is written
    to the shared folder and read again, so that a lost executor costs one stage
    at most."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
