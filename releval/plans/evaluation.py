"""The table that search results are evaluated with.

People's ratings and the judgments drawn from editors' ranks are votes on a result;
what most votes say is its rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releval.functions.json import json_string_text
from releval.functions.text import normalize_term
from releval.operators import entities as ent
from releval.operators.ids import assign_unique_ids
from releval.session import ensure_checkpoint_dir
from releval.sources import schemas

KEY = ["searchTerm", "language", "result"]


def result_votes(ratings: DataFrame, judgments: DataFrame) -> DataFrame:
    """(*KEY, vote) with 1 or -1 for each rating (term, language, result, rating) above or below
    zero, and for each judgment; equal judgments vote once."""
    rated = ratings.select(normalize_term("term").alias("searchTerm"), "language", "result", F.signum(F.col("rating").cast("double")).cast("int").alias("vote"))
    image = F.concat(F.lit("File:"), json_string_text(F.col("result")))
    judged = judgments.select(normalize_term("searchTerm").alias("searchTerm"), "language", image.alias("result"), F.col("rating").alias("vote"))
    votes = rated.unionByName(judged.distinct())
    return votes.where("vote <> 0 AND searchTerm IS NOT NULL AND language IS NOT NULL AND result IS NOT NULL")


def named_entities(items: DataFrame) -> DataFrame:
    """(searchTerm, language, searchTermExactMatchWikidataId): the entity that a page title
    names, or that with the smallest id."""
    pages = ent.exclude_sites(ent.explode_sitelinks(items)).transform(ent.site_language)
    return pages.groupBy(normalize_term("title").alias("searchTerm"), "language").agg(F.min("id").alias("searchTermExactMatchWikidataId"))


def write_evaluation_set(ratings: DataFrame, items: DataFrame, path: str) -> DataFrame:
    """Write the results with a rating to ``path``/rated and return them as written.

    ``items`` are the entities of one snapshot.  Results whose votes cancel out go to
    ``path``/undecided, with the number of their votes, for people to look at again.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    votes = result_votes(ratings, ent.image_judgments(items))
    results = votes.groupBy(*KEY).agg(F.sum("vote").alias("sum"), F.count("*").alias("n_votes")).checkpoint()
    results.where("sum = 0").select(*KEY, "n_votes").write.parquet(f"{path}/undecided")
    rated = results.where("sum <> 0").withColumn("rating", F.signum("sum").cast("int")).join(named_entities(items), ["searchTerm", "language"], "left")
    assign_unique_ids(rated).select(*schemas.JUDGMENT_COLUMNS).write.parquet(f"{path}/rated")
    return spark.read.schema(schemas.JUDGMENTS).parquet(f"{path}/rated")
