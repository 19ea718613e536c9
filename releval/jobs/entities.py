"""Jobs over the knowledge-graph entity table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releval.operators import entities as ent
from releval.operators.ids import assign_unique_ids
from releval.plans import judgments as plan
from releval.session import new_output_dir
from releval.sources.jdbc import DERBY_PROPERTIES, embedded_derby_url
from releval.sources.tables import scan_entity_snapshot

SNAPSHOT = plan.SNAPSHOT
PREVIOUS_SNAPSHOT = "2021-12-06"


def _judgments(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT, **kw) -> DataFrame:
    return ent.image_judgments(scan_entity_snapshot(spark, data_dir, snapshot, "item"), **kw)


def claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per statement of every entity row, all snapshots; entity rows
    without statements keep one all-NULL statement row."""
    return ent.explode_claims(scan_entity_snapshot(spark, data_dir))


def sitelink_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per linked page of every entity row, all snapshots."""
    return ent.explode_sitelinks(scan_entity_snapshot(spark, data_dir))


def ranked_image_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred and deprecated image statements of items, all snapshots."""
    return ent.filter_ranked_claims(scan_entity_snapshot(spark, data_dir))


def non_media_sitelinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site links pointing at language wikis, not at the media repository."""
    links = ent.explode_sitelinks(scan_entity_snapshot(spark, data_dir))
    return ent.exclude_sites(links).select("id", "snapshot", "pos", "site", "title")


def site_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site id seen in site links with its language prefix and link
    count (partial aggregation absorbs the popular sites)."""
    sites = scan_entity_snapshot(spark, data_dir).select(F.explode("siteLinks.site").alias("site"))
    return (
        sites.where(F.col("site").isNotNull())
        .groupBy("site").agg(F.count(F.lit(1)).alias("n_links"))
        .transform(ent.site_language)
        .select("site", "language", "n_links")
    )


def image_page_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image statement of an item (any rank) with each non-media page
    linked to it, in the snapshot the judgments use."""
    items = scan_entity_snapshot(spark, data_dir, SNAPSHOT, "item")
    return ent.claim_link_pairs(items, ranks=None).select(
        "id", "claim_pos", "link_pos", "rank", "value", "site", "title"
    )


def claim_rank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per snapshot, property and rank, with the number of
    distinct entities stating them."""
    claims = ent.explode_claims(scan_entity_snapshot(spark, data_dir), keep_empty=False)
    return claims.groupBy("snapshot", "property", "rank").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.countDistinct("id").alias("n_entities"),
    )


def ranked_image_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgments of one snapshot written to a new Parquet path (failing if it
    exists), returned as written."""
    entities = scan_entity_snapshot(spark, data_dir, SNAPSHOT, "item")
    return plan.write_ranked_image_judgments(entities, new_output_dir(spark, "judgments"))


def unquoted_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgments whose image name is decoded from its quoted JSON form."""
    entities = scan_entity_snapshot(spark, data_dir, SNAPSHOT, "item")
    return plan.ranked_image_judgments(entities, unquote=True)


def dense_judgment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgments numbered 0..N-1 in the order of their other columns."""
    entities = scan_entity_snapshot(spark, data_dir, SNAPSHOT, "item")
    return plan.ranked_image_judgments(entities, dense_ids=True)


def conflicting_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgment keys (searchTerm, language, result) that occur more than
    once, with how often each rating occurs."""
    j = _judgments(spark, data_dir).where(F.col("result").isNotNull())
    return (
        j.groupBy("searchTerm", "language", "result")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(F.when(F.col("rating") == 1, True)).alias("n_pos"),
            F.count(F.when(F.col("rating") == -1, True)).alias("n_neg"),
        )
        .where(F.col("_n") > 1)
        .drop("_n")
    )


def deduplicated_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One judgment per (searchTerm, language, result); keys rated both ways
    are dropped, the others keep their rating and smallest entity id."""
    j = _judgments(spark, data_dir).where(F.col("result").isNotNull())
    return assign_unique_ids(ent.agreed_judgments(j)).select(
        "id", "searchTerm", "searchTermExactMatchWikidataId", "language", "result",
        F.col("rating").cast("int").alias("rating"),
    )


def judgments_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The judgments of one snapshot in a uniquely keyed SQL table (an in-process
    database here), read back."""
    url, table = embedded_derby_url(f"releval_{uuid.uuid4().hex}"), "judgments"
    # This database counts some characters as two.
    plan.create_judgments_table(spark, url, table, DERBY_PROPERTIES, declared_width=2 * plan.TEXT_WIDTH)
    return plan.load_judgments(_judgments(spark, data_dir), url, table, new_output_dir(spark, "long_judgments"), DERBY_PROPERTIES)


def judgments_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgment tuples added or removed between two snapshots.

    Both snapshots come from one scan; a single aggregation over the tuple
    (NULLs group together) tells in which snapshots each tuple occurs.
    """
    both = scan_entity_snapshot(spark, data_dir, typ="item").where(
        F.col("snapshot").isin(PREVIOUS_SNAPSHOT, SNAPSHOT)
    )
    j = ent.image_judgments(both)
    cols = ["searchTermExactMatchWikidataId", "searchTerm", "language", "result", "rating"]
    seen = j.groupBy(*cols).agg(
        F.max((F.col("snapshot") == PREVIOUS_SNAPSHOT).cast("int")).alias("_old"),
        F.max((F.col("snapshot") == SNAPSHOT).cast("int")).alias("_new"),
    )
    return seen.where(F.col("_old") != F.col("_new")).select(
        F.when(F.col("_new") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *cols,
    )


def judgments_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and balance of the judgment set per language."""
    j = _judgments(spark, data_dir)
    return j.groupBy("language").agg(
        F.count(F.when(F.col("rating") == 1, True)).alias("n_pos"),
        F.count(F.when(F.col("rating") == -1, True)).alias("n_neg"),
        F.countDistinct("searchTerm").alias("n_terms"),
        F.countDistinct("result").alias("n_images"),
    )


def judgments_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgments of every snapshot, written per snapshot so that a restarted
    run completes the set without duplicates."""
    entities = scan_entity_snapshot(spark, data_dir, typ="item")
    return plan.judgments_all_snapshots(spark, entities, new_output_dir(spark, "judgments_by_snapshot"))


def judgment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each judgment with the first and last snapshot of every period in which it held."""
    history = plan.judgment_history(scan_entity_snapshot(spark, data_dir))
    return history.select("searchTermExactMatchWikidataId", "searchTerm", "language", "result", "rating", "first_snapshot", "last_snapshot")
