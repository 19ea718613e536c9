"""The operators applied to the tables of a folder, with their usual parameters.

Each function takes a session and the folder, runs over the whole table and
returns a row for each document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releval.llm.collocations import mine_collocations
from releval.llm.contamination import find_contained_items
from releval.llm.edits import edit_fingerprint, fingerprints_with_edited_copy, group_by_edits
from releval.llm.folds import fold
from releval.llm.language import fit_languages
from releval.llm.language_model import score_texts
from releval.llm.mixing import mix_sources
from releval.llm.quality import QualityModel, fit_quality, quality_statistics
from releval.llm.repeats import remove_repeated_passages
from releval.llm.secrets import BASE_KINDS, find_secrets, span_list
from releval.llm.simhash import group_near_duplicates
from releval.llm.texts import packed
from releval.llm.toxicity import fit_toxicity
from releval.llm.warc import read_index, write_archives
from releval.session import new_output_dir
from releval.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GOOD_QUALITY = 0.3
TOXIC = 0.5
#: Labelled documents that a classifier learns from at most.
MOST_LABELS = 200_000


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each base kind every document has, and where all are."""
    found = find_secrets(read_table(spark, data_dir, "documents")).select("doc_id", "secrets")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.sha2(span_list(F.col("secrets"), BASE_KINDS), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def with_next(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents (doc_id, digest, text) with the ``next_text`` of the document with the
    next larger id; after the last comes the first.  Of documents with one id, each is
    followed by another of them or by the next id's; those without an id come before
    all others.  Also their ``group_id`` from ``groups`` (doc_id, digest, group_id).

    Ids are cut into ranges that start at an id of the table.  A range also gets
    the document that starts the one after it, so each is ordered by itself.  Groups
    go to the ranges of their documents, so that texts move only once.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges)], 100 * ranges), F.min("doc_id")).first()
    # The least id starts the first range and also follows the last one.
    starts = sorted({*(starts[0] or []), *([] if starts[1] is None else [starts[1]])})
    place = F.greatest(F.size(F.filter(F.lit(starts or [0]), lambda s: s <= F.col("doc_id"))) - 1, F.lit(0))
    before = F.pmod(F.col("place") - 1, F.lit(max(len(starts), 1)))
    docs = docs.select("doc_id", "digest", "text", place.alias("place"))
    heads = docs.where(F.col("doc_id").isin(starts)).select("doc_id", "digest", "text", before.alias("place"), F.lit(True).alias("head"))
    found = groups.select("doc_id", "digest", place.alias("place"), F.struct("group_id").alias("found"))
    rows = docs.withColumn("head", F.lit(False)).unionByName(heads).unionByName(found, allowMissingColumns=True)
    # A document's group comes right before it.
    alike = Window.partitionBy("place").orderBy("doc_id", "digest", F.col("head").isNotNull())
    rows = rows.withColumn("found", F.last("found", ignorenulls=True).over(alike)).where("head is not null")
    ordered = Window.partitionBy("place").orderBy("head", "doc_id", "text")
    return rows.withColumn("next_text", F.lead("text").over(ordered)).where("not head").select("doc_id", "text", "next_text", "found.group_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit fingerprints of every document and of an edited copy, whose second half is
    replaced by the start of the next document, and how alike they are.  Also the
    group of documents that few edits connect."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.xxhash64(text).alias("digest"), text.alias("text"))
    groups = group_by_edits(docs.select("doc_id", "digest", edit_fingerprint("text").alias("fingerprint")))
    docs = with_next(docs.withColumn("text", packed("text")), groups)
    return docs.select("doc_id", fingerprints_with_edited_copy("text", "next_text").alias("made"), "group_id").select(
        "doc_id", "made.n_chars", "made.edited_sha256", F.lower(F.hex("made.fingerprint")).alias("fingerprint"), F.lower(F.hex("made.edited_fingerprint")).alias("edited_fingerprint"), "made.near_edited", "made.near_next", "group_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), model.language(F.col("text")).alias("predicted"))
    return predicted.select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), F.col("predicted.score").alias("score"))


def _labelled(rows: DataFrame, spark: SparkSession, data_dir: str, label: str, most: int = MOST_LABELS) -> DataFrame:
    """The rows that may teach: those with a label outside the fold that is kept out.

    Of more than ``most`` labels, those with the smallest hashes of their ids are
    used.  So they can be sent to the documents, and no text has to travel.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col(label).alias("label")).where(~_held_out() & F.col("label").isNotNull())
    return rows.join(F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)), "doc_id")


def _held_out() -> Column:
    return fold(F.col("doc_id"), 5) == 0


def learned_quality(statistics: DataFrame, data_dir: str) -> QualityModel:
    """The quality model of the labels in the folder, given (doc_id, statistics)."""
    return fit_quality(_labelled(statistics, statistics.sparkSession, data_dir, "quality"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", quality_statistics("text").alias("statistics")).checkpoint()
    scored = docs.select("doc_id", _held_out().alias("held_out"), learned_quality(docs, data_dir).score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths of them, and
    its toxic passages in words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(_labelled(docs, spark, data_dir, "toxic"))
    scored = docs.select("doc_id", _held_out().alias("held_out"), model.judged("text").alias("judged")).select("doc_id", "held_out", "judged.*")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, with each item."""
    return find_contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses as passages of earlier documents, and a
    digest of what it keeps."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates that
    it is in."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = read_table(spark, data_dir, "documents").withColumn("size", F.regexp_count("text", F.lit(WORD)))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages written to WARC files and read back through the files' index.

    Pages have no capture time, so their ids stand for it, in seconds; those too large
    for a time have none.
    """
    seconds = F.when(F.col("page_id").between(0, 10**12), F.col("page_id"))
    pages = read_table(spark, data_dir, "pages").withColumn("captured_at", F.timestamp_seconds(seconds))
    path = new_output_dir(spark, "archives")
    write_archives(pages, path)
    index = read_index(spark, path)
    return index.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is by a language model of nine tenths of them."""
    held_out = fold(F.col("doc_id"), 10) == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, teaches=~F.col("held_out"))
