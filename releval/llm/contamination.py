"""Find benchmark items inside documents.

An item is contained in a document if the document has most of its shingles,
runs of five words.  Items are partitioned by size, and each is represented by
its smallest shingle hashes: as many as an item of that size may lack and still
be contained, and some more.  So every document that contains an item has at
least the latter of them, and only such documents are compared with it shingle
by shingle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: Item hashes that are sent to all executors at once, 16 bytes each; more are
#: looked up in several passes.
BROADCAST_ROWS = 1_000_000


def text_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(texts: DataFrame, *keys: str) -> DataFrame:
    """A row for each run of five ``words``, with the 64-bit hash of the run."""
    last = [F.slice("words", i + 1, F.greatest(F.size("words") - i, F.lit(0))) for i in range(SHINGLE)]
    rows = texts.select(*keys, F.explode(F.arrays_zip(*(x.alias(f"w{i}") for i, x in enumerate(last)))).alias("run"))
    # The lists end one after the other; where the last is over, no run is left.
    return rows.where(F.col("run.w4").isNotNull()).select(*keys, F.xxhash64(*(F.col(f"run.w{i}") for i in range(SHINGLE))).alias("shingle"))


def _shingle_texts(words: Column) -> Column:
    """All runs of five words as text, each once; of fewer words, one shorter run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def find_contained_items(
    docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id", least: float = 0.8
) -> DataFrame:
    """(``key``, ``item_key``, ``containment``) for every item of which a document has at
    least the share ``least`` of the distinct shingles.

    Rows of ``docs`` or ``items`` with the same key count as versions of one text, of
    which the best counts.  Items or documents that have a null key, a null text
    or fewer than five words are never reported.
    """
    docs = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    items = items.select(F.col(f"`{item_key}`").alias("item"), F.xxhash64(F.col(f"`{item_text}`")).alias("version"), text_words(F.col(f"`{item_text}`")).alias("words"))

    hashes = _shingles(items, "item", "version").groupBy("item", "version").agg(F.sort_array(F.collect_set("shingle")).alias("all"))
    size = F.size("all")
    # Sizes in (2^k, 2^(k+1)] are one partition; it asks for an eighth of its
    # lower bound in common hashes.
    asked = F.greatest(F.lit(1), F.floor(F.pow(2.0, F.ceil(F.log2(size)) - 4))).cast("int")
    lacking = F.floor(size * (1 - least) + 1e-9).cast("int")
    sketches = hashes.select("item", "version", asked.alias("asked"), F.explode(F.slice("all", 1, lacking + asked)).alias("shingle")).checkpoint()

    passes = max(1, -(-sketches.count() // BROADCAST_ROWS))
    parts = [sketches] if passes == 1 else [sketches.where(F.pmod("shingle", F.lit(passes)) == i) for i in range(passes)]
    there = _shingles(docs.select("doc", text_words(F.col("text")).alias("words")), "doc")
    hits = reduce(DataFrame.unionAll, [there.join(F.broadcast(part), "shingle").select("doc", "item", "version", "asked", "shingle") for part in parts])
    candidates = hits.groupBy("doc", "item", "version", "asked").agg(F.count_distinct("shingle").alias("n")).where("n >= asked").select("doc", "item", "version")

    pairs = candidates.join(items.select("item", "version", F.col("words").alias("item_words")), ["item", "version"]).join(docs, "doc")
    pairs = pairs.select("doc", "item", "item_words", text_words(F.col("text")).alias("words"))
    pairs = pairs.select("doc", "item", _shingle_texts(F.col("words")).alias("there"), _shingle_texts(F.col("item_words")).alias("asked"))
    share = F.size(F.array_intersect("asked", "there")) / F.size("asked")
    found = pairs.groupBy("doc", "item").agg(F.max(share).alias("containment")).where(F.col("containment") >= least)
    return found.select(F.col("doc").alias(key), F.col("item").alias(item_key), "containment")
