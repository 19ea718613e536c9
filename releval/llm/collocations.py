"""Find phrases whose words stand together more often than their parts suggest.

Texts are cut into chunks at places that their own words choose (prefix-free
parsing).  Texts that share a passage share its chunks, so the passage is counted
once, with the number of its copies.  Neighbouring chunks overlap by one word less
than the longest phrase, and a phrase belongs to the chunk that it starts in before
the overlap; so none is lost or counted twice.

Phrases are counted from short to long.  A phrase can only be frequent if the
shorter ones in it are, which a bitmap of fixed size tells; its false hits cost time,
not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releval.llm.bitmaps import bitmap_of, in_bitmap
from releval.llm.texts import grouped
from releval.llm.words import Sums, Words, joined, split_words
from releval.session import new_output_dir

#: A place between words starts a chunk with one chance in so many.
CHUNK_WORDS = 32
#: Characters that are tokenized at once.
GROUP_CHARS = 2_000_000
#: What separates words, and what ends a piece, which no phrase crosses.
PIECE_ENDS = b".,;:!?\n\v\f\r"
SEPARATORS = b" \t" + PIECE_ENDS
_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))


def parse_chunks(texts: DataFrame, overlap: int) -> DataFrame:
    """The distinct chunks of texts (lang, text) as (lang, chunk, starts, times): phrases
    start at the first ``starts`` words of a chunk, which occurs ``times``."""

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs, done = batch["lang"].to_numpy(), 0
            for group in grouped(batch["text"], GROUP_CHARS):
                words = split_words(group, SEPARATORS)
                n = len(words.first)
                new_text = np.diff(words.text, prepend=-1) != 0
                # A chunk starts where the next words hash to a multiple.
                window = reduce(joined, (words.hashes[i : n - overlap + 1 + i] for i in range(overlap))) if n >= overlap else words.hashes[:0]
                starts = new_text.copy()
                starts[: len(window)] |= (window % np.uint64(CHUNK_WORDS) == 0) & (words.text[: len(window)] == words.text[n - len(window) :])
                begin = np.flatnonzero(starts)
                after = np.append(begin[1:], n)
                # The overlap ends with the text.
                last_of_text = np.searchsorted(words.text, words.text[begin], side="right")
                last = np.minimum(after + overlap, last_of_text) - 1
                chunks = [words.string(a, b) for a, b in zip(words.first[begin].tolist(), words.end[last].tolist(), strict=True)]
                yield pd.DataFrame({"lang": langs[done + words.text[begin]], "chunk": chunks, "starts": after - begin})
                done += len(group)

    chunks = texts.select("lang", "text").mapInPandas(parsed, "lang string, chunk string, starts int")
    return chunks.groupBy("lang", "chunk", "starts").agg(F.count("*").alias("times"))


@dataclass(frozen=True)
class Phrases:
    """Phrases in a group of chunks: where their first words are among ``words``, the row
    of each phrase's chunk, and for each of its words a hash that also has the language."""

    words: Words
    first: np.ndarray
    row: np.ndarray
    hashes: list[np.ndarray]


def phrases_of(batch: pd.DataFrame, length: int, frequent: np.ndarray | None = None) -> Iterator[Phrases]:
    """All phrases of ``length`` words in chunks (lang, chunk, starts).  With the bitmap
    ``frequent``, only those whose phrases of one word less are in it."""
    lang, names = pd.factorize(batch["lang"])
    salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names], np.uint64)[lang]
    starts, done = batch["starts"].to_numpy(), 0
    for group in grouped(batch["chunk"], GROUP_CHARS):
        words = split_words(group, SEPARATORS)
        n, row = len(words.first), done + words.text
        hashes = joined(salts[row], words.hashes)
        piece = np.cumsum(_ENDS_PIECE[np.frombuffer(words.line, np.uint8)])[words.first]
        owned = np.arange(n) - np.searchsorted(words.text, words.text) < starts[row]
        first = np.flatnonzero(owned[: n - length + 1] & (piece[length - 1 :] == piece[: n - length + 1])) if n >= length else np.zeros(0, np.int64)
        if frequent is not None and len(first):
            shorter = in_bitmap(reduce(joined, (hashes[i : n - length + 2 + i] for i in range(length - 1))), frequent)
            first = first[shorter[first] & shorter[first + 1]]
        yield Phrases(words, first, row[first], [hashes[first + i] for i in range(length)])
        done += len(group)


def frequent_words(chunks: DataFrame, least: int) -> DataFrame:
    """(hash, lang, word, times) of the words that a language has at least ``least`` times."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, times = batch["lang"].to_numpy(), batch["times"].to_numpy()
            for found in phrases_of(batch, 1):
                sums = Sums()
                sums.add(found.hashes[0], times[found.row], found.first, found.row)
                hashes, n, first, row = sums.take()
                spans = zip(found.words.first[first].tolist(), found.words.end[first].tolist(), strict=True)
                yield pd.DataFrame({"hash": hashes.view(np.int64), "lang": lang[row], "word": [found.words.string(a, b) for a, b in spans], "times": n})

    rows = chunks.mapInPandas(counted, "hash long, lang string, word string, times long")
    return rows.groupBy("lang", "word").agg(F.first("hash").alias("hash"), F.sum("times").alias("times")).where(F.col("times") >= least)


def frequent_phrases(chunks: DataFrame, length: int, least: int, frequent: np.ndarray) -> DataFrame:
    """(w0, w1, ..., times) of the phrases of ``length`` words that a language has at least
    ``least`` times, as hashes of their words."""
    columns, sent = [f"w{i}" for i in range(length)], chunks.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = Sums()
        for batch in batches:
            times = batch["times"].to_numpy()
            for found in phrases_of(batch, length, sent.value):
                sums.add(reduce(joined, found.hashes), times[found.row], *found.hashes)
            if sums.combined > sums.gathered:
                yield rows(sums)
        yield rows(sums)

    def rows(sums: Sums) -> pd.DataFrame:
        _, times, *hashes = sums.take()
        return pd.DataFrame({c: h.view(np.int64) for c, h in zip(columns, hashes, strict=False)} | {"times": times}, columns=[*columns, "times"])

    counts = chunks.mapInPandas(counted, ", ".join(f"{c} long" for c in [*columns, "times"]))
    return counts.groupBy(*columns).agg(F.sum("times").alias("times")).where(F.col("times") >= least)


def _exact(n: Column | str) -> Column:
    return (F.col(n) if isinstance(n, str) else n).cast("decimal(19,0)")


def score_phrases(phrases: DataFrame, absorbed: int = 80) -> DataFrame:
    """The phrases of two words or more with their ``score`` by the worst cut in two, the
    counts ``l`` and ``r`` of its parts and their own, ``a``.

    ``phrases`` has (lang, phrase, length, times) for every frequent phrase and word.  A
    phrase that lies in a longer one, which has ``absorbed`` percent of its occurrences
    or more, is left out.
    """
    several = phrases.where("length > 1").select("lang", "phrase", "length", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    def counts(text: str, times: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(text), F.col("times").alias(times))

    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("length") - F.col("k"))})
    cuts = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
    cuts = cuts.withColumns({"dividend": _exact("a") * F.lit(2_000_000).cast("decimal(7,0)"), "divisor": _exact("l") + _exact("r")})
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("dividend div divisor").alias("score"), "k", "l", "r")).alias("cut"))

    longer = several.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    longer = longer.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    longer = longer.groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("inside"))
    free = _exact(F.coalesce("inside", F.lit(0))) * 100 < _exact("a") * absorbed
    return worst.join(longer, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", most_words: int = 4, least: int = 30, absorbed: int = 80, top: int = 2000
) -> DataFrame:
    """The ``top`` collocations of each language by score, as (lang, rank, phrase, a, l, r,
    n, score).

    A phrase has two to ``most_words`` words, crosses no punctuation mark or line end, and
    occurs ``a`` >= ``least`` times.  Its score is the least of 2,000,000 a / (l + r),
    rounded down, over all ways to cut it into two parts that occur l and r times.  ``n``
    counts the language's words.  A-Z count as lower case, a null text as empty and a
    null language as ``und``.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    path = new_output_dir(spark, "chunks")
    parse_chunks(texts, most_words - 1).write.parquet(path)
    chunks = spark.read.parquet(path)
    words = frequent_words(chunks, least).checkpoint()
    phrases = [words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("length"), "times")]
    shorter, columns = words.withColumnRenamed("hash", "w0"), ["w0"]
    for length in range(2, most_words + 1):
        shorter = frequent_phrases(chunks, length, least, bitmap_of(shorter, columns)).checkpoint()
        columns, named = [f"w{i}" for i in range(length)], shorter
        for i, c in enumerate(columns):
            named = named.join(words.select(F.col("hash").alias(c), F.col("word").alias(f"t{i}"), *["lang"] * (i == 0)), c)
        phrases.append(named.select("lang", F.concat_ws(" ", *(f"t{i}" for i in range(length))).alias("phrase"), F.lit(length).alias("length"), "times"))
    scored = score_phrases(reduce(DataFrame.unionByName, phrases).checkpoint(), absorbed)
    # The best of each part come first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("starts") * F.col("times")).alias("n"))
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
