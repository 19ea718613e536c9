"""Tell the language of texts from their letter trigrams.

Each language has a Bloom filter of its frequent trigrams.  The filters are
bit-sliced: slot i of one array holds bit i of all of them, so that three reads
return the set of languages that have a trigram.  A text's count per language,
less the hits its filter would give by chance, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from releval.llm.texts import code_points, grouped, sums

UNDETERMINED = "und"
SLOTS = 1 << 18
HASHES = 3
#: Languages in one 64-bit slot; the sign bit stays free.
PER_WORD = 63

_LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every trigram of the texts' letters in lower case, where
    each text's trigrams start, and which texts have a letter.  A trigram may
    begin or end with the gap between two words, but not span one."""
    points, starts = code_points([f" {t.lower()} " for t in texts])
    letter = _LETTER[points]
    p = np.where(letter, points, 0).astype(np.uint64)
    if len(p) < 3:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.zeros(len(texts), bool)
    h = (p[:-2] << np.uint64(42)) | (p[1:-1] << np.uint64(21)) | p[2:]
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    kept = letter[1:-1]
    before = np.concatenate([[0], np.cumsum(kept)])
    return h[kept], before[np.minimum(starts, len(kept))], sums(letter, starts) > 0


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` by amount of text, most first; ``filters`` has a row of
    slots for each ``PER_WORD`` of them."""

    languages: tuple[str, ...]
    filters: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        grams, starts, lettered = letter_trigrams(texts)
        counts = np.zeros((len(texts), max(len(self.languages), 1)))
        n = np.diff(starts)
        for word, slots in enumerate(self.filters):
            low, high = grams & np.uint64(0xFFFFFFFF), (grams >> np.uint64(32)) | np.uint64(1)
            member = np.full(len(grams), -1, np.int64)
            for i in range(HASHES):
                member &= slots[((low + np.uint64(i) * high) & np.uint64(SLOTS - 1)).astype(np.int64)]
            for bit, k in enumerate(range(word * PER_WORD, min(len(self.languages), (word + 1) * PER_WORD))):
                by_chance = np.mean((slots >> bit) & 1) ** HASHES
                hits = sums((member >> bit) & 1, starts)
                counts[:, k] = np.maximum(hits - by_chance * n, 0) / max(1 - by_chance, 1e-9)
        best = counts.argmax(axis=1)
        score = counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)
        known = lettered & bool(self.languages)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], np.where(known, score, 0.0)

    def language(self, text: Column) -> Column:
        """A struct of the predicted ``lang`` and its ``score`` from 0 to 1: its
        share of all languages' counts.

        A text that is null or has no letter is ``und``, with score 0.  Where
        counts are equal, also if no trigram is known, the language with the
        most text in the examples is taken.
        """

        @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
        def predicted(texts: pd.Series) -> pd.DataFrame:
            parts = [self.predict(group) for group in grouped(texts)]
            return pd.DataFrame({"lang": [x for langs, _ in parts for x in langs], "score": [s for _, scores in parts for s in scores]}).astype({"lang": object, "score": float})

        return predicted(text)


def fit_languages(examples: DataFrame, text: str = "text", lang: str = "lang", least_share: float = 1e-4) -> LanguageModel:
    """Learn from every example with a ``lang``.

    A language's filter holds the trigrams that make up at least ``least_share``
    of its text, hence at most 1 / ``least_share`` of them however large the
    corpus.  Without examples, every text is undetermined.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            grams, which = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(which, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)

        for batch in batches:
            for name, rows in batch.groupby("lang"):
                for group in grouped(rows["text"]):
                    grams = np.unique(letter_trigrams(group)[0], return_counts=True)
                    found[name] = [merged([*found.get(name, []), grams])]
        for name, [(grams, n)] in found.items():
            yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "n": n})

    examples = examples.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).where("lang is not null and text is not null")
    counts = examples.mapInPandas(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(totals, key=lambda name: (-totals[name], name)))
    filters = np.zeros((-(-len(languages) // PER_WORD), SLOTS), np.int64)
    for first in range(0, len(languages), PER_WORD):
        some = languages[first : first + PER_WORD]
        bit = F.create_map(*(F.lit(x) for i, name in enumerate(some) for x in (name, 1 << i)))
        least = F.create_map(*(F.lit(x) for name in some for x in (name, totals[name] * least_share)))
        slots = [F.expr(f"int(((gram & 4294967295) + {i} * (shiftrightunsigned(gram, 32) | 1)) & {SLOTS - 1})") for i in range(HASHES)]
        rows = (
            counts.where(F.col("lang").isin(*some) & (F.col("n") >= least[F.col("lang")]))
            .select(F.explode(F.array(*slots)).alias("slot"), bit[F.col("lang")].cast("long").alias("mask"))
            .groupBy("slot")
            .agg(F.bit_or("mask").alias("mask"))
            .toPandas()
        )
        filters[first // PER_WORD, rows["slot"]] = rows["mask"]
    return LanguageModel(languages, filters)
