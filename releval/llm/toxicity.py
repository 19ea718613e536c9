"""Find toxic passages in texts, learned from labelled examples.

Every word has a score: how much likelier it is in toxic examples than in the
others, as a logarithm, with a Dirichlet prior that pulls rare words to
neutral.  Other words cost a little.  One pass over a text finds all of its
maximal scoring segments; by the extreme-value law of such scores, those that a
text of that length would hardly show by chance are toxic passages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from releval.llm.calibration import isotonic_curve

#: Letters of a word's shortest and longest token.
STEM, LONGEST = 4, 10
#: Distinct words that a task counts before it passes them on.
WORDS_HELD = 300_000
#: The strengths between which scores are calibrated.
WEAKEST, STRONGEST = -20.0, 80.0
WORD = re.compile(r"[^\W\d_]+")
PASSAGES = T.ArrayType(
    T.StructType(
        [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("strength", T.DoubleType())]
    )
)
JUDGED = T.StructType().add("score", T.DoubleType()).add("passages", PASSAGES)


def maximal_segments(scores: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (first, last, score), of a row of words
    in which the given (position, score) are positive and every other word
    scores ``gap``, which is negative (the algorithm of Ruzzo and Tompa, whose
    time is linear in the number of positive words)."""
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, last earlier one with a lower total before
    total, after = 0.0, 0
    for position, score in scores:
        first, before = position, total + gap * (position - after)
        total, after = before + score, position + 1
        j = len(found) - 1
        while j >= 0 and found[j][2] >= before:
            j = found[j][4]
        while j >= 0 and found[j][3] < total:
            first, _, before, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((first, position, before, total, j))
    return [(first, last, end - start) for first, last, start, end, _ in found]


def stems(word: str) -> list[str]:
    """The tokens of a word: its beginnings of ``STEM`` to ``LONGEST`` letters,
    or a shorter word itself.  They let the forms of a word count together."""
    return [word[:n] for n in range(STEM, min(len(word), LONGEST) + 1)] or [word]


def strength(n: int, segments: list[tuple[int, int, float]]) -> float:
    """How far the segments of a text of ``n`` words exceed what its length gives by
    chance.

    The scores are log-likelihood ratios, so the best of a text of n other
    words exceeds ln n + x with a probability of about exp(-x), and the sum
    of the best r exceeds r ln n - ln r! + x about as rarely; the r that
    tells most counts.  Without segments it is ``WEAKEST``, however short the text.
    """
    best, total = WEAKEST, 0.0
    for r, score in enumerate(sorted((s for _, _, s in segments), reverse=True), 1):
        total += score - math.log(n + 1) + math.log(r)
        best = max(best, total)
    return best


@dataclass(frozen=True)
class ToxicityModel:
    """``tokens`` has the log-odds of toxic ones and ``gap`` that of all other
    words; ``values`` at ``knots`` is the calibration curve."""

    tokens: dict[str, float]
    gap: float
    knots: np.ndarray
    values: np.ndarray

    @cached_property
    def heads(self) -> set[str]:
        """How toxic tokens begin; a word that begins otherwise has none."""
        return {t[:STEM] for t in self.tokens}

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and the maximal segments in words."""
        words, heads = WORD.findall((text or "").lower()), self.heads
        scores = [(i, s) for i, w in enumerate(words) if w[:STEM] in heads and (s := next((self.tokens[t] for t in reversed(stems(w)) if t in self.tokens), 0)) > 0]
        return len(words), maximal_segments(scores, self.gap)

    def raw_score(self, text: Column | str) -> Column:
        """The ``strength`` of each text's segments."""

        @F.pandas_udf(T.DoubleType())
        def valued(texts: pd.Series) -> pd.Series:
            return pd.Series([strength(*self.segments(t)) for t in texts], dtype=float)

        return valued(text)

    def judged(self, text: Column | str, chance: float = 0.05) -> Column:
        """Each text's ``score``, the probability that it is toxic, and its toxic
        ``passages`` as (start, end, strength), in words and end exclusive.

        A passage is a maximal segment that a text of its length without toxic
        passages shows with a probability of at most ``chance``.  A null text counts
        as empty.
        """

        @F.pandas_udf(JUDGED)
        def found(texts: pd.Series) -> pd.DataFrame:
            strengths, passages = [], []
            for text in texts:
                n, segments = self.segments(text)
                strengths.append(strength(n, segments))
                passages.append([{"start": a, "end": b + 1, "strength": s} for a, b, s in segments if s >= math.log((n + 1) / chance)])
            scores = np.interp(strengths, self.knots, self.values) if strengths else []
            return pd.DataFrame({"score": pd.Series(scores, dtype=float), "passages": pd.Series(passages, dtype=object)})

        return found(text)


def fit_toxicity(
    examples: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id", prior: float = 0.05, least_odds: float = 1.0, least_z: float = 6.0
) -> ToxicityModel:
    """Learn from all ``examples`` whose ``label`` is 0 or 1; others are ignored.

    A quarter of them, chosen by a hash of ``key``, calibrates.  A word counts
    once per example, so that repetition within one does not make it toxic.  The
    Dirichlet prior adds ``prior`` times a token's count to both sides, divided
    as all words are.  A token is toxic if its log-odds are at least
    ``least_odds`` and if it occurs in toxic examples ``least_z`` standard
    deviations more often than all words do, however few examples that are; all other
    words share one score.  The driver gets the toxic tokens, whose number is bounded
    by that of the examples.  Without any example of both labels, every score is the
    mean label, or 0.5.
    """
    examples = examples.select(
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.col(f"`{label}`").cast("double").alias("y"), (F.xxhash64(F.col(f"`{key}`")) % 4 == 0).alias("calibrates")
    ).where(F.col("y").isin(0.0, 1.0))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for text, y in zip(batch["text"], batch["y"], strict=True):
                for word in set(WORD.findall(text.lower())):
                    counts.setdefault(word, [0, 0])[int(y)] += 1
            if len(counts) > WORDS_HELD:
                yield tokens_of(counts)
                counts = {}
        yield tokens_of(counts)

    def tokens_of(counts: dict[str, list[int]]) -> pd.DataFrame:
        found: dict[str, list[int]] = {}
        for word, (clean, toxic) in counts.items():
            for token in stems(word):
                n = found.setdefault(token, [0, 0])
                n[0] += clean
                n[1] += toxic
        return pd.DataFrame({"token": list(found), "clean": [c for c, _ in found.values()], "toxic": [t for _, t in found.values()]}).astype({"token": object, "clean": int, "toxic": int})

    learned = examples.where(~F.col("calibrates"))
    counts = learned.select("text", "y").mapInPandas(counted, "token string, clean long, toxic long").groupBy("token").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    share = examples.agg(F.avg("y")).first()[0]
    # Every word has exactly one token that is as long as the shortest.
    words = counts.where(F.length("token") <= STEM).agg(F.sum("clean"), F.sum("toxic")).first()
    if share in (None, 0.0, 1.0) or not words[0] or not words[1]:
        return ToxicityModel({}, -1.0, np.zeros(1), np.array([0.5 if share is None else share]))
    both = F.col("clean") + F.col("toxic")
    usual = words[1] / sum(words)
    odds = F.log((F.col("toxic") + prior * usual * both) / words[1]) - F.log((F.col("clean") + prior * (1 - usual) * both) / words[0])
    surplus = (F.col("toxic") - usual * both) / F.sqrt(usual * (1 - usual) * both)
    rows = counts.withColumn("odds", odds).where((odds >= least_odds) & (surplus >= least_z)).collect()
    tokens = {r["token"]: r["odds"] for r in rows}
    outer = [r for r in rows if not any(t in tokens for t in stems(r["token"])[:-1])]
    in_clean, in_toxic = sum(r["clean"] for r in outer) / words[0], sum(r["toxic"] for r in outer) / words[1]
    gap = min(math.log1p(-min(in_toxic, 0.999)) - math.log1p(-min(in_clean, 0.999)), -1e-4)
    fitted = ToxicityModel(tokens, gap, np.zeros(1), np.array([share]))
    knots, values = isotonic_curve(examples.where(F.col("calibrates")).select(fitted.raw_score("text").alias("x"), "y"), WEAKEST, STRONGEST, flat=True)
    return ToxicityModel(tokens, gap, knots, values) if len(knots) else fitted
