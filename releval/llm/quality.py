"""Score how good texts are, learned from labelled examples.

A text is reduced to a few statistics of its characters, words and lines.
Random Fourier features of them approximate a Gaussian kernel, so that a ridge
regression on the features is a kernel regression: every partition adds up its
part of the normal equations, and only their sum, whose size depends on the
number of features alone, is solved on the driver.  An isotonic curve, fitted
on labelled rows that the regression has not seen, turns its values into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from releval.llm.calibration import isotonic_curve
from releval.llm.texts import code_points, grouped, sums

STATISTICS = (
    "log_chars", "upper", "digits", "symbols", "marks", "spaces", "log_word_length", "log_line_length",
    "distinct_words", "distinct_lines", "top_word",
)

#: Characters whose statistics are taken at once; a task needs some 20 bytes for each.
GROUP_CHARS = 1_000_000

_MARKS = frozenset(map(ord, ".,;:!?'\"()-"))
#: Class of each code point below 0x3000: 1 upper-case, 2 digit, 3 symbol,
#: 4 punctuation, 5 white space, 0 anything else; higher ones count as 0.
_CLASSES = np.array(
    [1 if c.isupper() else 2 if c.isdigit() else 5 if c.isspace() else 4 if ord(c) in _MARKS else 0 if c.isalpha() or c.isnumeric() else 3 for c in map(chr, range(0x3000))]
    + [0],
    np.uint8,
)


def text_statistics(texts: list[str]) -> np.ndarray:
    """The ``STATISTICS`` of each text, a row for each; finite for every text."""
    points, starts = code_points(texts)
    classes = _CLASSES[np.minimum(points, len(_CLASSES) - 1)]
    length = np.diff(starts)
    least = np.maximum(length, 1)
    shares = [sums(classes == k, starts) / least for k in (1, 2, 3, 4, 5)]
    rest = np.empty((len(texts), 5))
    for i, text in enumerate(texts):
        words, lines = text.split(), text.splitlines()
        seen: dict[str, int] = {}
        for w in words:
            seen[w] = seen.get(w, 0) + 1
        n, m = max(len(words), 1), max(len(lines), 1)
        # The share of distinct words falls with length even in good prose, so
        # it is compared on a logarithmic scale.
        rest[i] = (np.log1p(len(text) / n), np.log1p(len(text) / m), np.log1p(len(seen)) / np.log1p(n), len(set(lines)) / m, max(seen.values(), default=0) / n)
    return np.column_stack([np.log1p(length), *shares, rest])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def quality_statistics(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The ``STATISTICS`` of each text; a null text counts as empty."""
    for batch in texts:
        rows = [row for group in grouped(batch, GROUP_CHARS) for row in text_statistics(group)]
        yield pd.Series(rows, dtype=object)


@dataclass(frozen=True)
class QualityModel:
    """``center`` and ``scale`` standardize the statistics; ``directions`` and
    ``phases`` make the random features; ``weights`` has the intercept last;
    ``values`` at ``knots`` is the calibration curve."""

    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    values: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.center) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(z))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def raw_score(self, statistics: Column | str) -> Column:
        """The regression's value, before calibration."""

        @F.pandas_udf(T.DoubleType())
        def valued(rows: pd.Series) -> pd.Series:
            return pd.Series(self.raw(np.stack(rows)) if len(rows) else [], dtype=float)

        return valued(statistics)

    def score(self, statistics: Column | str) -> Column:
        """The probability, from 0 to 1, that a text with these statistics is good."""

        @F.pandas_udf(T.DoubleType())
        def scored(rows: pd.Series) -> pd.Series:
            return pd.Series(np.interp(self.raw(np.stack(rows)), self.knots, self.values) if len(rows) else [], dtype=float)

        return scored(statistics)

    def text_score(self, text: Column | str) -> Column:
        """The ``score`` of whole texts, a null one counting as empty.  One Python worker
        reads and scores them, where ``quality_statistics`` and ``score`` need one each."""

        @F.pandas_udf(T.DoubleType())
        def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                raw = [self.raw(text_statistics(group)) for group in grouped(batch, GROUP_CHARS)]
                yield pd.Series(np.interp(np.concatenate(raw), self.knots, self.values) if raw else [], dtype=float)

        return scored(text)


def fit_quality(
    examples: DataFrame, statistics: str = "statistics", label: str = "label", key: str = "doc_id", n_features: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7
) -> QualityModel:
    """Learn from all ``examples`` whose ``label`` is 0 or 1; others are ignored.

    A quarter of them, chosen by a hash of ``key``, calibrates.  ``width`` is
    that of the Gaussian kernel in standard deviations of the statistics, and
    ``ridge`` the penalty as a share of the number of examples.  Without any
    example of both labels, every score is the mean label, or 0.5.
    """
    k = len(STATISTICS)
    examples = examples.select(
        F.col(f"`{statistics}`").alias("x"), F.col(f"`{label}`").cast("double").alias("y"), (F.xxhash64(F.col(f"`{key}`")) % 4 == 0).alias("calibrates")
    ).where(F.col("y").isin(0.0, 1.0))
    moments = examples.agg(F.avg("y"), *(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(k))).first()
    rng = np.random.default_rng(seed)
    center, scale = (np.array([v or 0.0 for v in part]) for part in (moments[1 : k + 1], moments[k + 1 :]))
    blank = QualityModel(
        center, np.maximum(scale, 1e-6), rng.normal(size=(k, n_features)) / width, rng.uniform(0, 2 * np.pi, n_features),
        np.zeros(n_features + 1), np.zeros(1), np.array([0.5 if moments[0] is None else moments[0]]),
    )
    if moments[0] in (None, 0.0, 1.0):
        return blank
    gram, target = _normal_equations(examples.where(~F.col("calibrates")), blank)
    n = gram[-1, -1]
    penalty = np.full(len(gram), ridge * max(n, 1))
    penalty[-1] = 1e-9
    fitted = QualityModel(*(vars(blank) | {"weights": np.linalg.solve(gram + np.diag(penalty), target)}).values())
    knots, values = isotonic_curve(examples.where(F.col("calibrates")).select(fitted.raw_score("x").alias("x"), "y"), 0, 1)
    if not len(knots):
        return blank
    return QualityModel(*(vars(fitted) | {"knots": knots, "values": values}).values())


def _normal_equations(examples: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """The sums of f'f and f'y over all examples, f being their features."""
    size = len(model.weights)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                f = model.features(np.stack(batch["x"]))
                total += f.T @ np.column_stack([f, batch["y"]])
        yield pd.DataFrame({"i": np.arange(size), "sums": list(total)})

    def added(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": [rows["i"][0]], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    schema = "i int, sums array<double>"
    rows = examples.select("x", "y").mapInPandas(partial, schema).groupBy("i").applyInPandas(added, schema).collect()
    total = np.zeros((size, size + 1))
    for i, row in rows:
        total[i] = row
    return total[:, :-1], total[:, -1]
