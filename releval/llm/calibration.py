"""Turn scores into probabilities by an isotonic curve."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def isotonic_curve(examples: DataFrame, low: float, high: float, bins: int = 1000, flat: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Knots and values of the rising curve through the labels ``y`` (0 or 1) of
    all rows over their scores ``x``.

    It is fitted on the labels' counts in ``bins`` equal steps from ``low`` to
    ``high``, so that the driver gets as many rows at most; scores outside fall
    in the end steps.  Without rows, both arrays are empty.

    A block of steps with one value gives a knot at its mean score or, if ``flat``, at
    its least and greatest, which suits scores that lie far apart.
    """
    step = (high - low) / bins
    position = F.least(F.greatest(F.floor((F.col("x") - low) / step), F.lit(0)), F.lit(bins - 1))
    rows = examples.groupBy(position.alias("bin")).agg(F.sum("y"), F.count("y")).collect()
    blocks: list[list[float]] = []  # labels, rows, sum of positions, least, greatest
    for at, ones, n in sorted(rows):
        here = low + (at + 0.5) * step
        blocks.append([ones, n, n * here, here, here])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [*(a + b for a, b in zip(blocks[-1][:3], last[:3], strict=True)), blocks[-1][3], last[4]]
    ones, n, positions, least, greatest = np.array(blocks).reshape(-1, 5).T
    # Half an example of each label is added to each block, so that a short one
    # does not claim certainty.
    values = np.maximum.accumulate((ones + 0.5) / (n + 1)) if len(n) else n
    return (np.stack([least, greatest], axis=1).ravel(), np.repeat(values, 2)) if flat else (positions / n, values)
