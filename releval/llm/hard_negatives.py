"""Find hard negatives for anchors among labelled vectors.

Vectors are stored in blocks, component by component.  An anchor reads the
components of a block in the order of its own largest magnitudes.  After every few
components, the least and greatest value of those still unread bound each row's
score, and rows that can no longer be wanted leave the candidates, so only a few
rows are read to the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releval.session import new_output_dir

#: Rows of a block at most.
BLOCK_ROWS = 8192
#: Components that are read before rows are ruled out again.
STEP = 8
#: Anchors that are sent to the workers at once.
ANCHORS_SENT = 16_384

Needed = Callable[[np.ndarray, np.ndarray], np.ndarray]


def column_blocks(vectors: DataFrame) -> DataFrame:
    """Vectors (id, label, vector) as blocks of rows of one length: (size, ids, labels,
    columns), the last with one component of all rows after the other."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].str.len()):
                for a in range(0, len(rows), BLOCK_ROWS):
                    some = rows.iloc[a : a + BLOCK_ROWS]
                    columns = np.stack(some["vector"].to_list()).astype(np.float64).T if size else np.zeros((0, len(some)))
                    yield pd.DataFrame({"size": [size], "ids": [some["id"].to_numpy(np.int64)], "labels": [some["label"].to_numpy(np.int64)], "columns": [columns.tobytes()]})

    return vectors.select("id", "label", "vector").mapInPandas(packed, "size int, ids array<long>, labels array<long>, columns binary")


def vertical_scan(columns: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], anchor: np.ndarray, rows: np.ndarray, needed: Needed) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that ``needed`` keeps, and their inner products with ``anchor``.

    ``columns`` has a row for each component and ``bounds`` the least and greatest value
    of each.  ``needed`` gets the least and greatest score that every row may have.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * bounds[0], anchor * bounds[1]], axis=0)[:, order]
    # What the components from each place on add at least and at most.
    rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
    scores = np.zeros(len(rows))
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        scores = scores + anchor[read] @ columns[read[:, None], rows]
        low, high = rest[:, min(at + STEP, len(order))]
        keep = needed(scores + low, scores + high)
        rows, scores = rows[keep], scores[keep]
    return rows, scores


def nth_largest(values: np.ndarray, n: int) -> float:
    """The n-th largest value; minus infinity if there are fewer."""
    return float(np.partition(values, len(values) - n)[len(values) - n]) if len(values) >= n else -np.inf


def first_by_score(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:n]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    for batch in batches:
        for size, ids, labels, columns in batch[["size", "ids", "labels", "columns"]].itertuples(index=False):
            matrix = np.frombuffer(columns).reshape(size, len(ids))
            yield size, ids, labels, matrix, (matrix.min(axis=1), matrix.max(axis=1))


def nearest_of_label(blocks: DataFrame, anchors: list[tuple[int, int, np.ndarray]], n: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, place) for the first ``n`` other rows with
    the label of each anchor (id, label, vector)."""
    sent = blocks.sparkSession.sparkContext.broadcast(anchors)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, ids, labels, columns, bounds in _blocks(batches):
            results = []
            for anchor, label, vector in sent.value:
                if len(vector) == size:
                    others = np.flatnonzero((labels == label) & (ids != anchor))
                    rows, scores = vertical_scan(columns, bounds, vector, others, lambda low, high: high >= nth_largest(low, n))
                    best = first_by_score(ids[rows], scores, n)
                    results.append((np.full(len(best), anchor), ids[rows[best]], scores[best]))
            yield _frame(results, names)

    names = ["anchor_id", "positive_id", "positive_score"]
    rows = blocks.mapInPandas(found, ", ".join(f"{c} long" for c in names))
    return _first(rows, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], n, "place")


def nearest_in_windows(blocks: DataFrame, anchors: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]], n: int) -> DataFrame:
    """(anchor_id, place, negative_id, negative_score, rank) for the first ``n`` rows of
    another label in each of an anchor's windows.

    An anchor is (id, label, vector, lows, highs); a window is a range of scores, both
    ends included, and ``place`` its number from 1.
    """
    sent = blocks.sparkSession.sparkContext.broadcast(anchors)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, ids, labels, columns, bounds in _blocks(batches):
            results = []
            for anchor, label, vector, lows, highs in sent.value:
                if len(vector) != size:
                    continue

                def needed(low: np.ndarray, high: np.ndarray, lows: np.ndarray = lows, highs: np.ndarray = highs) -> np.ndarray:
                    keep = np.zeros(len(low), bool)
                    for a, b in zip(lows, highs, strict=True):
                        # Rows that are surely inside push out those that stay below them.
                        least = max(a, nth_largest(low[(low >= a) & (high <= b)], n))
                        keep |= (high >= least) & (low <= b)
                    return keep

                rows, scores = vertical_scan(columns, bounds, vector, np.flatnonzero(labels != label), needed)
                for place, (a, b) in enumerate(zip(lows, highs, strict=True), 1):
                    inside = np.flatnonzero((scores >= a) & (scores <= b))
                    best = inside[first_by_score(ids[rows[inside]], scores[inside], n)]
                    results.append((np.full(len(best), anchor), np.full(len(best), place), ids[rows[best]], scores[best]))
            yield _frame(results, names)

    names = ["anchor_id", "place", "negative_id", "negative_score"]
    rows = blocks.mapInPandas(found, ", ".join(f"{c} long" for c in names))
    return _first(rows, ["anchor_id", "place"], [F.desc("negative_score"), F.asc("negative_id")], n, "rank")


def _frame(results: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    columns = (np.concatenate(c) for c in zip(*results, strict=True)) if results else [[]] * len(names)
    return pd.DataFrame(dict(zip(names, columns, strict=True))).astype(np.int64)


def _first(rows: DataFrame, group: list[str], order: list[Column], n: int, rank: str) -> DataFrame:
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col(rank) <= n)


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    anchors_sent: int = ANCHORS_SENT,
) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same label, the
    ``negatives`` nearest rows of other labels whose score is between ``least`` and ``most``
    percent of the positive's.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    Anchors are the rows for which ``anchor`` holds.  Components count in steps of 1/256,
    rounded down, and a score is the inner product of these numbers; ties go to the
    smaller id.  Scores must stay below 2^53.

    Rows without an id, label or vector, or with a component that is null or not finite,
    take no part; vectors are compared with those of the same length.  Rows that share an
    id are rows of their own, but one anchor, and never each other's positives.
    """
    spark = vectors.sparkSession
    components = F.col("vector")
    usable = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector"), anchor.alias("anchor"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(usable)
    rows = rows.withColumn("vector", F.transform(components, lambda x: F.floor(x.cast("double") * 256)))
    path, found = new_output_dir(spark, "vector-blocks"), []
    column_blocks(rows).write.parquet(path)
    blocks, asking = spark.read.parquet(path), rows.where("anchor")
    groups = asking.count() // anchors_sent + 1
    for group in range(groups):
        mine = asking.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).select("id", "label", "vector").toPandas()
        mine = mine.sort_values(["id", "label"]).drop_duplicates("id")
        anchors = {i: (i, y, np.array(v, np.float64)) for i, y, v in mine.itertuples(index=False)}
        near = nearest_of_label(blocks, list(anchors.values()), positives).checkpoint()
        windows = []
        for i, some in near.orderBy("anchor_id", "place").toPandas().groupby("anchor_id"):
            scores = some["positive_score"].to_numpy()
            windows.append((*anchors[i], -(-scores * least // 100), scores * most // 100))
        hard = nearest_in_windows(blocks, windows, negatives)
        found.append(hard.join(near, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").checkpoint())
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
