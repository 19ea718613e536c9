"""Connected components of a graph given as links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many links at most are followed in memory, once the others are contracted.
FEW = 100_000


def contractions(links: DataFrame) -> Iterator[DataFrame]:
    """Steps (node, to) that lead all nodes that the links (a, b) connect to the same one
    of them, if they are taken one after the other.  A node that a step does not have
    stays.

    In each round every node goes to its lowest neighbour, if that is lower than itself,
    and the links go with their nodes.  Most then link a node with itself and are done.
    After the first round, what is low is drawn anew each time, so that the number of
    rounds grows with the logarithm of the longest path, whatever its order.  Links
    with a null end or from a node to itself say nothing and are ignored.
    """
    spark, turn = links.sparkSession, 0
    links = _distinct(links)
    while True:

        def rank(node: str, turn: int = turn) -> Column:
            return F.xxhash64(F.lit(turn), node) if turn else F.col(node)

        falls = rank("a") > rank("b")
        links = links.select(F.when(falls, F.col("a")).otherwise(F.col("b")).alias("high"), F.when(falls, F.col("b")).otherwise(F.col("a")).alias("low"))
        step = links.groupBy("high").agg(F.min_by("low", rank("low")).alias("to")).toDF("node", "to").checkpoint()
        yield step
        links = links.join(step.toDF("high", "a"), "high").select("a", "low").join(step.toDF("low", "to"), "low", "left")
        links = _distinct(links.select("a", F.coalesce("to", "low").alias("b")))
        rest = links.head(FEW + 1)
        if len(rest) <= FEW:
            break
        turn += 1
    if rest:
        nodes, ends = np.unique(np.array(rest, np.int64), return_inverse=True)
        lowest = nodes[_lowest(ends.reshape(-1, 2), len(nodes))]
        yield F.broadcast(spark.createDataFrame(pa.table({"node": nodes, "to": lowest})))


def _distinct(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()


def _lowest(links: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the ``nodes``, which are numbered, the lowest that links lead to."""
    lowest = np.arange(nodes)
    while True:
        a, b = lowest[links].T
        if (a == b).all():
            return lowest
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while (lowest != (further := lowest[lowest])).any():
            lowest = further


def smallest_keys(members: DataFrame, links: DataFrame) -> DataFrame:
    """(node, least) for every row of ``members`` (node, least), ``least`` being the
    smallest of all nodes that links (a, b) connect with it; null only if all are."""
    rows = members.select("node", "least", F.col("node").alias("root"))
    for step in contractions(links):
        rows = rows.join(step.toDF("root", "to"), "root", "left").select("node", "least", F.coalesce("to", "root").alias("root"))
    rows = rows.checkpoint()
    # Both sides of the join are stored, so Spark can split a component that is large.
    by_root = rows.groupBy("root").agg(F.min("least").alias("smallest")).checkpoint()
    return rows.join(by_root, "root").select("node", F.col("smallest").alias("least"))
