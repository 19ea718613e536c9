"""Groups of nodes that links connect, against a search from node to node."""

import random

import pytest

from releval.llm import components
from releval.llm.components import contractions, smallest_keys


def graph(draw):
    """Links of a long path in rising order, a star, random pairs and some without meaning."""
    links = [(i, i + 1) for i in range(60)] + [(150, i) for i in range(100, 200)]
    links += [(draw.randrange(300, 500), draw.randrange(300, 500)) for _ in range(120)]
    return [*links, *links[:30], (7, 7), (None, 3), (250, None)]


def reachable(node, links):
    found, new = {node}, {node}
    while new:
        new = {b for link in links for a, b in (link, link[::-1]) if a in new and b is not None} - found
        found |= new
    return found


@pytest.mark.parametrize("few", [0, 10, 100_000])
def test_smallest_keys_of_connected_nodes(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW", few)
    links = graph(random.Random(5))
    # Keys fall where nodes rise; some nodes have none.
    keys = {node: None if node % 3 == 0 or node == 251 else 1000 - node for node in range(500)}
    members = spark.createDataFrame(list(keys.items()), "node long, least long")
    found = smallest_keys(members, spark.createDataFrame(links, "a long, b long")).collect()
    expected = {node: min((keys[n] for n in reachable(node, links) if keys[n] is not None), default=None) for node in keys}
    assert len(found) == len(keys) and {r["node"]: r["least"] for r in found} == expected
    assert smallest_keys(members, spark.createDataFrame([], "a long, b long")).exceptAll(members).count() == 0


def test_near_stars_need_one_round(spark):
    """Each round has a fixed cost in tasks and files, however few links it has."""
    links = [(i, i % 10) for i in range(10, 400)] + [(3, 4), (7, 8), (8, 9)]
    steps = list(contractions(spark.createDataFrame(links, "a long, b long")))
    assert len(steps) <= 2
