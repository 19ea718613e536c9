"""Hard negatives against a search by brute force, on made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from releval.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, place int"


def brute_force(rows, anchors):
    usable = [(i, y, [math.floor(256 * x) for x in v]) for i, v, y, _ in rows if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, y, v in usable:
        if i not in anchors:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in usable if len(w) == len(v))
        for s, p, _ in [x for x in scores if x[2] == y and x[1] != i][:5]:
            hard = [(j, t) for t, j, z in scores if z != y and -30 * s <= -100 * t <= -90 * s][:10]
            found += [(i, p, rank, j, -s, -t) for rank, (j, t) in enumerate(hard, 1)]
    return sorted(found)


def test_equals_brute_force(spark, monkeypatch):
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.normal(size=21) + (i % 3 == 0)], int(random.integers(3)), 0) for i in range(400)]
    rows += [(i + 400, *rows[i][1:]) for i in range(0, 60, 3)]  # copies, whose scores tie
    rows += [(500, None, 1, 0), (501, [1.0] * 21, None, 0), (None, [1.0] * 21, 1, 0), (502, [None] * 21, 1, 0), (503, [math.nan] * 21, 1, 0), (504, [math.inf] * 21, 1, 0)]
    rows += [(505, [], 1, 0), (506, [], 2, 0), (507, [1.0, 2.0], 1, 0), (508, [1.0, 2.5], 1, 0), (509, [0.5, 1.0], 2, 0)]
    monkeypatch.setattr(hn, "BLOCK_ROWS", 50)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    anchors = {i for i in range(0, 520, 13)} | {500, 501, 503, 505, 507}
    expected = brute_force(rows, anchors)
    assert {507, 0} <= {r[0] for r in expected}
    for sent in (7, 1000):
        found = hn.mine_hard_negatives(vectors, F.col("vec_id").isin(*anchors), anchors_sent=sent)
        assert sorted(map(tuple, found.collect())) == expected


def test_most_rows_are_not_read_to_the_end():
    random = np.random.default_rng(4)
    columns = np.floor(random.normal(size=(64, 2000)) * 20)
    columns[:5] *= 20
    read = []

    def needed(low, high):
        read.append(len(low))
        return high >= hn.nth_largest(low, 5)

    anchor = columns[:, 0]
    rows, scores = hn.vertical_scan(columns, (columns.min(axis=1), columns.max(axis=1)), anchor, np.arange(2000), needed)
    exact = anchor @ columns
    assert sorted(scores)[-5:] == sorted(exact)[-5:] and (exact[rows] == scores).all()
    assert read[-1] < 200


def test_repeated_ids_and_nothing_to_find(spark):
    rows = [(0, [1.0], 1, 0), (0, [1.0], 1, 0), (1, [1.0], 1, 0), (2, [0.5], 2, 0), (2, [0.5], 2, 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hn.mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert hn.mine_hard_negatives(vectors.where("false"), F.col("vec_id") == 0).count() == 0
    assert hn.mine_hard_negatives(vectors, F.lit(False)).count() == 0
