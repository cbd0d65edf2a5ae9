"""Hard negatives against a comparison of every anchor with all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from outagekit.llm import hard_negatives

ROW = "vec_id long, embedding array<double>, label int, id string, score int"


def by_comparing_all(rows, every):
    kept = {}
    for own, vector, label, *_ in rows:
        if own is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            kept[own] = min(kept.get(own, row), row)
    found = set()
    for anchor in (k for k in kept if k % every == 0):
        label, vector = kept[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, other == label) for k, (other, v) in kept.items() if k != anchor)
        for p, positive in [(-s, k) for s, k, same in scored if same][:5]:
            hard = [(-s, k) for s, k, same in scored if not same and 80 * p <= -100 * s <= 100 * p][:5]
            found |= {(anchor, positive, rank, k, p, s) for rank, (s, k) in enumerate(hard, 1)}
    return found


def vectors(seed, count, size):
    """Vectors in a few directions, with copies, ties and odd rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(4)]
    rows = [(k, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.randrange(3), "x", 1) for k in range(count)]
    rows += [(count + k, rows[3][1], k % 3, None, None) for k in range(60)]  # one vector many times
    odd = [None, [], [0.0] * size, [None] * size, [math.nan] * size, [math.inf] * size, [0.5], rows[0][1] + [1.0]]
    rows += [(1000 + 10 * k, v, 1, None, None) for k, v in enumerate(odd)]
    return rows + [(None, rows[0][1], 1, None, None), (2000, rows[0][1], None, None, None), rows[0], (10, rows[1][1], 2, None, None)]


@pytest.mark.parametrize("rows_in_cell", [4096, 50])
def test_equals_comparing_all(spark, monkeypatch, rows_in_cell):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", rows_in_cell)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", rows_in_cell // 5)
    rows = vectors(rows_in_cell, 300, 6)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, ROW), F.col("vec_id") % 10 == 0).collect()
    expected = by_comparing_all(rows, 10)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_stops_early_with_exact_places():
    rng = np.random.default_rng(1)
    matrix = rng.integers(-100, 100, (5000, 3)).astype(float)
    ids, lists, anchor = np.arange(5000), np.argsort(matrix, axis=0), np.array([5.0, 0, -7])
    scores = matrix @ anchor
    ((places, found),) = hard_negatives.best_rows(ids, matrix, lists, ids % 2 == 0, anchor, [(-1e9, 800)], 5)
    expected = sorted((k for k in ids if k % 2 == 0 and scores[k] <= 800), key=lambda k: (-scores[k], k))[:5]
    assert places.tolist() == expected and found.tolist() == scores[expected].tolist()


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], ROW), F.lit(True)).count() == 0


def test_pairs_of_cells_and_anchors_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 50)
    spark.range(60).selectExpr("id", "1L AS label", "array(id) AS vector", "array(struct(id AS key, 0L AS low, 9L AS high)) AS windows").createOrReplaceTempView("few")
    anchors = spark.table("few")
    lists = spark.createDataFrame([(0, b"")], "cell long, rows binary")
    plan = hard_negatives._nearest(anchors, lists, 1, 5, True)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
