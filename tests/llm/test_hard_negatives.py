"""Hard negatives against a comparison of all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from razao.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def brute_force(rows, positives=5, negatives=10):
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v, _ in rows
            if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    width = max((len(v) for _, _, v in rows), default=0)
    rows = [(i, label, np.pad(v, (0, width - len(v)))) for i, label, v in rows]
    out = []
    for i, label, anchor in rows:
        if i % 10:
            continue
        ranked = sorted((-int(v @ anchor), j, other) for j, other, v in rows)
        near = [(-s, j) for s, j, other in ranked if other == label and j != i][:positives]
        for value, positive in near:
            hard = [(-s, j) for s, j, other in ranked if other != label
                    and 30 * value <= -100 * s <= 90 * value][:negatives]
            out += [(i, positive, rank, j, value, s) for rank, (s, j) in enumerate(hard, 1)]
    return sorted(out)


@pytest.fixture()
def vectors():
    """Made-up vectors: clusters, ties, a rare label and rows that cannot take part."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = []
    for i in range(600):
        near = rng.choice(centres)
        rows.append((i, rng.randrange(3), [c + rng.gauss(0, 0.4) for c in near], "clash"))
    rows += [(600 + i, i % 3, rows[40][2], "clash") for i in range(30)]
    rows += [(640, 9, [1.0] * 6, ""), (650, None, [1.0] * 6, ""), (660, 1, None, ""),
             (670, 1, [1.0, None] * 3, ""), (680, 1, [float("nan")] * 6, ""),
             (690, 1, [float("inf")] * 6, ""), (None, 1, [1.0] * 6, ""), (700, 1, [2.0], ""),
             (710, 2, [], ""), (720, 0, [3e9] * 6, ""), (721, 0, [2e9] * 6, ""),
             (722, 1, [1e9] * 6, "")]
    return rows


def mined(spark, rows):
    found = hard_negatives.mine_hard_negatives(
        hard_negatives.whole_vectors(spark.createDataFrame(rows, SCHEMA)), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                             "negative_score"]
    return sorted(map(tuple, found.collect()))


def test_hard_negatives_equal_those_of_all_comparisons(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", 8)
    want = brute_force(vectors)
    assert len(want) > 1000 and mined(spark, vectors) == want


def test_shards_follow_the_size_of_the_table(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_NUMBERS", 300)
    assert mined(spark, vectors) == brute_force(vectors)


def test_tables_without_results(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, 1, [1.0, 2.0], "")]) == []


def test_a_certified_search_skips_far_cells():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(16, 8)) * 1000
    vectors = (centres[np.arange(4000) % 16] + rng.normal(size=(4000, 8))).astype(np.int64)
    index = hard_negatives.MultiIndex(np.arange(4000), np.zeros(4000, int), vectors)
    scored, scores = [], index.scores
    index.scores = lambda rows, anchor: scored.append(len(rows)) or scores(rows, anchor)
    [(ids, found)] = index.search(vectors[0], np.ones(4000, bool), [(-np.inf, np.inf)], 5)
    exact = vectors @ vectors[0]
    assert found.tolist() == sorted(exact, reverse=True)[:5] and sum(scored) < 1500
