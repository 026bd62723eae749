"""Hard-negative mining against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives
from quarry.llm.hard_negatives import mine_hard_negatives


def expected(rows, is_anchor, low=80, high=100, k=5):
    """(anchor, positive, rank, negative, scores) from every pair of usable rows (id, vector, label)."""
    usable = [(i, tuple(math.floor(256 * x) for x in v), y) for i, v, y in rows
              if v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, a, y in usable:
        if not is_anchor(i):
            continue
        scores = sorted((-sum(p * q for p, q in zip(a, b)), j, z) for j, b, z in usable if j != i and len(a) == len(b))
        for positive, j, _ in [s for s in scores if s[2] == y][:k]:
            fits = [s for s in scores if s[2] != y and low * -positive <= 100 * -s[0] <= high * -positive][:k]
            out += [(i, j, n + 1, h, -positive, -score) for n, (score, h, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("block", [hard_negatives.BLOCK_ROWS, 50])
def test_embeddings(spark, sf_dir, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    found = mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0, low=30)
    want = expected([(r["vec_id"], r["embedding"], r["label"]) for r in vectors.collect()], lambda i: i % 20 == 0, low=30)
    assert sorted(map(tuple, found.collect())) == want and want


def test_odd_vectors(spark):
    """Zero, equal, broken, short and unlabelled vectors, made up; equal scores go by the smaller id."""
    nan, inf = float("nan"), float("inf")
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.integers(-2, 3, 3)], "ab"[k % 2]) for k in range(60)]
    rows += [(100, [0.0] * 3, "a"), (101, [1.0, nan, 0.0], "a"), (102, [inf, 0.0, 0.0], "b"), (103, None, "a"), (104, [1.0, None, 1.0], "b"), (105, [1.0, 1.0, 1.0], None),
             (106, [1.0, 1.0], "a"), (107, [1.0, 1.0], "a"), (108, [1.0, 0.9], "b"), (110, [], "a"), (111, [-0.001] * 3, "b")]
    rows += [(200 + k, [1.0, 1.0, 0.0], "ab"[k % 2]) for k in range(40)]
    table = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, embedding array<double>, label string, rank string")
    found = mine_hard_negatives(table, F.col("vec_id") % 2 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 2 == 0)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 2 == 0).count() == 0
    twice = table.union(table.where("vec_id = 4")).union(table.where("vec_id is null"))
    assert mine_hard_negatives(twice, F.col("vec_id") == 4).count() > 0
