"""Containment pairs against Python's substring test."""

import random

import pytest
from pyspark import cloudpickle

from quarry.operators import containment
from quarry.operators.containment import containment_pairs


def check(spark, patterns, texts):
    rows = [(k, p, "x") for k, p in enumerate(patterns)], [(k, t, "y") for k, t in enumerate(texts)]
    found = containment_pairs(spark.createDataFrame(rows[0], "item_id long, text string, doc_text string"),
                              spark.createDataFrame(rows[1], "doc_id long, text string, pattern string")).collect()
    want = {(i, k) for i, p in enumerate(patterns) for k, t in enumerate(texts) if p is not None and t is not None and p in t}
    assert len(found) == len(want) and set(map(tuple, found)) == want


@pytest.mark.parametrize("block", [containment.BLOCK_BYTES, 50])
def test_all_lengths(spark, monkeypatch, block):
    """Made-up texts of few letters, so that short patterns are everywhere; texts are cut at every kind of edge."""
    cloudpickle.register_pickle_by_value(containment)
    monkeypatch.setattr(containment, "BLOCK_BYTES", block)
    rng = random.Random(6)
    texts = ["".join(rng.choices("abé ", k=rng.randrange(0, 300))) for _ in range(60)] + [None, "", "a", "日本語のテキスト", "aaaa" * 50]
    patterns = [t[a:a + n] for t in texts if t for n in (1, 2, 7, 8, 9, 15, 16, 31, 64, 200) for a in [rng.randrange(len(t))]]
    check(spark, patterns + [None, "", "A", "abc", "テキ", "aaaa" * 49 + "b", texts[0], texts[0]], texts)
    cloudpickle.unregister_pickle_by_value(containment)


def test_many_patterns(spark):
    """60,000 made-up patterns, every tenth of them cut from a text."""
    texts = [" ".join(f"w{(k * 7919 + j * 104729) % 100003}" for j in range(40)) for k in range(6000)]
    patterns = [texts[k // 10][5:60] if k % 10 == 0 else f"w{k} is not in any text w{k}" for k in range(60_000)]
    found = containment_pairs(spark.createDataFrame(list(enumerate(patterns)), "item_id long, text string"),
                              spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(10 * k, k) for k in range(6000)} <= set(map(tuple, found)) and all(patterns[r["query_id"]] in texts[r["doc_id"]] for r in found)


def test_no_patterns(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert containment_pairs(none, spark.createDataFrame([(1, "a")], "doc_id long, text string")).count() == 0
