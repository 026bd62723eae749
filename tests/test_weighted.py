"""Block-wise search by term weights against sums over all pairs."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import weighted
from quarry.operators.weighted import weighted_topk


@pytest.mark.parametrize("rows", [400, 1_000_000])
def test_blocks_find_the_best_of_all_pairs(spark, rows):
    """Made-up weights with many ties; small blocks and large ones give the same."""
    rng = random.Random(5)
    terms = [(field, f"w{k}") for field in "ab" for k in range(12)]
    docs = [(d, d % 2, f, t, float(rng.randint(1, 3))) for d in range(300) for f, t in rng.sample(terms, 5)]
    queries = [(f"q{q}", q % 2, f, t, float(rng.randint(1, 3))) for q in range(20) for f, t in rng.sample(terms, 4)]
    settings = [{"a": 1.0, "b": 1.0}, {"a": 0.0, "b": 2.0}]
    scores = defaultdict(float)
    for q, key, f, t, w in queries:
        for d, other, g, u, v in docs:
            if (key, f, t) == (other, g, u):
                for s, boosts in enumerate(settings):
                    scores[q, s, d] += boosts[f] * w * v
    want = set()
    for q, s in {pair[:2] for pair in scores}:
        best = sorted((-x, d) for (q2, s2, d), x in scores.items() if (q2, s2) == (q, s) and x > 0)[:3]
        want |= {(q, s, d, n + 1, -x) for n, (x, d) in enumerate(best)}
    found = weighted_topk(
        spark.createDataFrame(queries, "query_id string, key int, field string, term string, weight double"),
        spark.createDataFrame(docs, "doc_id long, key int, field string, term string, weight double"),
        3, settings, keys=["key"], query_rows=rows, document_rows=rows)
    assert {(r["query_id"], r["setting"], r["doc_id"], r["rank"], r["score"]) for r in found.collect()} == want


@pytest.mark.parametrize("settings", [[[1.0, 2.0]], [[1.0, 2.0], [0.5, 0.0]]])
def test_queries_are_scored_in_batches(monkeypatch, settings):
    """However many queries and common terms are held at once, the made-up weights give the same hits."""
    rng = random.Random(3)

    def weights(name, ids, size):
        rows = [(i, f, f"w{min(rng.randrange(40), rng.randrange(40))}", float(rng.randint(1, 4))) for i in range(ids) for f in "ab" for _ in range(size)]
        return pa.table(dict(zip([name, "field", "term", "weight"], zip(*rows))))

    queries, docs = weights("query_id", 30, 3), weights("doc_id", 700, 6)
    schema = pa.schema({"query_id": pa.int64(), "setting": pa.int32(), "doc_id": pa.int64(), "score": pa.float64()})
    found = []
    for scores, dense in [(1, 1), (5_000, 10_000), (2_000_000, 16_000_000)]:
        monkeypatch.setattr(weighted, "SCORES", scores)
        monkeypatch.setattr(weighted, "DENSE_WEIGHTS", dense)
        found.append(weighted._score_block(queries, docs, ["doc_id"], ["a", "b"], np.array(settings), 4, schema).to_pylist())
    assert len(found[0]) == 30 * 4 * len(settings) and found[0] == found[1] == found[2]


def test_pruning_keeps_the_best(monkeypatch):
    """Made-up documents that share common terms: few of them are scored in full, yet none of the best is lost."""
    rng = np.random.default_rng(4)
    docs = [(d, f"w{t}", float(w)) for d in range(3000) for t, w in zip(set(np.minimum(rng.zipf(1.3, 20), 900).tolist()), rng.integers(1, 9, 20) / 4)]
    df = {t: sum(1 for d in docs if d[1] == t) for t in {d[1] for d in docs}}
    asked = [(q, t, float(np.log(1 + 3000 / df[t]))) for q in range(40) for t in {d[1] for d in docs[q * 50 : q * 50 + 8]}]
    scores = defaultdict(float)
    by_term = defaultdict(list)
    for d, t, w in docs:
        by_term[t].append((d, w))
    for q, t, a in asked:
        for d, w in by_term[t]:
            scores[q, d] += a * w
    want = [d for q in range(40) for _, d in sorted((-round(x, 9), d) for (p, d), x in scores.items() if p == q)[:5]]
    looked_up, calls = weighted._Postings.looked_up, []
    monkeypatch.setattr(weighted._Postings, "looked_up", lambda self, term, asked, docs: calls.append(len(docs)) or looked_up(self, term, asked, docs))
    schema = pa.schema({"query_id": pa.int64(), "setting": pa.int32(), "doc_id": pa.int64(), "score": pa.float64()})
    tables = [pa.table({name: [r[0] for r in rows], "field": ["a"] * len(rows), "term": [r[1] for r in rows], "weight": [r[2] for r in rows]})
              for name, rows in (("query_id", asked), ("doc_id", docs))]
    found = weighted._score_block(*tables, ["doc_id"], ["a"], np.array([[1.0]]), 5, schema)
    assert found["doc_id"].to_pylist() == want
    assert calls and max(calls) < 3000


def test_many_queries_are_scored_together(monkeypatch):
    """Made-up scores that differ by less than single precision tells: one pass estimates all queries, exact sums decide."""
    rng = np.random.default_rng(6)
    docs = [(d, f"w{t}", 1.0 + int(rng.integers(0, 50)) * 1e-8) for d in range(900) for t in rng.choice(30, 3, replace=False).tolist()]
    asked = [(q, f"w{t}", 1.0) for q in range(300) for t in rng.choice(30, 4, replace=False).tolist()]
    scores = defaultdict(float)
    by_term = defaultdict(list)
    for d, t, w in docs:
        by_term[t].append((d, w))
    for q, t, a in asked:
        for d, w in by_term[t]:
            scores[q, d] += a * w
    ranked = defaultdict(list)
    for (q, d), x in scores.items():
        ranked[q].append((-round(x, 9), d))
    want = [d for q in range(300) for _, d in sorted(ranked[q])[:5]]
    estimates, calls = weighted._Postings.estimates, []
    monkeypatch.setattr(weighted._Postings, "estimates", lambda self, *given: calls.append(given[3]) or estimates(self, *given))
    schema = pa.schema({"query_id": pa.int64(), "setting": pa.int32(), "doc_id": pa.int64(), "score": pa.float64()})
    tables = [pa.table({name: [r[0] for r in rows], "field": ["a"] * len(rows), "term": [r[1] for r in rows], "weight": [r[2] for r in rows]})
              for name, rows in (("query_id", asked), ("doc_id", docs))]
    found = weighted._score_block(*tables, ["doc_id"], ["a"], np.array([[1.0]]), 5, schema)
    assert calls == [300]
    place = {}
    for q, d in zip(found["query_id"].to_pylist(), found["doc_id"].to_pylist()):
        place.setdefault(q, []).append(d)
    assert [d for q in range(300) for d in place[q]] == want
