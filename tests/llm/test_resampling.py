"""Importance resampling against a count of all word runs."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import queries, resampling
from quarry.llm.resampling import resample_towards


def runs(text, length):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, length + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, length, buckets, percent, min_words):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    found = [(r["doc_id"], *runs(r["text"], length)) for r in docs]
    s = Counter(bucket(f) for _, _, fs in found for f in fs)
    t = Counter(bucket(f) for r in target for f in runs(r["text"], length)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in s}
    rows = []
    for i, n_words, fs in found:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in fs)
        rows.append((i, n_words, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0]))
    ranks = [(*r, k + 1 if k < len(able) * percent // 100 else None) for k, r in enumerate(able)]
    return Counter(ranks + [(*r, None) for r in rows if r[1] < min_words])


def test_documents(spark, sf_dir):
    docs, target = (spark.read.parquet(f"{sf_dir}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    found = queries.draw_benchmark_like_documents(spark, sf_dir)
    want = Counter({(r[0], *r[2:]): n for r, n in expected(docs, target, 1, 10_000, 10, 20).items()})
    assert Counter(map(tuple, found.collect())) == want


@pytest.mark.parametrize("length", [1, 3])
@pytest.mark.parametrize("block", [resampling.BLOCK_BYTES, 10])
def test_odd_texts(spark, odd_docs, no_docs, monkeypatch, length, block):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", block)
    target = odd_docs.where("doc_id % 3 = 0")
    # Made up: a row without an id.
    docs = odd_docs.select("doc_id", "text", "score").union(spark.createDataFrame([(None, "one two two", "x")], "doc_id long, text string, score string"))
    found = resample_towards(docs, target, length=length, buckets=50, percent=60, min_words=1)
    assert Counter(map(tuple, found.collect())) == expected(docs.collect(), target.collect(), length, 50, 60, 1)
    assert resample_towards(no_docs, target).count() == 0
    assert resample_towards(docs, no_docs).count() == docs.count()


def test_prefers_target_like_texts(spark):
    """Half of the made-up texts use the target's words; they fill nearly the whole draw."""
    docs = spark.createDataFrame([(i, " ".join(f"{'ab'[i % 2]}{(i * 7 + k) % 30}" for k in range(40))) for i in range(400)], "doc_id long, text string")
    target = spark.createDataFrame([(" ".join(f"a{k}" for k in range(30)),)], "text string")
    drawn = resample_towards(docs, target).where("rank is not null").collect()
    assert len(drawn) == 40 and all(r["doc_id"] % 2 == 0 for r in drawn)
