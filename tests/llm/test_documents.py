"""Exact duplicates, mixing, languages, quality and token encoding of documents."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import bpe, language, queries
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.language import fit_language_model, identify_language
from quarry.llm.mixing import mix_sources
from quarry.llm.quality import score_quality


def spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def check_exact(docs, found):
    groups = defaultdict(list)
    for r in docs:
        groups[spaced(r["text"])].append(r["doc_id"])
    want = sorted((i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(tuple(r) for r in found.collect()) == want


def test_exact_duplicates(odd_docs, no_docs):
    check_exact(odd_docs.collect(), exact_duplicates(odd_docs))
    assert exact_duplicates(no_docs).count() == 0


def test_exact_duplicates_of_documents(spark, sf_dir):
    check_exact(spark.read.parquet(f"{sf_dir}/documents.parquet").collect(), queries.find_exact_duplicates(spark, sf_dir))


def water_filled(sizes, weights, share, cap):
    """Targets by handing out the excess of capped sources again and again."""
    target = dict.fromkeys(sizes, 0.0)
    left, open_ = share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        left = 0.0
        for s in list(open_):
            if target[s] >= cap * sizes[s]:
                left += target[s] - cap * sizes[s]
                target[s] = cap * sizes[s]
                open_.remove(s)
    return target


def check_mix(docs, found):
    sizes = defaultdict(int)
    for r in docs:
        sizes[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = water_filled(sizes, {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}, 1.5, 2)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in found:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s] / 2 + 1e-6


def test_mix_sources(odd_docs, no_docs):
    found = mix_sources(odd_docs).collect()
    assert len(found) == odd_docs.count()
    check_mix(odd_docs.collect(), found)
    assert mix_sources(no_docs).count() == 0


def test_mix_of_documents_repeats(spark, sf_dir):
    found = queries.mix_document_sources(spark, sf_dir).collect()
    check_mix(spark.read.parquet(f"{sf_dir}/documents.parquet").collect(), found)
    assert sorted(map(str, found)) == sorted(map(str, queries.mix_document_sources(spark, sf_dir).collect()))


def test_language_held_out_accuracy(spark, sf_dir):
    found = queries.predict_languages(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for r in found)
    held = [r["lang_pred"] == r["lang"] for r in found if r["held_out"] and r["lang"]]
    assert sum(held) / len(held) > 0.97


def plain_buckets(text):
    """Buckets of all runs of 2 and 3 characters, with two zeros around the lower-cased text."""
    codes = [0, 0, *map(ord, text.lower()), 0, 0]
    for n in (2, 3):
        for i in range(len(codes) - 2):
            h = codes[i] + n
            for c in codes[i + 1:i + n]:
                h = (h * 0x9E3779B1 + c) % 2 ** 32
            h = (h ^ h >> 15) * 0x85EBCA6B % 2 ** 32
            yield h >> 17


def test_language_scores_match_a_plain_classifier(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", F.substring("text", 1, 300).alias("text"), "lang")
    rows = docs.where("text is not null and lang is not null").collect()
    seen, texts = defaultdict(lambda: defaultdict(lambda: 0.5)), defaultdict(int)
    for r in rows:
        texts[r["lang"]] += 1
        for b in plain_buckets(r["text"]):
            seen[r["lang"]][b] += 1
    whole = {lang: 0.5 * (language.BUCKETS - len(counts)) + sum(counts.values()) for lang, counts in seen.items()}
    found = {r["doc_id"]: r for r in identify_language(docs, fit_language_model(docs)).collect()}
    for r in rows[:60]:
        total = {lang: math.log(texts[lang] / len(rows)) + sum(math.log(counts.get(b, 0.5) / whole[lang]) for b in plain_buckets(r["text"])) for lang, counts in seen.items()}
        best = max(total, key=total.get)
        if any(map(str.isalpha, r["text"])):
            assert found[r["doc_id"]]["lang_pred"] == best
            assert found[r["doc_id"]]["score"] == pytest.approx(1 / sum(math.exp(t - total[best]) for t in total.values()), abs=1e-3)


def test_language_of_odd_texts(odd_docs, no_docs):
    found = identify_language(odd_docs, fit_language_model(odd_docs))
    assert found.columns == ["doc_id", "text", "lang", "source", "size", "lang_pred", "score"]
    for r in found.collect():
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))
    unlearnt = identify_language(odd_docs, fit_language_model(no_docs))
    assert {(r["lang_pred"], r["score"]) for r in unlearnt.collect()} == {("und", 0.0)}


def test_language_scores_do_not_depend_on_neighbours(spark, small_dir, monkeypatch):
    """Each text scores the same by itself, in a batch with others, and cut into blocks."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", F.substring("text", 1, 60).alias("text"), "lang", F.lit("x").alias("Score"))
    model = fit_language_model(docs)
    whole = {r["doc_id"]: r["score"] for r in identify_language(docs, model).collect()}
    monkeypatch.setattr(language, "BLOCK_CHARS", 25)
    for r in identify_language(docs.repartition(7), model).collect():
        assert r["score"] == pytest.approx(whole[r["doc_id"]], abs=1e-9)


def test_quality_held_out_accuracy(spark, tables):
    data_dir = tables("sf0.1")
    found = queries.score_document_quality(spark, data_dir).join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in found) / len(found) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)


def test_quality_of_odd_texts(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (5, 1), (7, 1), (99, 1), (8, None)], "doc_id long, quality int")
    assert score_quality(odd_docs, labels).count() == odd_docs.count()
    assert {r["score"] for r in score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(no_docs, labels).count() == 0


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.read_ranks(spark, bpe.default_rank_file())


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary, special_tokens={})


def test_encoding_odd_texts(odd_docs, no_docs, vocabulary, tokenizer):
    rows = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary).join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        ids = list(struct.unpack(f"<{r['n_tokens']}I", r["ids"]))
        assert ids == tokenizer.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    assert bpe.encode(no_docs, vocabulary).count() == 0


def test_encoding_documents(spark, small_dir, tokenizer):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in queries.encode_documents(spark, small_dir).collect():
        ids = tokenizer.encode_ordinary(texts[r["doc_id"]])
        assert r["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
