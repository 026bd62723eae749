"""Removal of repeated strings against a count of all strings."""

from collections import Counter

import numpy as np
import pytest

from quarry.llm import suffix_dedup
from quarry.llm.suffix_dedup import LoserTree, front_coded, remove_repeats


def covered(texts, length):
    """Per text, the maximal spans that repeated strings cover."""
    seen = Counter(t[p:p + length] for t in texts.values() for p in range(len(t) - length + 1))
    spans = {}
    for key, t in texts.items():
        out = []
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                if out and p <= out[-1][1]:
                    out[-1][1] = p + length
                else:
                    out.append([p, p + length])
        spans[key] = out
    return spans


def check(docs, length):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    want = covered(texts, length)
    found = remove_repeats(docs, length).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [[s["start"], s["end"]] for s in r["spans"]] == want[r["doc_id"]], r["doc_id"]
        keep = np.ones(len(texts[r["doc_id"]]), bool)
        for a, b in want[r["doc_id"]]:
            keep[a:b] = False
        assert bytes(r["kept"]) == bytes(np.frombuffer(texts[r["doc_id"]], np.uint8)[keep])


def test_documents(spark, small_dir):
    check(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"), 200)


def test_odd_texts(odd_docs, no_docs):
    check(odd_docs.dropDuplicates(["doc_id"]), 200)
    assert remove_repeats(no_docs).count() == 0


def test_ids_with_several_texts(spark):
    """Made up: id 1 has two texts. What occurs once stays, whatever other texts its id has; repeated rows go whole."""
    rng = np.random.default_rng(2)
    a, b, c = ("".join(rng.choice(list("abcdefghijklmnop "), size=400)) for _ in range(3))
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, a)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 200).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], bytes(r["kept"]).decode()) for r in found) == sorted(
        [(1, 400, ""), (1, 400, b), (2, 400, ""), (3, 400, ""), (3, 400, ""), (0, 400, a)])


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 2])
def test_edges_of_matches(spark, monkeypatch, crowd):
    """Made-up passages of just under and just over the length, cut and joined in many ways.

    The result is the same if nearly every gram counts as a crowded one.
    """
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    rng = np.random.default_rng(5)
    passages = ["".join(rng.choice(list("abcdefgh "), size=n)) for n in (60, 99, 100, 101, 150, 220, 400)]
    texts = []
    for k in range(120):
        parts = rng.choice(len(passages), size=3)
        texts.append("".join(passages[p][rng.integers(0, 30):] + "".join(rng.choice(list("xyz"), size=int(rng.integers(0, 5)))) for p in parts))
    texts += ["ab" * 50, "ab" * 51, "ab" * 200, "x" * 100, "x" * 101, "q" * 100]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), 100)


def test_loser_tree_sorts_and_finds_equals():
    rng = np.random.default_rng(7)
    runs, everything = [], []
    for size in (40, 1, 300, 17, 80):
        rows = sorted({bytes(r) for r in rng.integers(97, 99, (size, 32)).astype(np.uint8) // 98 * 98 * (rng.random((size, 32)) < 0.2)})
        everything += rows
        shared, rest = front_coded(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 32))
        runs.append((shared.tobytes(), rest.tobytes()))
    tree = LoserTree(runs)
    out = []
    for run, equal in tree:
        out.append(tree.heads[run])
        assert equal == (len(out) > 1 and out[-1] == out[-2])
    assert out == sorted(everything)


def test_anchors_do_not_depend_on_blocks(monkeypatch):
    """Long texts are hashed in parts; each anchor is found once, wherever the parts end."""
    raw = np.random.default_rng(9).integers(97, 101, 6000).astype(np.uint8)
    raw[3000:3300] = 97
    offsets, ids = np.array([0, 5200, 5210, 6000]), np.arange(3)

    def found():
        return [(i, p) for _, doc, at in suffix_dedup.anchored_grams(ids, offsets, raw, 100) for i, p in zip(doc.tolist(), at.tolist())]

    whole = found()
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 700)
    assert sorted(found()) == sorted(whole) and len(set(whole)) == len(whole)
