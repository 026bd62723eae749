"""Secret scans against the plain patterns, and the string model on made-up secrets."""

import base64
import hashlib
import random
import re

from quarry.llm import queries
from quarry.llm.secrets import KINDS, find_secrets

#: Every match counts first and is then dropped if it is too short.
PATTERNS = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
            ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]


def plain_findings(text):
    found = [(m.start(), KINDS.index(kind), m.end()) for kind, pattern, good in PATTERNS for m in re.finditer(pattern, text or "", re.ASCII) if good(m)]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def test_documents(spark, sf_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = queries.scan_document_secrets(spark, sf_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        want = plain_findings(texts[r["doc_id"]])
        shown = [f"{k}:{a}:{b}" for k, a, b in want]
        assert r["base_sha256"] == hashlib.sha256(",".join(shown).encode()).hexdigest()
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(sum(k == kind for k, _, _ in want) for kind in KINDS[:3])
        assert [s for s in r["spans"].split(",") if s and not s.startswith("random:")] == shown


def test_odd_texts(spark, odd_docs, no_docs):
    """Made-up credentials; none is real."""
    texts = ['déjà secret: "abcdefgh1" x', "secret: token: abcdefghij", "password=token=abcdefgh", "API_KEY='short' apikey = longenough.", "AKIA1234 AKIA12345678ABCD",
             "f" * 31 + " " + "0" * 32 + "g", 'Token="' + "0a" * 20 + '"', "ſecret=abcdefgh1 toKen=abcdefgh1", None, "x" * 100_000, ("token=" + "ab" * 20 + " ") * 3000]
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, spans string").union(odd_docs.selectExpr("doc_id + 100", "text", "source"))
    found = find_secrets(docs)
    assert found.columns == ["doc_id", "base", "spans"] and found.count() == docs.count()
    by_id = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in found.collect():
        assert [tuple(s) for s in r["base"]] == plain_findings(by_id[r["doc_id"]])
    assert find_secrets(no_docs).count() == 0
    assert all(r["spans"] == r["base"] for r in find_secrets(odd_docs.where("length(text) < 100")).collect())


def test_random_strings_without_a_pattern_are_found(spark):
    """Made-up keys that no pattern covers stand among identifiers of two words; the model tells them apart."""
    rng = random.Random(4)
    words = "user session account request response handler service manager cache index table order price stream batch window".split()

    def identifier():
        return rng.choice(["_", "-", "/"]).join(rng.choice(words) for _ in range(3))

    def key():
        return base64.b64encode(rng.randbytes(24)).decode()

    texts = [f"{identifier()} is {identifier()}, token = {rng.randbytes(20).hex()} {identifier()}" for _ in range(300)]
    hidden = [key() for _ in range(100)]
    texts += [f"{identifier()} ({k}) {identifier()}" for k in hidden]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    added = {(r["doc_id"], texts[r["doc_id"]][s["start"]:s["end"]]) for r in found for s in r["spans"] if s["kind"] == "random"}
    wanted = {(300 + k, text) for k, text in enumerate(hidden)}
    assert len(added & wanted) >= 95 and len(added - wanted) <= 2
