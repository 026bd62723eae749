"""The corpus pipeline: every stage on the whole result of the one before."""

import hashlib

import corpus_pipeline as pipeline


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] > counts[3]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert len(rows) == counts[4]
    assert all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in rows)


def test_stages_with_odd_rows(spark, odd_docs, no_docs, small_dir):
    """Null, empty and repeated rows and columns named like results pass every stage."""
    for _, stage in pipeline.STAGES:
        assert stage(spark, no_docs, small_dir).count() == 0
        assert stage(spark, odd_docs, small_dir).count() > 0


def test_exact_copies_are_told_apart_by_id_and_text(spark, small_dir):
    """A document loaded twice stays once, and a copy does not return because its id has another text."""
    # Made up: id 1 is loaded twice, id 2 has a text of its own and a copy, and a null id is repeated.
    rows = [(1, "a text"), (1, "a text"), (2, "a  text"), (2, "its own"), (3, "its own"), (None, "no id"), (None, "no id"), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, digest string")
    kept = pipeline.without_copies(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "no id"), (1, "a text"), (2, "its own"), (4, None)]
