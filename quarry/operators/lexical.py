"""Lexical search of a whole table of queries against a :class:`TextIndex`.

Every search is the same plan: query terms join postings on (field, term[,
filter keys]), per-posting contributions are summed per (query, document), and
the best k per query are kept by :func:`quarry.operators.ranking.top_k`.

* BM25 (Robertson and Zaragoza): ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``,
  ``tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avg_len))``; distinct query
  terms count once.
* TF-IDF cosine (Salton and Buckley): raw tf times ``ln((1 + N) / (1 + df)) + 1``,
  L2-normalised per field on both sides; query terms unknown to a field are ignored.

Statistics always come from the whole collection; exact-match filters (a
course, a language) are extra equi-join keys, applied before the top-k.
Query-term tables are small next to the postings; Spark broadcasts them when
their known size allows and otherwise shuffles with skew-split partitions for
hot terms.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators.ranking import top_k
from quarry.operators.textindex import TextIndex
from quarry.operators.weighted import weighted_topk
from quarry.session import new_run_dir, persist_parquet

K1 = 1.2
B = 0.75


def with_known_size(query_side: DataFrame) -> DataFrame:
    """A query-term table written and read back, so that Spark knows its size and broadcasts it only if it is small.

    The postings then stream through the join in their own partitions; next to a
    large table they are shuffled on the term, and hot terms are split.
    """
    return persist_parquet(query_side, new_run_dir(query_side.sparkSession, "query_terms"))


def query_terms(queries: DataFrame, id_col: str, text_col, keys: Sequence[str] = (), distinct: bool = True) -> DataFrame:
    """(query_id, term, qtf[, keys]) from a query table; ``qtf`` counts repeats in the query."""
    col = F.col(text_col) if isinstance(text_col, str) else text_col
    q = queries.select(F.col(id_col).alias("query_id"), *keys, F.explode(tokens(col)).alias("term"))
    out = q.groupBy("query_id", *keys, "term").agg(F.count(F.lit(1)).cast("int").alias("qtf"))
    return out


def bm25_idf(n_docs) -> Column:
    """BM25 idf of a ``df`` column; ``n_docs`` is a count or a per-field count column."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(float(n_docs))
    return F.log(F.lit(1.0) + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))


def bm25_query_weights(qterms: DataFrame, index: TextIndex, fields: Sequence[str] | None = None) -> DataFrame:
    """The idf of each distinct query term in each field: query_id, term, the shared keys, field, weight."""
    terms = index.terms if fields is None else index.terms.filter(F.col("field").isin(list(fields)))
    qk = [k for k in index.keys if k in qterms.columns]
    return (
        qterms.select("query_id", "term", *qk).distinct()
        .join(terms.select("field", "term", "df"), "term")
        .withColumn("weight", bm25_idf(index.n_docs_col("field")))
        .drop("df")
    )


def bm25_document_weight(index: TextIndex, k1: float = K1, b: float = B) -> Column:
    """What a posting adds to a BM25 score, but for the term's idf."""
    avg = index.avg_len_col("field")
    tf = F.col("tf").cast("double")
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("doc_len") / F.when(avg > 0, avg).otherwise(F.lit(1.0)))
    return tf * F.lit(k1 + 1.0) / (tf + norm)


def bm25_term_scores(
    qterms: DataFrame,
    index: TextIndex,
    fields: Sequence[str] | None = None,
    k1: float = K1,
    b: float = B,
) -> DataFrame:
    """BM25 contribution of each distinct query term: query_id, doc_id, field, term, score."""
    post = index.postings
    if fields is not None:
        post = post.filter(F.col("field").isin(list(fields)))
    qk = [k for k in index.keys if k in qterms.columns]
    qf = bm25_query_weights(qterms, index, fields)
    joined = post.select("field", "term", "doc_id", "tf", "doc_len", *qk).join(with_known_size(qf), ["field", "term", *qk])
    contrib = F.col("weight") * bm25_document_weight(index, k1, b)
    return joined.select("query_id", "doc_id", "field", "term", contrib.alias("score"))


def bm25_field_scores(
    qterms: DataFrame,
    index: TextIndex,
    fields: Sequence[str] | None = None,
    k1: float = K1,
    b: float = B,
) -> DataFrame:
    """BM25 per (query_id, doc_id, field): columns query_id, doc_id, field, score."""
    per_term = bm25_term_scores(qterms, index, fields, k1, b)
    return per_term.groupBy("query_id", "doc_id", "field").agg(F.sum("score").alias("score"))


def tfidf_idf(index: TextIndex) -> DataFrame:
    """Per (field, term): ``idf = ln((1 + N) / (1 + df)) + 1``."""
    n = index.n_docs_col("field")
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return index.terms.select("field", "term", idf.alias("idf"))


def tfidf_document_norms(index: TextIndex) -> DataFrame:
    """L2 norm of each document's TF-IDF vector per field: field, doc_id, dnorm.

    Needs every term of every document: one join of postings to term
    statistics and one grouped sum of squares. The result has one row per
    (field, document) and is joined only to per-pair dot products.
    """
    p = index.postings.select("field", "term", "doc_id", "tf").join(tfidf_idf(index), ["field", "term"])
    return p.groupBy("field", "doc_id").agg(
        F.sqrt(F.sum((F.col("tf") * F.col("idf")) ** 2)).alias("dnorm")
    )


def tfidf_query_weights(qterms: DataFrame, index: TextIndex) -> DataFrame:
    """Normalised query weights times the terms' idf, so that documents need only tf: query_id, field, term, the shared keys, weight."""
    qk = [k for k in index.keys if k in qterms.columns]
    q = qterms.select("query_id", "term", "qtf", *qk).join(tfidf_idf(index), "term").withColumn(
        "qw", F.col("qtf") * F.col("idf")
    )
    qnorm = F.sqrt(F.sum(F.col("qw") * F.col("qw")).over(Window.partitionBy("query_id", "field", *qk)))
    return q.dropna(subset=["query_id", *qk]).select(
        "query_id", "field", "term", *qk, (F.col("qw") / qnorm * F.col("idf")).alias("weight")
    )


def tfidf_field_scores(qterms: DataFrame, index: TextIndex) -> DataFrame:
    """Cosine between query and document TF-IDF vectors per field.

    The document norm is per (field, document), so it divides the summed dot
    product after aggregation: only postings of query terms are joined, and the
    norms meet the much smaller per-pair table. Query terms unknown to a field are ignored.
    Returns query_id, doc_id, field, score.
    """
    qk = [k for k in index.keys if k in qterms.columns]
    qn = tfidf_query_weights(qterms, index)
    post = index.postings.select("field", "term", "doc_id", "tf", *qk)
    dots = post.join(with_known_size(qn), ["field", "term", *qk]).groupBy("query_id", "doc_id", "field").agg(
        F.sum(F.col("weight") * F.col("tf")).alias("dot")
    )
    norms = tfidf_document_norms(index) if index.norms is None else index.norms
    return dots.join(norms, ["field", "doc_id"]).select(
        "query_id", "doc_id", "field", (F.col("dot") / F.col("dnorm")).alias("score")
    )


def pivot_fields(field_scores: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per (query_id, doc_id) with one score column per field (0 when absent)."""
    aggs = [
        F.coalesce(F.sum(F.when(F.col("field") == f, F.col("score"))), F.lit(0.0)).alias(f) for f in fields
    ]
    return field_scores.groupBy("query_id", "doc_id").agg(*aggs)


def combine_fields(field_scores: DataFrame, boosts: Mapping[str, float], how: str = "sum") -> DataFrame:
    """Combine per-field scores into one score per (query_id, doc_id).

    ``how='sum'`` adds boosted field scores (most-fields); ``how='max'`` keeps the
    best boosted field (best-field).
    """
    boost = None
    for f, v in boosts.items():
        cond = F.col("field") == F.lit(f)
        boost = F.when(cond, F.lit(float(v))) if boost is None else boost.when(cond, F.lit(float(v)))
    boosted = field_scores.withColumn("bscore", F.col("score") * boost.otherwise(F.lit(0.0)))
    agg = F.sum("bscore") if how == "sum" else F.max("bscore")
    return boosted.groupBy("query_id", "doc_id").agg(agg.alias("score"))


def rank_hits(scores: DataFrame, k: int | None, tie: Sequence = ("doc_id",), positive_only: bool = True) -> DataFrame:
    """Top-k run table (query_id, doc_id, rank, score) from (query_id, doc_id, score)."""
    s = scores.filter(F.col("score") > 0) if positive_only else scores
    return top_k(s, ["query_id"], "score", k, tie).select(
        "query_id", "doc_id", F.col("rank").cast("int").alias("rank"), F.col("score").cast("double").alias("score")
    )


def bm25_topk(qterms: DataFrame, index: TextIndex, k: int, boosts: Mapping[str, float] | None = None) -> DataFrame:
    """The ``k`` best documents per query by the sum of boosted BM25 field scores: query_id, doc_id, rank, score."""
    boosts = dict(boosts or {field: 1.0 for field in index.avg_len})
    qk = [key for key in index.keys if key in qterms.columns]
    weights = index.postings.select("doc_id", *qk, "field", "term", bm25_document_weight(index).alias("weight"))
    asked = with_known_size(bm25_query_weights(qterms, index, list(boosts)))
    return weighted_topk(asked, weights, k, boosts, keys=qk).select("query_id", "doc_id", "rank", "score")


def tfidf_topk(qterms: DataFrame, index: TextIndex, k: int, boosts: Mapping[str, float] | list[dict[str, float]]) -> DataFrame:
    """The ``k`` best documents per query and setting by boosted TF-IDF cosines: query_id, setting, doc_id, rank, score."""
    qk = [key for key in index.keys if key in qterms.columns]
    asked = with_known_size(tfidf_query_weights(qterms, index))
    used = index.postings.select("doc_id", *qk, "field", "term", "tf").join(asked.select("field", "term").distinct(), ["field", "term"], "left_semi")
    norms = tfidf_document_norms(index) if index.norms is None else index.norms
    weights = used.join(norms, ["field", "doc_id"]).select("doc_id", *qk, "field", "term", (F.col("tf") / F.col("dnorm")).alias("weight"))
    weights = persist_parquet(weights, new_run_dir(weights.sparkSession, "document_weights"))
    return weighted_topk(asked, weights, k, boosts if isinstance(boosts, list) else dict(boosts), keys=qk)


def bm25_search(queries: DataFrame, index: TextIndex, k: int, id_col: str = "query_id", text_col: str = "text") -> DataFrame:
    """Single-field BM25 top-k for every row of ``queries``."""
    return bm25_topk(query_terms(queries, id_col, text_col), index, k)
