"""Search and evaluation jobs over a document corpus and a table of query texts.

Inputs are two tables in ``data_dir``:

* ``documents`` (doc_id, text, lang, source): the corpus. Its searchable
  fields are ``question`` (text before the first newline), ``answer`` (the
  rest) and ``section`` (the source name); ``lang`` is an exact-match filter.
* ``benchmark`` (item_id, text): the queries. A document is relevant to an
  item when it contains the item's text verbatim.

Each job returns a DataFrame; nothing is collected except collection
statistics (one number per field).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import after_first_line, first_line, tokens
from quarry.operators import metrics as M
from quarry.operators.containment import containment_pairs
from quarry.operators.fusion import rrf, rrf_sweep
from quarry.operators.lexical import (
    bm25_field_scores,
    bm25_topk,
    combine_fields,
    query_terms,
    rank_hits,
    tfidf_document_norms,
    tfidf_topk,
)
from quarry.operators.phrases import phrase_scores
from quarry.operators.ranking import number_rows, top_k
from quarry.operators.textindex import (
    TextIndex,
    build_index,
    index_documents,
    open_index,
    postings_table,
    store_index,
    term_statistics,
    text_fields,
    token_fields,
)
from quarry.session import new_run_dir, persist_parquet, read_table, spread, stored_once

FIELD_BOOSTS = {"question": 3.0, "answer": 1.0, "section": 0.5}


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))


def load_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The query table: (query_id, text)."""
    return read_table(spark, data_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")


def document_fields(docs: DataFrame) -> DataFrame:
    """doc_id, question, answer, section, lang."""
    return docs.select(
        "doc_id",
        first_line("text").alias("question"),
        after_first_line("text").alias("answer"),
        F.col("source").alias("section"),
        "lang",
    )


def field_index(docs: DataFrame, keys=(), vocabulary: DataFrame | None = None):
    """Index of the question, answer and section fields (``vocabulary`` restricts terms, for BM25 only)."""
    f = document_fields(docs)
    fields = text_fields(f, "doc_id", {"question": "question", "answer": "answer", "section": "section"}, keys)
    return build_index(fields, keys, vocabulary)


def stored_field_index(docs: DataFrame) -> TextIndex:
    """The whole field index with its document norms, opened if an earlier run stored it for the same documents."""
    def build(path: str) -> None:
        idx = field_index(docs)
        store_index(replace(idx, norms=tfidf_document_norms(idx)), path)

    return open_index(docs.sparkSession, stored_once(docs.sparkSession, "document_search_index", docs, build))


# ---------------------------------------------------------------- single runs


def bm25_run(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """BM25 over the whole text, top k per query."""
    qt = query_terms(queries, "query_id", "text")
    idx = index_documents(docs, vocabulary=qt)
    return bm25_topk(qt, idx, k)


def tfidf_run(docs: DataFrame, queries: DataFrame, k: int, boosts=FIELD_BOOSTS) -> DataFrame:
    """Boosted multi-field TF-IDF cosine search, top k per query."""
    idx = stored_field_index(docs)
    qt = query_terms(queries, "query_id", "text")
    return tfidf_topk(qt, idx, k, boosts).select("query_id", "doc_id", "rank", "score")


def qrels(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Relevant pairs: the query text occurs verbatim (case-sensitive) in the document."""
    return containment_pairs(queries, docs, "query_id", "text", "doc_id", "text")


def bm25_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """BM25 (k1 1.2, b 0.75) over ``documents.text`` for every benchmark item, top 10."""
    return bm25_run(load_documents(spark, data_dir), load_queries(spark, data_dir), k)


def tfidf_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Boosted TF-IDF search over question, answer and section fields, top 5."""
    return tfidf_run(load_documents(spark, data_dir), load_queries(spark, data_dir), k)


def best_field_search(spark: SparkSession, data_dir: str, lang: str = "en", k: int = 5) -> DataFrame:
    """Per-field BM25, each document scored by its best boosted field, within one language.

    The language is an equi-join key between query terms and postings, so it is
    applied before the top-k while statistics stay whole-collection.
    """
    docs = load_documents(spark, data_dir)
    qt = query_terms(load_queries(spark, data_dir), "query_id", "text").withColumn("lang", F.lit(lang))
    idx = field_index(docs, keys=("lang",), vocabulary=qt)
    scores = combine_fields(bm25_field_scores(qt, idx), {"question": 3.0, "answer": 1.0, "section": 1.0}, "max")
    return rank_hits(scores, k)


def most_fields_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per-field BM25 with field statistics, boosted scores added."""
    docs = load_documents(spark, data_dir)
    qt = query_terms(load_queries(spark, data_dir), "query_id", "text")
    idx = field_index(docs, vocabulary=qt)
    return bm25_topk(qt, idx, k, {"question": 3.0, "answer": 1.0, "section": 1.0})


def cross_fields_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """BM25 over question, answer and section treated as one field.

    The blended field's term counts, lengths and document frequencies are those
    of the concatenated token lists.
    """
    f = document_fields(load_documents(spark, data_dir))
    blended = F.concat(tokens("question"), tokens("answer"), tokens("section"))
    qt = query_terms(load_queries(spark, data_dir), "query_id", "text")
    idx = build_index(token_fields(f, "doc_id", {"all": blended}), vocabulary=qt)
    return bm25_topk(qt, idx, k)


# ---------------------------------------------------------------- phrases


def phrase_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Documents holding the query's token sequence at consecutive positions, ranked by BM25."""
    queries = load_queries(spark, data_dir).select("query_id", tokens("text").alias("tokens"))
    vocabulary = queries.select(F.explode("tokens").alias("term"))
    idx = index_documents(load_documents(spark, data_dir), vocabulary=vocabulary, positions=True)
    return rank_hits(phrase_scores(queries, idx), k, positive_only=False)


def phrase_prefix_search(
    spark: SparkSession, data_dir: str, k: int = 10, n_expansions: int = 50, prefix_len: int = 3
) -> DataFrame:
    """Three-token phrase followed by a word starting with the typed prefix.

    The prefix expands to the ``n_expansions`` lexicographically smallest corpus
    terms that start with it (joined on the term's leading characters, per
    distinct prefix, so a popular prefix is expanded once). Each expansion makes
    a phrase of its own; a document's score is that of the best one it holds.
    """
    idx = index_documents(load_documents(spark, data_dir), positions=True)
    q = load_queries(spark, data_dir).withColumn("qtoks", tokens("text")).filter(F.size("qtoks") >= 4)
    q = q.select(
        "query_id",
        F.slice("qtoks", 1, 3).alias("base"),
        F.substring(F.element_at("qtoks", 4), 1, prefix_len).alias("prefix"),
    )
    vocab = idx.terms.select("term").distinct()
    prefixes = q.select("prefix").distinct().withColumn("plen", F.length("prefix"))
    expanded = None
    for n in range(1, prefix_len + 1):
        part = prefixes.filter(F.col("plen") == n).join(
            vocab.withColumn("prefix", F.substring("term", 1, n)).filter(F.length("term") >= n), "prefix"
        )
        expanded = part if expanded is None else expanded.unionByName(part)
    expanded = top_k(expanded.withColumn("neg", F.lit(0.0)), ["prefix"], "neg", n_expansions, ["term"], "exp_rank")
    phrases = q.join(expanded.select("prefix", F.col("term").alias("expansion")), "prefix").select(
        "query_id", "expansion", F.concat("base", F.array("expansion")).alias("tokens"))
    best = phrase_scores(phrases, idx, ("query_id", "expansion")).groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
    return rank_hits(best, k, positive_only=False)


# ---------------------------------------------------------------- multi-query


def multi_query_retrieval(spark: SparkSession, data_dir: str, n_keywords: int = 3, k: int = 5) -> DataFrame:
    """Search each of a query's first distinct keywords alone, pool hits, keep first occurrences.

    A single-keyword BM25 ranking depends only on the keyword, so each distinct
    keyword is searched once and shared by every query that uses it.
    """
    docs = load_documents(spark, data_dir)
    kw = load_queries(spark, data_dir).select(
        "query_id", F.posexplode(F.slice(F.array_distinct(tokens("text")), 1, n_keywords)).alias("pos", "term")
    ).withColumn("keyword_no", (F.col("pos") + 1).cast("int"))
    idx = index_documents(docs, vocabulary=kw)
    distinct_kw = kw.select(F.col("term").alias("kw")).distinct()
    kq = distinct_kw.select(F.col("kw").alias("query_id"), F.col("kw").alias("term")).withColumn("qtf", F.lit(1))
    hits = rank_hits(bm25_field_scores(kq, idx).select("query_id", "doc_id", "score"), k)
    hits = hits.select(F.col("query_id").alias("term"), "doc_id", F.col("rank").alias("hit_rank"))
    pooled = kw.join(hits, "term").select("query_id", "keyword_no", "hit_rank", "doc_id")
    first = pooled.groupBy("query_id", "doc_id").agg(
        F.min(F.struct("keyword_no", "hit_rank")).alias("f")
    ).select("query_id", "doc_id", F.col("f.keyword_no").alias("keyword_no"), F.col("f.hit_rank").alias("hit_rank"))
    out = number_rows(first, ["query_id"], ["keyword_no", "hit_rank"], "position")
    return out.select(
        "query_id", F.col("position").cast("int").alias("position"), "doc_id",
        F.col("keyword_no").cast("int").alias("keyword_no"), F.col("hit_rank").cast("int").alias("hit_rank"),
    )


# ---------------------------------------------------------------- evaluation


def _labelled_bm25(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    docs = load_documents(spark, data_dir)
    queries = load_queries(spark, data_dir)
    # The run is read twice: for its hits, and for the queries without any.
    run = persist_parquet(bm25_run(docs, queries, k), new_run_dir(spark, "labelled_run"))
    return M.label_run(run, qrels(docs, queries), queries)


def label_run_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BM25 top-10 run with each hit marked relevant, plus empty rows for queries without hits."""
    return _labelled_bm25(spark, data_dir)


def retrieval_hit_rate_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hit_rate_mrr(_labelled_bm25(spark, data_dir))


def mrr_all_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mrr_all_hits(_labelled_bm25(spark, data_dir))


def precision_recall_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return M.precision_recall(_labelled_bm25(spark, data_dir, k), k)


def mean_average_precision(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return M.mean_average_precision(_labelled_bm25(spark, data_dir, k), k)


def ndcg_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return M.ndcg(_labelled_bm25(spark, data_dir, k), k)


def mean_first_relevant_rank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return M.mean_first_rank(_labelled_bm25(spark, data_dir, k), k)


def expected_reciprocal_rank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return M.expected_reciprocal_rank(_labelled_bm25(spark, data_dir, k), k)


def per_query_auc(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return M.per_query_auc(_labelled_bm25(spark, data_dir, k), k)


def rrf_fusion(spark: SparkSession, data_dir: str, depth: int = 20, k: float = 60.0, top: int = 10) -> DataFrame:
    """Reciprocal rank fusion of the BM25 and TF-IDF runs (each cut to ``depth``)."""
    docs = load_documents(spark, data_dir)
    queries = load_queries(spark, data_dir)
    return rrf([bm25_run(docs, queries, depth), tfidf_run(docs, queries, depth)], k=k, base=1, top=top)


def compare_retrievers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Hit rate and MRR of BM25, TF-IDF and their fusion on the same queries and qrels."""
    docs = load_documents(spark, data_dir)
    queries = load_queries(spark, data_dir)
    # Each run feeds both its own evaluation and the fusion; written once
    # (at most 20 rows per query) instead of being scored twice.
    out = new_run_dir(spark, "compare_retrievers")
    bm = persist_parquet(bm25_run(docs, queries, 20), f"{out}/bm25")
    tf = persist_parquet(tfidf_run(docs, queries, 20), f"{out}/tfidf")
    fused = rrf([bm, tf], k=60.0, base=1, top=k)
    runs = (
        bm.filter(F.col("rank") <= k).withColumn("system", F.lit("bm25"))
        .unionByName(tf.filter(F.col("rank") <= k).withColumn("system", F.lit("tfidf")))
        .unionByName(fused.withColumn("system", F.lit("rrf")))
    )
    systems = [("bm25",), ("tfidf",), ("rrf",)]
    lab = M.label_run(runs, qrels(docs, queries), queries, ["system"], systems)
    return M.hit_rate_mrr(lab, ["system"]).select("system", "n_queries", "hit_rate", "mrr")


def rrf_constant_sweep(spark: SparkSession, data_dir: str, ks=(1, 50, 100, 200), depth: int = 20, top: int = 5) -> DataFrame:
    """MRR of RRF for each fusion constant; ``best`` marks the highest, ties to the smallest constant."""
    docs = load_documents(spark, data_dir)
    queries = load_queries(spark, data_dir)
    fused = rrf_sweep([bm25_run(docs, queries, depth), tfidf_run(docs, queries, depth)], ks, top)
    lab = M.label_run(fused, qrels(docs, queries), queries, ["k"], [(float(x),) for x in ks])
    res = M.hit_rate_mrr(lab, ["k"]).select(F.col("k").cast("int").alias("k"), "mrr")
    w = Window.orderBy(F.round("mrr", 12).desc(), F.col("k").asc())
    return res.withColumn("best", F.row_number().over(w) == 1).select("k", "mrr", "best")


def retriever_overlap(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per query, documents found only by BM25, only by TF-IDF, and by both, with Jaccard overlap."""
    docs = load_documents(spark, data_dir)
    queries = load_queries(spark, data_dir)
    a = bm25_run(docs, queries, k).select("query_id", "doc_id", F.lit(True).alias("in_a"))
    b = tfidf_run(docs, queries, k).select("query_id", "doc_id", F.lit(True).alias("in_b"))
    j = a.join(b, ["query_id", "doc_id"], "full_outer")
    in_a = F.coalesce(F.col("in_a"), F.lit(False))
    in_b = F.coalesce(F.col("in_b"), F.lit(False))
    g = j.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.when(in_a & ~in_b, F.col("doc_id")))).alias("only_bm25"),
        F.array_sort(F.collect_list(F.when(in_b & ~in_a, F.col("doc_id")))).alias("only_tfidf"),
        F.array_sort(F.collect_list(F.when(in_a & in_b, F.col("doc_id")))).alias("both"),
        F.count(F.lit(1)).alias("n_union"),
    )
    return g.select(
        "query_id", "only_bm25", "only_tfidf", "both", (F.size("both") / F.col("n_union")).cast("double").alias("jaccard")
    )


# ---------------------------------------------------------------- index


def text_index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: df, cf, and the collection's document count and mean token count."""
    return term_statistics(load_documents(spark, data_dir))


def text_index_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings (term, doc_id, tf, first_pos, doc_len) of the documents table, not persisted."""
    return postings_table(index_documents(load_documents(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables as views, stating what the jobs above
# return; tests compare each job with its statement. They share common table
# expressions, assembled below.

# BM25 (k1 1.2, b 0.75) of every benchmark item against documents.text.
_BM25_CTES = r"""
dt AS (SELECT doc_id, coalesce(regexp_extract_all(lower(text), '[\pL\pN_]{2,}'), []) AS toks FROM documents),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM dt),
post AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(toks) AS term FROM dt) GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM post GROUP BY term),
qt AS (SELECT DISTINCT query_id, term FROM (
  SELECT item_id AS query_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM benchmark)),
bm AS (
  SELECT qt.query_id, post.doc_id, sum(ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5)) * post.tf * 2.2
    / (post.tf + 1.2 * (0.25 + 0.75 * len(dt.toks) / stats.avgdl))) AS score
  FROM qt JOIN post USING (term) JOIN dfs USING (term) JOIN dt USING (doc_id) CROSS JOIN stats
  GROUP BY qt.query_id, post.doc_id
),
bm_ranked AS (
  SELECT query_id, doc_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id)
    AS INTEGER) AS rank, score FROM bm
)"""

# Boosted TF-IDF cosine over question (first line), answer (the rest) and section (source).
_TFIDF_CTES = r"""
fields AS (
  SELECT doc_id, 'question' AS field, CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, 1, strpos(text, chr(10)) - 1)
    ELSE text END AS t FROM documents
  UNION ALL
  SELECT doc_id, 'answer', CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, strpos(text, chr(10)) + 1) ELSE '' END
  FROM documents
  UNION ALL
  SELECT doc_id, 'section', source FROM documents
),
fp AS (SELECT doc_id, field, term, count(*) AS tf FROM (
  SELECT doc_id, field, unnest(regexp_extract_all(lower(t), '[\pL\pN_]{2,}')) AS term FROM fields) GROUP BY ALL),
fdf AS (SELECT field, term, count(*) AS df FROM fp GROUP BY ALL),
nd AS (SELECT count(*) AS n FROM documents),
dw AS (SELECT fp.doc_id, fp.field, fp.term, fp.tf * (ln((1 + nd.n) / (1 + fdf.df)) + 1) AS w
  FROM fp JOIN fdf USING (field, term) CROSS JOIN nd),
dn AS (SELECT doc_id, field, sqrt(sum(w * w)) AS norm FROM dw GROUP BY ALL),
qtf AS (SELECT query_id, term, count(*) AS tf FROM (
  SELECT item_id AS query_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM benchmark) GROUP BY ALL),
qw AS (SELECT qtf.query_id, fdf.field, qtf.term, qtf.tf * (ln((1 + nd.n) / (1 + fdf.df)) + 1) AS w
  FROM qtf JOIN fdf USING (term) CROSS JOIN nd),
qn AS (SELECT query_id, field, sqrt(sum(w * w)) AS norm FROM qw GROUP BY ALL),
fs AS (
  SELECT qw.query_id, dw.doc_id, dw.field, sum(qw.w * dw.w) / (any_value(qn.norm) * any_value(dn.norm)) AS s
  FROM qw JOIN dw USING (field, term) JOIN qn USING (query_id, field) JOIN dn USING (doc_id, field)
  GROUP BY qw.query_id, dw.doc_id, dw.field
),
tf_scores AS (
  SELECT query_id, doc_id, sum(CASE field WHEN 'question' THEN 3.0 WHEN 'answer' THEN 1.0 ELSE 0.5 END * s) AS score
  FROM fs GROUP BY ALL
),
tf_ranked AS (
  SELECT query_id, doc_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id)
    AS INTEGER) AS rank, score FROM tf_scores WHERE score > 0
)"""

# Relevant pairs: the item's text occurs verbatim in the document.
_QRELS_CTES = r"""
qrels AS (SELECT b.item_id AS query_id, d.doc_id FROM benchmark b JOIN documents d ON contains(d.text, b.text)),
nrel AS (SELECT query_id, count(*) AS n FROM qrels GROUP BY 1),
items AS (SELECT DISTINCT item_id AS query_id FROM benchmark)"""

# The BM25 top-10 run labelled against the qrels, one row per hit.
_LABELLED_CTES = _BM25_CTES + "," + _QRELS_CTES + r""",
run AS (
  SELECT r.query_id, r.rank, r.doc_id, q.doc_id IS NOT NULL AS rel
  FROM bm_ranked r LEFT JOIN qrels q ON q.query_id = r.query_id AND q.doc_id = r.doc_id WHERE r.rank <= 10
),
per_q AS (
  SELECT i.query_id, min(run.rank) FILTER (WHERE run.rel) AS first_rel,
    coalesce(sum(1.0 / run.rank) FILTER (WHERE run.rel), 0) AS rr_all,
    count(*) FILTER (WHERE run.rel) AS n_rel_hits, count(run.rank) AS n_hits, coalesce(any_value(nrel.n), 0) AS n_q
  FROM items i LEFT JOIN run USING (query_id) LEFT JOIN nrel USING (query_id) GROUP BY i.query_id
)"""

BM25_SEARCH_SQL = "WITH " + _BM25_CTES + "\nSELECT query_id, doc_id, rank, score FROM bm_ranked WHERE rank <= 10"

TFIDF_SEARCH_SQL = "WITH " + _TFIDF_CTES + "\nSELECT query_id, doc_id, rank, score FROM tf_ranked WHERE rank <= 5"

LABEL_RUN_RELEVANCE_SQL = "WITH " + _LABELLED_CTES + r"""
SELECT i.query_id, run.rank, run.doc_id, run.rel AS relevant, coalesce(nrel.n, 0) AS n_relevant
FROM items i LEFT JOIN run USING (query_id) LEFT JOIN nrel USING (query_id)
"""

RETRIEVAL_HIT_RATE_MRR_SQL = "WITH " + _LABELLED_CTES + r"""
SELECT count(*) AS n_queries, avg(CASE WHEN first_rel IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hit_rate,
  avg(coalesce(1.0 / first_rel, 0.0)) AS mrr FROM per_q
"""

MRR_ALL_HITS_SQL = "WITH " + _LABELLED_CTES + "\nSELECT count(*) AS n_queries, avg(rr_all) AS mrr_total FROM per_q"

PRECISION_RECALL_AT_K_SQL = "WITH " + _LABELLED_CTES + r""",
pr AS (SELECT n_q, n_rel_hits / 10.0 AS p, CASE WHEN n_q > 0 THEN n_rel_hits / n_q END AS r FROM per_q)
SELECT 10 AS k, avg(p) AS precision, avg(r) FILTER (WHERE n_q > 0) AS recall,
  avg(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END) FILTER (WHERE n_q > 0) AS f1,
  count(*) FILTER (WHERE n_q > 0) AS n_judged FROM pr
"""

MEAN_AVERAGE_PRECISION_SQL = "WITH " + _LABELLED_CTES + r""",
prec AS (SELECT query_id, rank, rel, sum(CASE WHEN rel THEN 1 ELSE 0 END) OVER (PARTITION BY query_id ORDER BY rank) AS k_rel
  FROM run),
ap AS (SELECT p.query_id, coalesce(sum(prec.k_rel / prec.rank) FILTER (WHERE prec.rel), 0) / least(any_value(p.n_q), 10) AS ap
  FROM per_q p LEFT JOIN prec USING (query_id) WHERE p.n_q > 0 GROUP BY p.query_id)
SELECT avg(ap) AS map, count(*) AS n_judged FROM ap
"""

NDCG_AT_K_SQL = "WITH " + _LABELLED_CTES + r""",
d AS (SELECT p.query_id, any_value(p.n_q) AS n_q, coalesce(sum(1 / log2(run.rank + 1)) FILTER (WHERE run.rel), 0) AS dcg
  FROM per_q p LEFT JOIN run USING (query_id) WHERE p.n_q > 0 GROUP BY p.query_id),
i AS (SELECT d.query_id, d.dcg / sum(1 / log2(g.i + 1)) AS ndcg FROM d, range(1, 11) g(i) WHERE g.i <= d.n_q
  GROUP BY d.query_id, d.dcg)
SELECT avg(ndcg) AS ndcg, count(*) AS n_judged FROM i
"""

MEAN_FIRST_RELEVANT_RANK_SQL = "WITH " + _LABELLED_CTES + r"""
SELECT avg(first_rel) AS mean_rank, count(first_rel) AS n_hit, count(*) - count(first_rel) AS n_miss FROM per_q
"""

EXPECTED_RECIPROCAL_RANK_SQL = "WITH " + _LABELLED_CTES + r""",
e AS (SELECT query_id, rank, rel,
  coalesce(sum(CASE WHEN rel THEN 1 ELSE 0 END) OVER (PARTITION BY query_id ORDER BY rank
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM run),
q AS (SELECT i.query_id, coalesce(sum(0.5 * pow(0.5, e.before) / e.rank) FILTER (WHERE e.rel), 0) AS err
  FROM items i LEFT JOIN e USING (query_id) GROUP BY i.query_id)
SELECT avg(err) AS err, count(*) AS n_queries FROM q
"""

PER_QUERY_AUC_SQL = "WITH " + _LABELLED_CTES + r"""
SELECT p.query_id, count(*) FILTER (WHERE p.rank < n.rank) / count(*) AS auc,
  CAST(count(DISTINCT p.rank) AS INTEGER) AS n_pos, CAST(count(DISTINCT n.rank) AS INTEGER) AS n_neg
FROM run p JOIN run n ON p.query_id = n.query_id AND p.rel AND NOT n.rel GROUP BY p.query_id
"""

# Both runs cut to 20, fused by reciprocal rank with constant k (rank from 1).
_FUSION_CTES = _BM25_CTES + "," + _TFIDF_CTES + r""",
lists AS (
  SELECT query_id, doc_id, rank FROM bm_ranked WHERE rank <= 20
  UNION ALL SELECT query_id, doc_id, rank FROM tf_ranked WHERE rank <= 20
)"""

RRF_FUSION_SQL = "WITH " + _FUSION_CTES + r""",
fused AS (SELECT query_id, doc_id, sum(1.0 / (60 + rank - 1 + 1)) AS score FROM lists GROUP BY ALL)
SELECT query_id, doc_id, rank, score FROM (
  SELECT query_id, doc_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id)
    AS INTEGER) AS rank, score FROM fused) WHERE rank <= 10
"""

COMPARE_RETRIEVERS_SQL = "WITH " + _FUSION_CTES + "," + _QRELS_CTES + r""",
fused AS (SELECT query_id, doc_id, sum(1.0 / (60 + rank)) AS score FROM lists GROUP BY ALL),
rrf_ranked AS (SELECT query_id, doc_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id)
  AS rank FROM fused),
runs AS (
  SELECT 'bm25' AS system, query_id, doc_id, rank FROM bm_ranked WHERE rank <= 5
  UNION ALL SELECT 'tfidf', query_id, doc_id, rank FROM tf_ranked WHERE rank <= 5
  UNION ALL SELECT 'rrf', query_id, doc_id, rank FROM rrf_ranked WHERE rank <= 5
),
firsts AS (SELECT system, r.query_id, min(rank) AS first_rel FROM runs r JOIN qrels q USING (query_id, doc_id) GROUP BY ALL),
systems AS (SELECT * FROM (VALUES ('bm25'), ('tfidf'), ('rrf')) s(system))
SELECT s.system, count(*) AS n_queries, avg(CASE WHEN f.first_rel IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hit_rate,
  avg(coalesce(1.0 / f.first_rel, 0.0)) AS mrr
FROM systems s CROSS JOIN items i LEFT JOIN firsts f ON f.system = s.system AND f.query_id = i.query_id
GROUP BY s.system
"""

RRF_CONSTANT_SWEEP_SQL = "WITH " + _FUSION_CTES + "," + _QRELS_CTES + r""",
ks AS (SELECT * FROM (VALUES (1), (50), (100), (200)) t(k)),
fused AS (SELECT ks.k, query_id, doc_id, sum(1.0 / (ks.k + rank)) AS score FROM lists CROSS JOIN ks GROUP BY ALL),
ranked AS (SELECT k, query_id, doc_id, row_number() OVER (PARTITION BY k, query_id ORDER BY round(score, 9) DESC, doc_id)
  AS rank FROM fused),
firsts AS (SELECT k, r.query_id, min(rank) AS first_rel FROM ranked r JOIN qrels q USING (query_id, doc_id)
  WHERE rank <= 5 GROUP BY ALL),
m AS (SELECT ks.k, avg(coalesce(1.0 / f.first_rel, 0.0)) AS mrr FROM ks CROSS JOIN items i
  LEFT JOIN firsts f ON f.k = ks.k AND f.query_id = i.query_id GROUP BY ks.k)
SELECT CAST(k AS INTEGER) AS k, mrr, row_number() OVER (ORDER BY round(mrr, 12) DESC, k) = 1 AS best FROM m
"""

RETRIEVER_OVERLAP_SQL = "WITH " + _BM25_CTES + "," + _TFIDF_CTES + r""",
a AS (SELECT query_id, doc_id FROM bm_ranked WHERE rank <= 5),
b AS (SELECT query_id, doc_id FROM tf_ranked WHERE rank <= 5),
j AS (SELECT coalesce(a.query_id, b.query_id) AS query_id, coalesce(a.doc_id, b.doc_id) AS doc_id,
  a.doc_id IS NOT NULL AS in_a, b.doc_id IS NOT NULL AS in_b FROM a FULL JOIN b USING (query_id, doc_id))
SELECT query_id,
  coalesce(list_sort(list(doc_id) FILTER (WHERE in_a AND NOT in_b)), []) AS only_bm25,
  coalesce(list_sort(list(doc_id) FILTER (WHERE in_b AND NOT in_a)), []) AS only_tfidf,
  coalesce(list_sort(list(doc_id) FILTER (WHERE in_a AND in_b)), []) AS both,
  count(*) FILTER (WHERE in_a AND in_b) / count(*) AS jaccard
FROM j GROUP BY query_id
"""

TEXT_INDEX_STATS_SQL = r"""
WITH dt AS (SELECT doc_id, coalesce(regexp_extract_all(lower(text), '[\pL\pN_]{2,}'), []) AS toks FROM documents),
stats AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avg_len FROM dt),
post AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(toks) AS term FROM dt) GROUP BY ALL)
SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf, any_value(stats.n_docs) AS n_docs, any_value(stats.avg_len) AS avg_len
FROM post CROSS JOIN stats GROUP BY term
"""

# Question (first line), answer (the rest) and section (source) token lists per document.
_FIELD_TOKENS_CTES = r"""
ft AS (
  SELECT doc_id, lang,
    coalesce(regexp_extract_all(lower(CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, 1, strpos(text, chr(10)) - 1)
      ELSE text END), '[\pL\pN_]{2,}'), []) AS q_toks,
    coalesce(regexp_extract_all(lower(CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, strpos(text, chr(10)) + 1)
      ELSE '' END), '[\pL\pN_]{2,}'), []) AS a_toks,
    coalesce(regexp_extract_all(lower(source), '[\pL\pN_]{2,}'), []) AS s_toks
  FROM documents
),
fl AS (
  SELECT doc_id, lang, 'question' AS field, q_toks AS toks FROM ft
  UNION ALL SELECT doc_id, lang, 'answer', a_toks FROM ft
  UNION ALL SELECT doc_id, lang, 'section', s_toks FROM ft
),
fstats AS (SELECT field, count(*) AS n, avg(len(toks)) AS avgdl FROM fl GROUP BY field),
fpost AS (SELECT doc_id, field, term, count(*) AS tf FROM (SELECT doc_id, field, unnest(toks) AS term FROM fl) GROUP BY ALL),
fdf AS (SELECT field, term, count(*) AS df FROM fpost GROUP BY ALL),
qt AS (SELECT DISTINCT query_id, term FROM (
  SELECT item_id AS query_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM benchmark)),
fbm AS (
  SELECT qt.query_id, fpost.doc_id, fpost.field, sum(ln(1 + (fstats.n - fdf.df + 0.5) / (fdf.df + 0.5)) * fpost.tf * 2.2
    / (fpost.tf + 1.2 * (0.25 + 0.75 * len(fl.toks) / fstats.avgdl))) AS score
  FROM qt JOIN fpost USING (term) JOIN fdf USING (field, term) JOIN fl USING (doc_id, field) JOIN fstats USING (field)
  GROUP BY qt.query_id, fpost.doc_id, fpost.field
)"""


def _top_sql(scores: str, k: int) -> str:
    return f"""
SELECT query_id, doc_id, CAST(rank AS INTEGER) AS rank, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id) AS rank FROM {scores}
  WHERE score > 0) WHERE rank <= {k}
"""


BEST_FIELD_SEARCH_SQL = "WITH " + _FIELD_TOKENS_CTES + r""",
s AS (SELECT query_id, doc_id, max(CASE field WHEN 'question' THEN 3 * score ELSE score END) AS score
  FROM fbm JOIN documents d USING (doc_id) WHERE d.lang = 'en' GROUP BY ALL)""" + _top_sql("s", 5)

MOST_FIELDS_SEARCH_SQL = "WITH " + _FIELD_TOKENS_CTES + r""",
s AS (SELECT query_id, doc_id, sum(CASE field WHEN 'question' THEN 3 * score ELSE score END) AS score
  FROM fbm GROUP BY ALL)""" + _top_sql("s", 5)

CROSS_FIELDS_SEARCH_SQL = "WITH " + _FIELD_TOKENS_CTES + r""",
blend AS (SELECT doc_id, list_concat(list_concat(q_toks, a_toks), s_toks) AS toks FROM ft),
bstats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM blend),
bpost AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(toks) AS term FROM blend) GROUP BY ALL),
bdf AS (SELECT term, count(*) AS df FROM bpost GROUP BY term),
s AS (
  SELECT qt.query_id, bpost.doc_id, sum(ln(1 + (bstats.n - bdf.df + 0.5) / (bdf.df + 0.5)) * bpost.tf * 2.2
    / (bpost.tf + 1.2 * (0.25 + 0.75 * len(blend.toks) / bstats.avgdl))) AS score
  FROM qt JOIN bpost USING (term) JOIN bdf USING (term) JOIN blend USING (doc_id) CROSS JOIN bstats
  GROUP BY qt.query_id, bpost.doc_id
)""" + _top_sql("s", 5)

PHRASE_SEARCH_SQL = "WITH " + _BM25_CTES + r""",
qp AS (SELECT item_id AS query_id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS qtoks FROM benchmark),
m AS (
  SELECT bm.query_id, bm.doc_id, bm.score FROM bm JOIN qp USING (query_id) JOIN dt USING (doc_id)
  WHERE len(qp.qtoks) > 0
    AND contains(' ' || array_to_string(dt.toks, ' ') || ' ', ' ' || array_to_string(qp.qtoks, ' ') || ' ')
)
SELECT query_id, doc_id, CAST(rank AS INTEGER) AS rank, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id) AS rank FROM m)
WHERE rank <= 10
"""

MULTI_QUERY_RETRIEVAL_SQL = r"""
WITH dt AS (SELECT doc_id, coalesce(regexp_extract_all(lower(text), '[\pL\pN_]{2,}'), []) AS toks FROM documents),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM dt),
post AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(toks) AS term FROM dt) GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM post GROUP BY term),
toks AS (SELECT query_id, unnest(t) AS term, generate_subscripts(t, 1) AS pos FROM (
  SELECT item_id AS query_id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS t FROM benchmark)),
firsts AS (SELECT query_id, term, min(pos) AS p FROM toks GROUP BY ALL),
kw AS (SELECT query_id, term, CAST(row_number() OVER (PARTITION BY query_id ORDER BY p) AS INTEGER) AS keyword_no
  FROM firsts QUALIFY keyword_no <= 3),
hits AS (
  SELECT term, doc_id, row_number() OVER (PARTITION BY term ORDER BY round(score, 9) DESC, doc_id) AS hit_rank FROM (
    SELECT post.term, post.doc_id, ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5)) * post.tf * 2.2
      / (post.tf + 1.2 * (0.25 + 0.75 * len(dt.toks) / stats.avgdl)) AS score
    FROM (SELECT DISTINCT term FROM kw) t JOIN post USING (term) JOIN dfs USING (term) JOIN dt USING (doc_id) CROSS JOIN stats)
  QUALIFY hit_rank <= 5
),
pooled AS (
  SELECT kw.query_id, hits.doc_id, kw.keyword_no, CAST(hits.hit_rank AS INTEGER) AS hit_rank FROM kw JOIN hits USING (term)
  QUALIFY row_number() OVER (PARTITION BY kw.query_id, hits.doc_id ORDER BY kw.keyword_no, hits.hit_rank) = 1
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY keyword_no, hit_rank) AS INTEGER) AS position,
  doc_id, keyword_no, hit_rank FROM pooled
"""

PHRASE_PREFIX_SEARCH_SQL = "WITH " + _BM25_CTES + r""",
q AS (SELECT item_id AS query_id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS t FROM benchmark),
q4 AS (SELECT query_id, list_slice(t, 1, 3) AS base, substring(t[4], 1, 3) AS prefix FROM q WHERE len(t) >= 4),
vocab AS (SELECT DISTINCT term FROM post),
ex AS (
  SELECT prefix, term AS expansion FROM (
    SELECT p.prefix, v.term, row_number() OVER (PARTITION BY p.prefix ORDER BY v.term) AS r
    FROM (SELECT DISTINCT prefix FROM q4) p JOIN vocab v ON starts_with(v.term, p.prefix))
  WHERE r <= 50
),
cand AS (SELECT q4.query_id, q4.base, ex.expansion, list_append(q4.base, ex.expansion) AS phrase FROM q4 JOIN ex USING (prefix)),
m AS (
  SELECT cand.query_id, cand.phrase, dt.doc_id FROM cand JOIN post ON post.term = cand.base[1] JOIN dt USING (doc_id)
  WHERE contains(' ' || array_to_string(dt.toks, ' ') || ' ', ' ' || array_to_string(cand.phrase, ' ') || ' ')
),
contrib AS (
  SELECT post.doc_id, post.term, ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5)) * post.tf * 2.2
    / (post.tf + 1.2 * (0.25 + 0.75 * len(dt.toks) / stats.avgdl)) AS c
  FROM post JOIN dfs USING (term) JOIN dt USING (doc_id) CROSS JOIN stats
),
ms AS (
  SELECT m.query_id, m.doc_id, m.phrase, sum(contrib.c) AS score
  FROM (SELECT query_id, doc_id, phrase, unnest(list_distinct(phrase)) AS term FROM m) m
  JOIN contrib ON contrib.doc_id = m.doc_id AND contrib.term = m.term
  GROUP BY m.query_id, m.doc_id, m.phrase
),
best AS (SELECT query_id, doc_id, max(score) AS score FROM ms GROUP BY ALL)
SELECT query_id, doc_id, CAST(rank AS INTEGER) AS rank, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id) AS rank FROM best)
WHERE rank <= 10
"""
