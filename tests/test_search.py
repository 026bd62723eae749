"""Lexical search, fusion and ranking metrics against DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.textindex import build_index, text_fields
from quarry.plans import corpus_search as cs

CASES = [
    (cs.bm25_search, cs.BM25_SEARCH_SQL),
    (cs.tfidf_search, cs.TFIDF_SEARCH_SQL),
    (cs.label_run_relevance, cs.LABEL_RUN_RELEVANCE_SQL),
    (cs.retrieval_hit_rate_mrr, cs.RETRIEVAL_HIT_RATE_MRR_SQL),
    (cs.mrr_all_hits, cs.MRR_ALL_HITS_SQL),
    (cs.precision_recall_at_k, cs.PRECISION_RECALL_AT_K_SQL),
    (cs.mean_average_precision, cs.MEAN_AVERAGE_PRECISION_SQL),
    (cs.ndcg_at_k, cs.NDCG_AT_K_SQL),
    (cs.mean_first_relevant_rank, cs.MEAN_FIRST_RELEVANT_RANK_SQL),
    (cs.expected_reciprocal_rank, cs.EXPECTED_RECIPROCAL_RANK_SQL),
    (cs.per_query_auc, cs.PER_QUERY_AUC_SQL),
    (cs.rrf_fusion, cs.RRF_FUSION_SQL),
    (cs.compare_retrievers, cs.COMPARE_RETRIEVERS_SQL),
    (cs.rrf_constant_sweep, cs.RRF_CONSTANT_SWEEP_SQL),
    (cs.retriever_overlap, cs.RETRIEVER_OVERLAP_SQL),
    (cs.text_index_stats, cs.TEXT_INDEX_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, tables, job, sql, folder, same_rows):
    data_dir = tables(folder)
    same_rows(job(spark, data_dir), sql, data_dir)


FIELD_CASES = [
    (cs.best_field_search, cs.BEST_FIELD_SEARCH_SQL),
    (cs.most_fields_search, cs.MOST_FIELDS_SEARCH_SQL),
    (cs.cross_fields_search, cs.CROSS_FIELDS_SEARCH_SQL),
    (cs.phrase_search, cs.PHRASE_SEARCH_SQL),
    (cs.multi_query_retrieval, cs.MULTI_QUERY_RETRIEVAL_SQL),
    (cs.phrase_prefix_search, cs.PHRASE_PREFIX_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", FIELD_CASES, ids=[c[0].__name__ for c in FIELD_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_and_phrase_searches_match_sql(spark, tables, job, sql, folder, same_rows):
    data_dir = tables(folder)
    same_rows(job(spark, data_dir), sql, data_dir)


def test_only_texts_are_shuffled_for_an_index(spark):
    """Terms are counted where their document was dealt; documents that share an id are one."""
    docs = spark.createDataFrame([(1, "red fox red"), (2, None), (1, "fox den")], "doc_id long, text string")
    fields = text_fields(docs, "doc_id", {"text": "text"})
    counted = fields.select("field", "doc_id", F.explode("toks").alias("term")).groupBy("field", "term", "doc_id").count()
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning(doc_id" in plan
    index = build_index(fields)
    assert sorted((r["term"], r["doc_id"], r["tf"], r["first_pos"]) for r in index.postings.collect()) == [
        ("den", 1, 1, 1), ("fox", 1, 2, 0), ("red", 1, 2, 0)]
    assert index.n_docs == 3
