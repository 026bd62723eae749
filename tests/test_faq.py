"""FAQ corpus jobs against DuckDB statements, plus prompt rendering examples."""

from collections import defaultdict

import duckdb
import pytest

from quarry.plans import faq

CASES = [
    (faq.evaluate_faq_search, faq.EVALUATE_FAQ_SEARCH_SQL),
    (faq.build_rag_prompts, faq.BUILD_RAG_PROMPTS_SQL),
    (faq.boost_grid_search, faq.BOOST_GRID_SEARCH_SQL),
    (faq.clean_faq_documents, faq.CLEAN_FAQ_DOCUMENTS_SQL),
    (faq.audit_doc_id_collisions, faq.AUDIT_DOC_ID_COLLISIONS_SQL),
    (faq.flatten_nested_faq, faq.FLATTEN_NESTED_FAQ_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, tables, job, sql, folder, same_rows):
    data_dir = tables(folder)
    same_rows(job(spark, data_dir), sql, data_dir)


def test_template_fills_once(spark):
    df = spark.createDataFrame([("a {context} b", "ctx")], "question string, context string")
    out = df.select(faq.render_prompt("Q={question};C={context}", question=df["question"], context=df["context"]))
    assert out.first()[0] == "Q=a {context} b;C=ctx"


def test_context_layout(spark):
    hits = spark.createDataFrame(
        [("q", 2, "s2", "q2", "a2"), ("q", 1, None, "q1", "a1")],
        "query_id string, rank int, section string, question string, answer string",
    )
    row = faq.faq_context(hits).first()
    assert row["n_hits"] == 2
    assert row["context"] == "Q: q1\nA: a1\n\ns2\nQ: q2\nA: a2"


def test_random_search_matches_all_pairs(spark, small_dir):
    """Every drawn setting ranks all records of every validation query; the first best is scored on the test queries."""
    con = duckdb.connect()
    for table in ("faq_docs", "ground_truth"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small_dir}/{table}.parquet')")
    pairs = defaultdict(list)
    for *query, sq, sa, ss, i, q, a in con.execute("WITH " + faq.FAQ_FIELD_CTES + """
            SELECT q.question, q.course, q.document, sq, sa, ss, d.id, d.question, d.answer FROM piv JOIN docs d USING (rid) JOIN queries q USING (query_id)""").fetchall():
        pairs[tuple(query)].append((sq, sa, ss, i, q, a or ""))
    split = {(r["question"], r["course"], r["document"]): r["split"] for r in faq.split_queries(faq.faq_queries(spark, small_dir)).collect()}

    def mrr(boosts, part):
        found = []
        for query in (q for q in split if split[q] == part):
            scores = [(round(sum(b * x for b, x in zip(boosts, p)), 9), *p[3:]) for p in pairs[query]]
            best = sorted((-s, *rest) for s, *rest in scores if s > 0)[:5]
            found.append(next((1 / (k + 1) for k, hit in enumerate(best) if hit[1] == query[2]), 0.0))
        return sum(found) / len(found)

    rows = faq.random_search_tuning(spark, small_dir, n_iterations=4).orderBy("iteration").collect()
    boosts = [(r["question_boost"], r["answer_boost"], r["section_boost"]) for r in rows]
    values = [mrr(b, "validation") for b in boosts]
    assert [r["val_mrr"] for r in rows] == pytest.approx(values)
    best = max(range(4), key=lambda k: (round(values[k], 12), -k))
    assert [r["best"] for r in rows] == [k == best for k in range(4)]
    assert rows[best]["test_mrr"] == pytest.approx(mrr(boosts[best], "test"))


def test_validation_is_searched_once(spark, small_dir):
    """The winner's test search is all that is left to do when the result is read."""
    plan = faq.random_search_tuning(spark, small_dir, n_iterations=2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapCoGroupsInArrow") == 1
