"""FAQ corpus jobs: preparation, keyword-search evaluation, boost tuning and prompts.

Inputs in ``data_dir``:

* ``faq_docs`` (id, course, section, question, answer): FAQ records as exported.
  Ids are short content hashes and are not unique.
* ``faq_nested`` (course, documents array<struct<text, section, question>>).
* ``ground_truth`` (question, course, document): generated questions, each
  made from the record whose id is ``document``.

Because ids repeat, a record is keyed internally by the MD5 of all its
fields (``rid``); the stored id stays a column and decides relevance.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import content_id, strip_bom_and_space
from quarry.operators.lexical import query_terms, tfidf_document_norms, tfidf_topk
from quarry.operators.textindex import TextIndex, build_index, open_index, store_index, text_fields
from quarry.session import new_run_dir, persist_parquet, read_table, spread, stored_once

FAQ_FIELDS = ("question", "answer", "section")
FAQ_BOOSTS = {"question": 3.0, "answer": 1.0, "section": 0.5}

# Boost grid of the tuning sweep: 3 x 4 x 3 = 36 settings.
QUESTION_BOOSTS = (1.0, 2.0, 5.0)
ANSWER_BOOSTS = (1.0, 2.0, 4.0, 10.0)
SECTION_BOOSTS = (0.1, 0.2, 0.5)

DEFAULT_PROMPT_TEMPLATE = "QUESTION: {question}\n\nCONTEXT:\n{context}"


def _row_key(*cols: str):
    return F.md5(F.to_json(F.struct(*cols)))


def faq_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searchable corpus: text fields cleaned, empty questions dropped, exact repeats once."""
    raw = read_table(spark, data_dir, "faq_docs")
    cleaned = raw.select(
        "id",
        "course",
        strip_bom_and_space("section").alias("section"),
        strip_bom_and_space("question").alias("question"),
        strip_bom_and_space("answer").alias("answer"),
    ).filter(F.col("question").isNotNull() & (F.length("question") > 0)).distinct()
    return spread(cleaned.withColumn("rid", _row_key("id", "course", "section", "question", "answer")))


def faq_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation queries: distinct (question, course, document) after cleaning the question."""
    gt = read_table(spark, data_dir, "ground_truth").select(
        strip_bom_and_space("question").alias("question"), "course", "document"
    ).filter(F.col("question").isNotNull() & (F.length("question") > 0)).distinct()
    return gt.withColumn("query_id", _row_key("question", "course", "document"))


def numbered_records(corpus: DataFrame) -> DataFrame:
    """The corpus written once, with ``record_no`` counting up by id, question, answer and record key.

    The number stands for the record in the index and breaks ties, so texts are
    joined to the final hits only.
    """
    ordered = corpus.orderBy("id", "question", "answer", "rid").withColumn("record_no", F.monotonically_increasing_id())
    return persist_parquet(ordered, f"{new_run_dir(corpus.sparkSession, 'faq_records')}/records")


def _faq_index(records: DataFrame, keys=()):
    return build_index(text_fields(spread(records), "record_no", {f: f for f in FAQ_FIELDS}, keys), keys)


def faq_search(corpus: DataFrame, queries: DataFrame, k: int = 5, by_course: bool = True, boosts=FAQ_BOOSTS) -> DataFrame:
    """Boosted TF-IDF search of every query, optionally within the query's course.

    Returns query_id, rid, id, question, answer, section, course, rank, score.
    The course is an equi-join key between query terms and postings, so a
    query with a null course matches nothing and the filter precedes the top-k.
    """
    records = numbered_records(corpus)
    return search_records(records, _faq_index(records, ("course",) if by_course else ()), queries, k, boosts)


def stored_faq_index(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TextIndex]:
    """Numbered records and their index by course, opened if an earlier run stored them for the same FAQ records."""
    def build(path: str) -> None:
        records = numbered_records(faq_corpus(spark, data_dir))
        idx = _faq_index(records, ("course",))
        records.write.parquet(f"{path}/records")
        store_index(replace(idx, norms=tfidf_document_norms(idx)), path)

    source = read_table(spark, data_dir, "faq_docs").select("id", "course", "section", "question", "answer")
    path = stored_once(spark, "faq_search_index", source, build)
    return spark.read.parquet(f"{path}/records"), open_index(spark, path)


def search_records(
    records: DataFrame, idx: TextIndex, queries: DataFrame, k: int = 5, boosts=FAQ_BOOSTS, by_course: bool = True
) -> DataFrame:
    """``faq_search`` over numbered records that are indexed already."""
    qt = query_terms(queries, "query_id", "question", keys=list(idx.keys) if by_course else [])
    ranked = tfidf_topk(qt, idx, k, boosts).withColumnRenamed("doc_id", "record_no")
    return ranked.join(records, "record_no").select(
        "query_id", "rid", "id", "course", "section", "question", "answer",
        F.col("rank").cast("int").alias("rank"), "score",
    )


def _hit_summary(per_query: DataFrame) -> DataFrame:
    return per_query.agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.avg(F.when(F.col("first_rank").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))).alias("hit_rate"),
        F.avg(F.coalesce(F.lit(1.0) / F.col("first_rank"), F.lit(0.0))).alias("mrr"),
    )


def evaluate_faq_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Search every ground-truth question within its course in the stored FAQ index, and score the run.

    Writes the per-query run (rank, hit id, relevance) and the one-row summary
    (n_queries, hit_rate, mrr) to a new run folder; returns the summary.
    """
    queries = faq_queries(spark, data_dir)
    hits = search_records(*stored_faq_index(spark, data_dir), queries, k)
    run = queries.select("query_id", "question", "course", "document").join(
        hits.select("query_id", "rank", F.col("id").alias("hit_id"), "score"), "query_id", "left"
    ).withColumn("relevant", F.when(F.col("rank").isNotNull(), F.col("hit_id") == F.col("document")))
    out = new_run_dir(spark, "evaluate_faq_search")
    run = persist_parquet(run, f"{out}/run")
    per_query = run.groupBy("query_id").agg(F.min(F.when(F.col("relevant"), F.col("rank"))).alias("first_rank"))
    return persist_parquet(_hit_summary(per_query), f"{out}/summary")


def boost_settings_metrics(records: DataFrame, idx: TextIndex, queries: DataFrame, settings: list[tuple], k: int = 5) -> DataFrame:
    """Hit rate and MRR of the boosted search for each (setting_id, question, answer, section boost).

    Every setting ranks all records of every query. Settings where no query
    finds its record still appear, with zeros.
    """
    spark = records.sparkSession
    sids = F.array(*[F.lit(int(setting[0])) for setting in settings])
    boosts = [dict(zip(FAQ_FIELDS, setting[1:])) for setting in settings]
    ranked = tfidf_topk(query_terms(queries, "query_id", "question"), idx, k, boosts).withColumn("sid", F.get(sids, F.col("setting")))
    ranked = ranked.join(records.select(F.col("record_no").alias("doc_id"), "id"), "doc_id")
    rel = ranked.join(queries.select("query_id", "document"), "query_id").filter(F.col("id") == F.col("document"))
    first = rel.groupBy("sid", "query_id").agg(F.min("rank").alias("first_rank"))
    n_q = queries.count()
    per = first.groupBy("sid").agg(F.count(F.lit(1)).alias("n_hit"), F.sum(F.lit(1.0) / F.col("first_rank")).alias("rr"))
    table = spark.createDataFrame(
        [(int(i), float(q), float(a), float(s)) for i, q, a, s in settings], "sid int, qb double, ab double, sb double"
    )
    denom = F.lit(float(n_q)) if n_q else F.lit(None).cast("double")
    return table.join(per, "sid", "left").select(
        "sid",
        F.col("qb").alias("question_boost"),
        F.col("ab").alias("answer_boost"),
        F.col("sb").alias("section_boost"),
        (F.coalesce(F.col("n_hit"), F.lit(0)) / denom).alias("hit_rate"),
        (F.coalesce(F.col("rr"), F.lit(0.0)) / denom).alias("mrr"),
    )


def boost_grid_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Hit rate and MRR for all 36 boost settings without the course filter, ranked by MRR."""
    settings = [
        (i, q, a, s)
        for i, (q, a, s) in enumerate((q, a, s) for q in QUESTION_BOOSTS for a in ANSWER_BOOSTS for s in SECTION_BOOSTS)
    ]
    res = boost_settings_metrics(*stored_faq_index(spark, data_dir), faq_queries(spark, data_dir), settings, k)
    # Metrics equal up to summation order count as ties, broken by the boosts.
    w = Window.orderBy(
        F.round("mrr", 12).desc(), F.round("hit_rate", 12).desc(), "question_boost", "answer_boost", "section_boost"
    )
    return res.drop("sid").withColumn("rank_no", F.row_number().over(w).cast("int"))


def split_queries(queries: DataFrame, val_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """A ``split`` column (validation or test) from a seeded hash of each query's values."""
    u = F.pmod(F.xxhash64(F.lit(seed), "question", "course", "document"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return queries.withColumn("split", F.when(u < val_fraction, F.lit("validation")).otherwise(F.lit("test")))


def random_search_tuning(
    spark: SparkSession, data_dir: str, n_iterations: int = 20, seed: int = 1, k: int = 5,
    ranges=((0.0, 5.0), (0.0, 5.0), (0.0, 1.0)),
) -> DataFrame:
    """Random search of the three field boosts on validation queries, best then scored on test.

    Settings are drawn from a seeded generator (a parameter table of
    ``n_iterations`` rows). The first setting with the highest validation MRR
    wins and is evaluated once on the test queries. Returns one row per
    iteration with its validation metrics; the winner carries ``best`` and the
    test metrics.
    """
    import numpy as np

    rng = np.random.default_rng(seed)
    settings = [
        (i, *[round(float(rng.uniform(lo, hi)), 3) for lo, hi in ranges]) for i in range(n_iterations)
    ]
    stored = stored_faq_index(spark, data_dir)
    queries = split_queries(faq_queries(spark, data_dir))
    val = boost_settings_metrics(*stored, queries.filter(F.col("split") == "validation"), settings, k)
    # Read for the choice of the winner and again for the result.
    val = persist_parquet(val, f"{new_run_dir(spark, 'random_search_tuning')}/validation")
    val_rows = val.orderBy("sid").collect()
    best = max(val_rows, key=lambda r: (r["mrr"] if r["mrr"] is not None else -1.0, -r["sid"])) if val_rows else None
    test = None
    if best is not None:
        test = boost_settings_metrics(*stored, queries.filter(F.col("split") == "test"), [settings[best["sid"]]], k).select(
            "sid", F.col("hit_rate").alias("test_hit_rate"), F.col("mrr").alias("test_mrr")
        )
    res = val.withColumnRenamed("hit_rate", "val_hit_rate").withColumnRenamed("mrr", "val_mrr")
    res = res.withColumn("best", F.col("sid") == F.lit(best["sid"] if best else -1))
    if test is not None:
        res = res.join(test, "sid", "left")
    else:
        res = res.withColumn("test_hit_rate", F.lit(None).cast("double")).withColumn("test_mrr", F.lit(None).cast("double"))
    return res.select(
        F.col("sid").alias("iteration"), "question_boost", "answer_boost", "section_boost",
        "val_hit_rate", "val_mrr", "best", "test_hit_rate", "test_mrr",
    )


def _template_concat(template: str, values: dict) -> Column:
    """Fill ``{name}`` placeholders in one pass (inserted text is never re-scanned)."""
    parts = []
    i = 0
    while i < len(template):
        nxt = None
        for name in values:
            j = template.find("{" + name + "}", i)
            if j >= 0 and (nxt is None or j < nxt[0]):
                nxt = (j, name)
        if nxt is None:
            parts.append(F.lit(template[i:]))
            break
        j, name = nxt
        if j > i:
            parts.append(F.lit(template[i:j]))
        parts.append(F.coalesce(values[name], F.lit("")))
        i = j + len(name) + 2
    return F.concat(*parts) if parts else F.lit("")


def render_prompt(template: str, **values) -> Column:
    """A prompt column from a template with ``{name}`` placeholders and column values."""
    return _template_concat(template, values)


def faq_context(hits: DataFrame) -> DataFrame:
    """One context string per query from its hits in rank order.

    Each hit renders as its section, ``Q: question`` and ``A: answer`` lines
    followed by an empty line; the whole is trimmed of outer white space.
    """
    entry = F.concat(
        F.coalesce("section", F.lit("")), F.lit("\nQ: "), F.coalesce("question", F.lit("")),
        F.lit("\nA: "), F.coalesce("answer", F.lit("")),
    )
    g = hits.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", entry.alias("e")))).alias("entries"),
        F.count(F.lit(1)).alias("n_hits"),
    )
    ctx = F.array_join(F.transform("entries", lambda x: x["e"]), "\n\n")
    return g.select("query_id", strip_bom_and_space(ctx).alias("context"), F.col("n_hits").cast("int").alias("n_hits"))


def build_rag_prompts(spark: SparkSession, data_dir: str, template: str = DEFAULT_PROMPT_TEMPLATE, k: int = 5) -> DataFrame:
    """One prompt per evaluation question from its top-k FAQ hits within its course."""
    queries = faq_queries(spark, data_dir)
    hits = search_records(*stored_faq_index(spark, data_dir), queries, k)
    ctx = faq_context(hits)
    q = queries.join(ctx, "query_id", "left")
    context = F.coalesce(F.col("context"), F.lit(""))
    return q.select(
        "question", "course", "document",
        F.coalesce(F.col("n_hits"), F.lit(0)).cast("int").alias("n_hits"),
        render_prompt(template, question=F.col("question"), context=context).alias("prompt"),
    )


# ---------------------------------------------------------------- preparation


def clean_faq(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise FAQ rows; return (clean, rejected).

    Text fields lose byte-order marks and outer white space; rows without a
    course or a question are rejected with a reason; the id is recomputed from
    the cleaned content and exact repeats collapse.
    """
    c = raw.select(
        "course",
        strip_bom_and_space("section").alias("section"),
        strip_bom_and_space("question").alias("question"),
        strip_bom_and_space("answer").alias("answer"),
    )
    reason = (
        F.when(F.col("course").isNull() | (F.length("course") == 0), F.lit("missing_course"))
        .when(F.col("question").isNull() | (F.length("question") == 0), F.lit("missing_question"))
    )
    c = c.withColumn("reason", reason)
    rejected = c.filter(F.col("reason").isNotNull())
    clean = c.filter(F.col("reason").isNull()).select(
        content_id("course", "question", "answer").alias("id"), "course", "section", "question", "answer"
    ).distinct()
    return clean, rejected


def clean_faq_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean FAQ corpus and the quarantine table; return the clean corpus."""
    clean, rejected = clean_faq(read_table(spark, data_dir, "faq_docs"))
    out = new_run_dir(spark, "clean_faq_documents")
    persist_parquet(rejected, f"{out}/quarantine")
    return persist_parquet(clean, f"{out}/clean")


def audit_doc_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids shared by two or more distinct records, with record and row counts and their courses."""
    raw = read_table(spark, data_dir, "faq_docs").select("id", "course", "section", "question", "answer")
    n_rows = raw.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    records = raw.distinct().groupBy("id").agg(
        F.count(F.lit(1)).alias("n_records"), F.array_sort(F.collect_set("course")).alias("courses")
    ).filter(F.col("n_records") >= 2)
    return records.join(n_rows, "id").select("id", "n_records", "n_rows", "courses")


def flatten_nested(nested: DataFrame) -> DataFrame:
    """One row per array element: parent course, position, section, question, text."""
    return nested.select("course", F.posexplode("documents").alias("pos", "d")).select(
        "course", F.col("pos").cast("int").alias("pos"),
        F.col("d.section").alias("section"), F.col("d.question").alias("question"), F.col("d.text").alias("text"),
    )


def flatten_nested_faq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested per-course FAQ batches and write the flat table."""
    flat = flatten_nested(spread(read_table(spark, data_dir, "faq_nested")))
    return persist_parquet(flat, f"{new_run_dir(spark, 'flatten_nested_faq')}/flat")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables as views, stating what the jobs above
# return; tests compare each job with its statement.

# Unicode white space as RE2 spells it, for trimming like the jobs do.
WHITE_SPACE_SQL = r"[\t\n\x{0B}\f\r\x{85}\pZ]"


def clean_sql(col: str) -> str:
    return f"regexp_replace(replace({col}, chr(65279), ''), '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g')"


# Cleaned corpus, cleaned queries and per-field TF-IDF cosines of every (query, record) pair.
FAQ_FIELD_CTES = rf"""
corpus AS (
  SELECT DISTINCT id, course, {clean_sql('section')} AS section, {clean_sql('question')} AS question,
    {clean_sql('answer')} AS answer FROM faq_docs
),
docs AS (
  SELECT md5(CAST(struct_pack(id := id, course := course, section := section, question := question, answer := answer)
    AS VARCHAR)) AS rid, * FROM corpus WHERE question IS NOT NULL AND length(question) > 0
),
queries AS (
  SELECT md5(CAST(struct_pack(q := question, c := course, d := document) AS VARCHAR)) AS query_id, * FROM (
    SELECT DISTINCT {clean_sql('question')} AS question, course, document FROM ground_truth)
  WHERE question IS NOT NULL AND length(question) > 0
),
fields AS (
  SELECT rid, 'question' AS field, question AS t FROM docs
  UNION ALL SELECT rid, 'answer', answer FROM docs
  UNION ALL SELECT rid, 'section', section FROM docs
),
fp AS (SELECT rid, field, term, count(*) AS tf FROM (
  SELECT rid, field, unnest(regexp_extract_all(lower(t), '[\pL\pN_]{{2,}}')) AS term FROM fields) GROUP BY ALL),
fdf AS (SELECT field, term, count(*) AS df FROM fp GROUP BY ALL),
nd AS (SELECT count(*) AS n FROM docs),
dw AS (SELECT fp.rid, fp.field, fp.term, fp.tf * (ln((1 + nd.n) / (1 + fdf.df)) + 1) AS w
  FROM fp JOIN fdf USING (field, term) CROSS JOIN nd),
dn AS (SELECT rid, field, sqrt(sum(w * w)) AS norm FROM dw GROUP BY ALL),
qtf AS (SELECT query_id, term, count(*) AS tf FROM (
  SELECT query_id, unnest(regexp_extract_all(lower(question), '[\pL\pN_]{{2,}}')) AS term FROM queries) GROUP BY ALL),
qw AS (SELECT qtf.query_id, fdf.field, qtf.term, qtf.tf * (ln((1 + nd.n) / (1 + fdf.df)) + 1) AS w
  FROM qtf JOIN fdf USING (term) CROSS JOIN nd),
qn AS (SELECT query_id, field, sqrt(sum(w * w)) AS norm FROM qw GROUP BY ALL),
fs AS (
  SELECT qw.query_id, dw.rid, dw.field, sum(qw.w * dw.w) / (any_value(qn.norm) * any_value(dn.norm)) AS s
  FROM qw JOIN dw USING (field, term) JOIN qn USING (query_id, field) JOIN dn USING (rid, field)
  GROUP BY qw.query_id, dw.rid, dw.field
),
piv AS (
  SELECT query_id, rid, coalesce(sum(s) FILTER (WHERE field = 'question'), 0) AS sq,
    coalesce(sum(s) FILTER (WHERE field = 'answer'), 0) AS sa, coalesce(sum(s) FILTER (WHERE field = 'section'), 0) AS ss
  FROM fs GROUP BY ALL
)"""

# Top 5 records per query within its course with the default boosts.
_FAQ_HITS_CTES = FAQ_FIELD_CTES + r""",
hits AS (
  SELECT * FROM (
    SELECT p.query_id, d.*, 3.0 * p.sq + p.sa + 0.5 * p.ss AS score,
      row_number() OVER (PARTITION BY p.query_id ORDER BY round(3.0 * p.sq + p.sa + 0.5 * p.ss, 9) DESC, d.id, d.question,
        d.answer) AS rank
    FROM piv p JOIN docs d USING (rid) JOIN queries q USING (query_id)
    WHERE d.course = q.course AND 3.0 * p.sq + p.sa + 0.5 * p.ss > 0
  ) WHERE rank <= 5
)"""

EVALUATE_FAQ_SEARCH_SQL = "WITH " + _FAQ_HITS_CTES + r""",
firsts AS (SELECT q.query_id, min(h.rank) FILTER (WHERE h.id = q.document) AS first_rel
  FROM queries q LEFT JOIN hits h USING (query_id) GROUP BY q.query_id)
SELECT count(*) AS n_queries, avg(CASE WHEN first_rel IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hit_rate,
  avg(coalesce(1.0 / first_rel, 0.0)) AS mrr FROM firsts
"""

BUILD_RAG_PROMPTS_SQL = "WITH " + _FAQ_HITS_CTES + rf""",
ctx AS (
  SELECT query_id, count(*) AS n_hits, string_agg(coalesce(section, '') || chr(10) || 'Q: ' || coalesce(question, '')
    || chr(10) || 'A: ' || coalesce(answer, '') || chr(10), chr(10) ORDER BY rank) AS context
  FROM hits GROUP BY query_id
)
SELECT q.question, q.course, q.document, CAST(coalesce(c.n_hits, 0) AS INTEGER) AS n_hits,
  'QUESTION: ' || q.question || chr(10) || chr(10) || 'CONTEXT:' || chr(10)
    || coalesce(regexp_replace(c.context, '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g'), '') AS prompt
FROM queries q LEFT JOIN ctx c USING (query_id)
"""

BOOST_GRID_SEARCH_SQL = "WITH " + FAQ_FIELD_CTES + r""",
grid AS (SELECT qb, ab, sb FROM (VALUES (1.0), (2.0), (5.0)) a(qb), (VALUES (1.0), (2.0), (4.0), (10.0)) b(ab),
  (VALUES (0.1), (0.2), (0.5)) c(sb)),
ranked AS (
  SELECT * FROM (
    SELECT g.qb, g.ab, g.sb, p.query_id, d.id,
      row_number() OVER (PARTITION BY g.qb, g.ab, g.sb, p.query_id ORDER BY round(g.qb * p.sq + g.ab * p.sa + g.sb * p.ss, 9)
        DESC, d.id, d.question, d.answer) AS rank
    FROM piv p JOIN docs d USING (rid) CROSS JOIN grid g WHERE g.qb * p.sq + g.ab * p.sa + g.sb * p.ss > 0
  ) WHERE rank <= 5
),
firsts AS (SELECT r.qb, r.ab, r.sb, r.query_id, min(r.rank) AS first_rel FROM ranked r JOIN queries q USING (query_id)
  WHERE r.id = q.document GROUP BY ALL),
m AS (
  SELECT g.qb, g.ab, g.sb, count(f.first_rel) / (SELECT count(*) FROM queries) AS hit_rate,
    coalesce(sum(1.0 / f.first_rel), 0) / (SELECT count(*) FROM queries) AS mrr
  FROM grid g LEFT JOIN firsts f USING (qb, ab, sb) GROUP BY ALL
)
SELECT CAST(qb AS DOUBLE) AS question_boost, CAST(ab AS DOUBLE) AS answer_boost, CAST(sb AS DOUBLE) AS section_boost,
  hit_rate, mrr, CAST(row_number() OVER (ORDER BY round(mrr, 12) DESC, round(hit_rate, 12) DESC, qb, ab, sb) AS INTEGER) AS rank_no FROM m
"""

CLEAN_FAQ_DOCUMENTS_SQL = rf"""
WITH c AS (
  SELECT course, {clean_sql('section')} AS section, {clean_sql('question')} AS question, {clean_sql('answer')} AS answer
  FROM faq_docs
)
SELECT DISTINCT substr(md5(course || '-' || question || '-' || coalesce(substr(answer, 1, 10), '')), 1, 8) AS id,
  course, section, question, answer
FROM c WHERE course IS NOT NULL AND length(course) > 0 AND question IS NOT NULL AND length(question) > 0
"""

AUDIT_DOC_ID_COLLISIONS_SQL = """
WITH r AS (SELECT id, count(*) AS n_rows FROM faq_docs GROUP BY id),
d AS (SELECT DISTINCT id, course, section, question, answer FROM faq_docs)
SELECT d.id, count(*) AS n_records, any_value(r.n_rows) AS n_rows,
  coalesce(list_sort(list(DISTINCT d.course) FILTER (WHERE d.course IS NOT NULL)), []) AS courses
FROM d JOIN r USING (id) GROUP BY d.id HAVING count(*) >= 2
"""

FLATTEN_NESTED_FAQ_SQL = """
SELECT course, CAST(pos - 1 AS INTEGER) AS pos, d.section, d.question, d.text FROM (
  SELECT course, unnest(documents) AS d, generate_subscripts(documents, 1) AS pos FROM faq_nested)
"""
