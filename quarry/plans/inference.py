"""Model-driven batch jobs: answering, judging, question generation, enrichment, agents.

Each job builds prompts with column expressions, calls the model through
:func:`quarry.operators.inference.model_map`, parses structured output with
``from_json`` (malformed output becomes UNKNOWN or ``invalid``), and writes
the model results to a run folder before anything else reads them, since
model calls are neither free nor repeatable.

Every job takes a ``factory`` mapping a model name to a model. Jobs over the
call log also take a ``ledger``, a folder of finished calls: with the same one,
a job that was stopped goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.inference import Factory, ask_once, model_map, valid_json
from quarry.operators.lexical import bm25_topk, query_terms
from quarry.operators.ranking import first_per_key, top_k
from quarry.operators.textindex import index_documents
from quarry.plans.corpus_search import load_documents, load_queries
from quarry.plans.faq import faq_context, faq_corpus, faq_queries, render_prompt, search_records, stored_faq_index
from quarry.plans.monitoring import calls
from quarry.session import new_run_dir, path_exists, persist_parquet, read_table

RELEVANCE = ("RELEVANT", "PARTLY_RELEVANT", "NON_RELEVANT")

RAG_TEMPLATE = (
    "You answer course questions using only the context.\n\n"
    "QUESTION: {question}\n\nCONTEXT:\n{context}"
)
RELEVANCE_TEMPLATE = (
    "Task: relevance\n"
    "Rate how relevant the answer is to the question: RELEVANT, PARTLY_RELEVANT or NON_RELEVANT.\n"
    'Respond with JSON {{"Relevance": "...", "Explanation": "..."}}.\n'
    "Question: {question}\nAnswer: {answer}"
)
AQA_TEMPLATE = (
    "Task: answer\n"
    'Compare the generated answer with the original one. Respond with JSON {{"score": "good" or "bad", "reasoning": "..."}}.\n'
    "Question: {question}\nOriginal: {original}\nAnswer: {answer}"
)
TRAJECTORY_TEMPLATE = (
    "Task: trajectory\n"
    'Judge whether the searches suit the question. Respond with JSON {{"score": "good" or "bad", "reasoning": "..."}}.\n'
    "Question: {question}\nTrajectory: {trajectory}"
)
QUESTION_TEMPLATE = (
    'Write five questions a student might ask that this record answers. Respond with JSON {{"questions": [...]}}.\n'
    "Record: {record}"
)
SUMMARY_TEMPLATE = "Summarise in one sentence.\nText: {text}"
REWRITE_TEMPLATE = "Rewrite as a short search query.\nText: {text}"
PAIR_TEMPLATE = "Score how well the passage answers the query.\nQuery: {query}\nPassage: {passage}"
AGENT_TEMPLATE = (
    'Decide the next step. Respond with JSON {{"action": "search", "query": "..."}} or {{"action": "answer", "answer": "..."}}.\n'
    "Question: {question}\nFound: {found}\nRound: {round}"
)


def _fmt(template: str) -> str:
    return template.replace("{{", "{").replace("}}", "}")


def prompt(template: str, **values: Column) -> Column:
    return render_prompt(_fmt(template), **values)


def _persist(df: DataFrame, job: str, name: str = "results") -> DataFrame:
    return persist_parquet(df, f"{new_run_dir(df.sparkSession, job)}/{name}")


# ---------------------------------------------------------------- generic


def batch_model_inference(spark: SparkSession, data_dir: str, factory: Factory, concurrency: int = 4, ledger: str | None = None) -> DataFrame:
    """Answer every stored prompt of the call log with the model named in its row."""
    c = calls(spark, data_dir).select("id", "model", "prompt")
    out = ask_once(c, "prompt", factory, ledger, model_col="model", concurrency=concurrency, retries=3)
    return _persist(out.drop("prompt"), "batch_model_inference")


def structured_output_with_retry(
    spark: SparkSession, data_dir: str, factory: Factory, waits=(1.0, 2.0)
) -> DataFrame:
    """Schema-checked relevance verdicts for logged calls, retried up to three times.

    Output that is not a JSON object with a valid ``Relevance`` is retried
    after one and two seconds; after the last attempt the row keeps the error.
    """
    c = calls(spark, data_dir).select("id", "question", "answer")
    p = c.select("id", prompt(RELEVANCE_TEMPLATE, question=F.col("question"), answer=F.col("answer")).alias("prompt"))
    check = valid_json(["Relevance", "Explanation"], {"Relevance": RELEVANCE})
    out = model_map(p, "prompt", model_name="judge", factory=factory, retries=3, waits=waits, validate=check)
    parsed = F.from_json("answer", "Relevance string, Explanation string", {"allowSingleQuotes": "false"})
    res = out.select(
        "id", parsed["Relevance"].alias("relevance"), parsed["Explanation"].alias("explanation"), "attempts", "error"
    )
    return _persist(res, "structured_output_with_retry")


def judge_calls(batch: DataFrame, factory: Factory, ledger: str | None = None, retries: int = 1, waits=(1.0, 2.0)) -> DataFrame:
    """Relevance verdicts for (id, question, answer) rows; unparseable output becomes UNKNOWN.

    ``prompt_tokens`` and ``completion_tokens`` cover all attempts.
    """
    p = batch.select("id", prompt(RELEVANCE_TEMPLATE, question=F.col("question"), answer=F.col("answer")).alias("prompt"))
    check = valid_json(["Relevance"], {"Relevance": RELEVANCE})
    out = ask_once(p, "prompt", factory, ledger, model_name="judge", retries=retries, waits=waits, validate=check)
    parsed = F.from_json("answer", "Relevance string, Explanation string", {"allowSingleQuotes": "false"})
    rel = parsed["Relevance"]
    return out.select(
        "id",
        F.when(rel.isin(*RELEVANCE), rel).otherwise(F.lit("UNKNOWN")).alias("relevance"),
        parsed["Explanation"].alias("explanation"),
        (F.col("prompt_tokens") * F.col("attempts")).alias("prompt_tokens"), F.col("received_tokens").alias("completion_tokens"),
    )


def judge_relevance(spark: SparkSession, data_dir: str, factory: Factory, ledger: str | None = None) -> DataFrame:
    """Judge every logged call's answer as relevant, partly relevant or non-relevant."""
    return _persist(judge_calls(calls(spark, data_dir).select("id", "question", "answer"), factory, ledger), "judge_relevance")


FEEDBACK_COLUMNS = "id long, conversation_id long, source string, relevance string, explanation string, score int, timestamp timestamp"


def feedback_log(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """The feedback table with the rows that were appended in the folder ``log``, each id once."""
    rows = read_table(spark, data_dir, "call_feedback").select(*[c.split()[0] for c in FEEDBACK_COLUMNS.split(", ")])
    if path_exists(spark, log):
        rows = rows.unionByName(spark.read.schema(FEEDBACK_COLUMNS).parquet(log))
    return rows.dropDuplicates(["id"])


def judge_unjudged_calls(
    spark: SparkSession, data_dir: str, factory: Factory, log: str | None = None, ledger: str | None = None,
    prompt_price: float = 0.15, completion_price: float = 0.60, waits=(1.0, 2.0),
) -> DataFrame:
    """Judge every logged call without a verdict, append the verdicts to the feedback log, and return them.

    Returns id, relevance, explanation and cost in dollars, from the judge's
    prices per million tokens; all attempts count. After three failures a call is
    UNKNOWN, which is no verdict, so the next run tries it again. ``log`` is the
    folder of appended feedback and ``ledger`` that of finished calls; a run that
    was stopped asks only what they lack. Calls with the same question and answer
    share a verdict, and the first of them its cost.
    """
    run = new_run_dir(spark, "judge_unjudged_calls")
    log = log or f"{run}/feedback"
    judged = feedback_log(spark, data_dir, log).where((F.col("source") == "judge") & F.col("relevance").isin(*RELEVANCE)).select(
        F.col("conversation_id").alias("id"))
    open_ = read_table(spark, data_dir, "llm_calls").select("id", "question", "answer").dropDuplicates(["id"]).join(judged, "id", "left_anti")
    verdicts = judge_calls(open_, factory, ledger, retries=3, waits=waits)
    first = open_.groupBy("question", "answer").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("pays"))
    spent = (F.col("prompt_tokens") * prompt_price + F.col("completion_tokens") * completion_price) / 1e6
    verdicts = persist_parquet(verdicts.join(first, "id", "left").select(
        "id", "relevance", "explanation", F.when(F.col("pays"), spent).otherwise(0.0).alias("cost")), f"{run}/verdicts")
    verdicts.select(
        F.xxhash64(F.lit(run), "id").alias("id"), F.col("id").alias("conversation_id"), F.lit("judge").alias("source"), "relevance", "explanation",
        F.lit(None).cast("int").alias("score"), F.current_timestamp().alias("timestamp")).write.mode("append").parquet(log)
    return verdicts


def _verdict(col: str) -> Column:
    v = F.lower(F.trim(F.from_json(F.col(col), "score string, reasoning string", {"allowSingleQuotes": "false"})["score"]))
    return F.when(v.isin("good", "bad"), v).otherwise(F.lit("invalid"))


def _reasoning(col: str) -> Column:
    return F.from_json(F.col(col), "score string, reasoning string", {"allowSingleQuotes": "false"})["reasoning"]


def judge_answer_vs_original(spark: SparkSession, data_dir: str, factory: Factory) -> DataFrame:
    """Judge each generated answer against the original answer as good or bad, with reasoning."""
    a = read_table(spark, data_dir, "rag_answers").distinct().filter(
        F.col("answer_llm").isNotNull() & (F.col("answer_llm") != "")
    )
    p = a.withColumn(
        "prompt",
        prompt(AQA_TEMPLATE, question=F.col("question"), original=F.col("answer_orig"), answer=F.col("answer_llm")),
    )
    out = model_map(p, "prompt", model_name="judge", factory=factory)
    return _persist(
        out.select("question", "document", "model", _verdict("answer").alias("score"), _reasoning("answer").alias("reasoning")),
        "judge_answer_vs_original",
    )


def judge_agent_trajectory(spark: SparkSession, data_dir: str, factory: Factory) -> DataFrame:
    """Judge each agent run twice: its answer against the original, and its search trajectory."""
    r = read_table(spark, data_dir, "agent_runs").distinct()
    calls_arr = F.coalesce(F.col("tool_calls"), F.array().cast("array<struct<name:string,arguments:string>>"))
    trajectory = F.array_join(F.transform(calls_arr, lambda x: F.concat_ws(" ", x["name"], x["arguments"])), "\n")
    r = r.withColumn("run_id", F.md5(F.to_json(F.struct(*r.columns))))
    pa = r.select(
        "run_id",
        prompt(AQA_TEMPLATE, question=F.col("question"), original=F.col("answer_orig"), answer=F.col("answer_agent")).alias("p"),
    )
    pt = r.select("run_id", prompt(TRAJECTORY_TEMPLATE, question=F.col("question"), trajectory=trajectory).alias("p"))
    a = model_map(pa, "p", model_name="judge", factory=factory).select(
        "run_id", _verdict("answer").alias("answer_score"), _reasoning("answer").alias("answer_reasoning")
    )
    t = model_map(pt, "p", model_name="judge", factory=factory).select(
        "run_id", _verdict("answer").alias("trajectory_score"), _reasoning("answer").alias("trajectory_reasoning")
    )
    res = r.select("run_id", "question", "document").join(a, "run_id").join(t, "run_id").drop("run_id")
    return _persist(res, "judge_agent_trajectory")


# ---------------------------------------------------------------- ground truth and answers


def generate_ground_truth(spark: SparkSession, data_dir: str, factory: Factory) -> DataFrame:
    """Several generated user questions per FAQ record: the queries and their relevant record.

    Returns question, course, document (the record id); each question's qrel
    is its document.
    """
    corpus = faq_corpus(spark, data_dir)
    record = F.concat_ws("\n", "section", "question", "answer")
    p = corpus.select("id", "course", "rid", prompt(QUESTION_TEMPLATE, record=record).alias("prompt"))
    out = _persist(model_map(p, "prompt", model_name="question-writer", factory=factory, retries=3), "generate_ground_truth", "raw")
    qs = F.from_json("answer", "questions array<string>", {"allowSingleQuotes": "false"})["questions"]
    return out.select("id", "course", F.posexplode(qs).alias("n", "question")).select(
        "question", "course", F.col("id").alias("document")
    )


def batch_rag_answers(spark: SparkSession, data_dir: str, factory: Factory, k: int = 5) -> DataFrame:
    """Retrieve, prompt and answer every ground-truth question; attach the original answer."""
    corpus = faq_corpus(spark, data_dir)
    queries = faq_queries(spark, data_dir)
    ctx = faq_context(search_records(*stored_faq_index(spark, data_dir), queries, k))
    q = queries.join(ctx, "query_id", "left").withColumn("context", F.coalesce("context", F.lit("")))
    p = q.select("query_id", "question", "course", "document", prompt(RAG_TEMPLATE, question=F.col("question"), context=F.col("context")).alias("prompt"))
    out = _persist(model_map(p, "prompt", model_name="rag", factory=factory, retries=3), "batch_rag_answers", "raw")
    orig = first_per_key(corpus.select(F.col("id").alias("document"), F.col("answer").alias("answer_orig"), "question"), ["document"], ["question"])
    return out.join(orig.drop("question"), "document", "left").select(
        "question", "course", "document", F.col("answer").alias("answer_llm"), "answer_orig",
        "prompt_tokens", "completion_tokens", "latency_s", "error",
    )


def enrich_with_model_chain(spark: SparkSession, data_dir: str, factory: Factory) -> DataFrame:
    """Chain model calls over FAQ records: summarise each answer, then rewrite each question as a query."""
    corpus = faq_corpus(spark, data_dir).select("id", "question", F.col("answer").alias("record_answer"))
    s = model_map(corpus.withColumn("p", prompt(SUMMARY_TEMPLATE, text=F.col("record_answer"))), "p", model_name="summariser", factory=factory)
    s = _persist(s.select("id", "question", F.col("answer").alias("summary")), "enrich_with_model_chain", "summary")
    r = model_map(s.withColumn("p", prompt(REWRITE_TEMPLATE, text=F.col("question"))), "p", model_name="summariser", factory=factory)
    return r.select("id", "question", "summary", F.col("answer").alias("search_query"))


# ---------------------------------------------------------------- rerank and agent


def rerank_with_model(spark: SparkSession, data_dir: str, factory: Factory, depth: int = 20, k: int = 5) -> DataFrame:
    """BM25 candidates per benchmark query, rescored by a pair-scoring model, top k."""
    docs = load_documents(spark, data_dir)
    queries = load_queries(spark, data_dir)
    qt = query_terms(queries, "query_id", "text")
    first = bm25_topk(qt, index_documents(docs, vocabulary=qt), depth)
    pairs = first.join(queries.withColumnRenamed("text", "qtext"), "query_id").join(docs.select("doc_id", "text"), "doc_id")
    p = pairs.select(
        "query_id", "doc_id", F.col("rank").alias("first_rank"),
        prompt(PAIR_TEMPLATE, query=F.col("qtext"), passage=F.col("text")).alias("p"),
    )
    scored = model_map(p, "p", model_name="pair-scorer", factory=factory).withColumn("score", F.col("answer").try_cast("double"))
    scored = _persist(scored.select("query_id", "doc_id", "first_rank", "score"), "rerank_with_model", "scored")
    ranked = top_k(scored.filter(F.col("score").isNotNull()), ["query_id"], "score", k, ["first_rank", "doc_id"])
    return ranked.select("query_id", "doc_id", F.col("rank").cast("int").alias("rank"), "score", "first_rank")


def agentic_retrieval_loop(
    spark: SparkSession, data_dir: str, factory: Factory, max_rounds: int = 3, k: int = 3
) -> DataFrame:
    """Multi-round retrieval for every evaluation question, capped at ``max_rounds``.

    Each round asks the model, for every unfinished question, to search or to
    answer; requested searches run together as one batch search over the FAQ
    corpus; the round's trace and findings are written out before the next
    round reads them, so a lost executor never repeats model calls. Returns
    the trace: one row per question and round with the action taken.
    """
    index = stored_faq_index(spark, data_dir)
    queries = faq_queries(spark, data_dir).select("query_id", "question", "course")
    root = new_run_dir(spark, "agentic_retrieval_loop")
    state = persist_parquet(queries.withColumn("found", F.lit("")), f"{root}/state/round=0")
    traces = []
    for rnd in range(1, max_rounds + 1):
        p = state.withColumn(
            "p", prompt(AGENT_TEMPLATE, question=F.col("question"), found=F.col("found"), round=F.lit(str(rnd)))
        )
        step = model_map(p, "p", model_name="agent", factory=factory, retries=3)
        act = F.from_json("answer", "action string, query string, answer string", {"allowSingleQuotes": "false"})
        step = step.select("query_id", "question", "course", "found", act.alias("a"))
        if rnd == max_rounds:
            step = step.withColumn("a", F.struct(F.lit("answer").alias("action"), F.lit(None).cast("string").alias("query"), F.col("a.answer").alias("answer")))
        step = persist_parquet(step, f"{root}/steps/round={rnd}")
        if rnd == max_rounds:  # nothing is searched any more
            traces.append(step.select(
                "query_id", F.lit(rnd).alias("round"), F.col("a.action").alias("action"), F.col("a.query").alias("search_query"),
                F.lit(0).cast("long").alias("n_hits"), F.col("a.answer").alias("answer")))
            break
        searching = step.filter(F.col("a.action") == "search").select("query_id", "course", F.col("a.query").alias("sq"))
        hits = search_records(*index, searching.select("query_id", "course", F.col("sq").alias("question")), k)
        new_found = hits.groupBy("query_id").agg(
            F.array_join(F.array_sort(F.collect_list(F.struct("rank", F.concat_ws(" ", "question", "answer").alias("t")))).getField("t"), "\n").alias("new"),
            F.count(F.lit(1)).alias("n_hits"),
        )
        trace = step.join(new_found, "query_id", "left").select(
            "query_id", F.lit(rnd).alias("round"), F.coalesce(F.col("a.action"), F.lit("invalid")).alias("action"),
            F.col("a.query").alias("search_query"), F.coalesce("n_hits", F.lit(0)).alias("n_hits"), F.col("a.answer").alias("answer"),
        )
        traces.append(persist_parquet(trace, f"{root}/trace/round={rnd}"))
        state = persist_parquet(
            step.filter(F.col("a.action") == "search").join(new_found, "query_id", "left").select(
                "query_id", "question", "course",
                F.concat_ws("\n", F.col("found"), F.coalesce("new", F.lit(""))).alias("found"),
            ),
            f"{root}/state/round={rnd}",
        )
    out = traces[0]
    for t in traces[1:]:
        out = out.unionByName(t)
    return out.join(queries.select("query_id", "question"), "query_id").select(
        "question", "round", "action", "search_query", "n_hits", "answer"
    )
