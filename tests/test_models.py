"""Model-driven jobs with fixed models that the tests define, and vector jobs against NumPy.

All questions, answers and model replies here are made up for the tests.
"""

import datetime as dt
import json
import os
import sys
import time
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from quarry.operators.inference import ask_once, count_tokens, model_map, read_ledger
from quarry.plans import corpus_search, inference
from quarry.streaming import jobs


# Tasks get the models below by value, as they can't import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fixed(reply):
    """A factory whose models answer with ``reply(model name, prompt, number of calls so far)``."""

    class Model:
        def __init__(self, name):
            self.name, self.calls = name, {}

        def complete(self, prompt):
            self.calls[prompt] = self.calls.get(prompt, 0) + 1
            return reply(self.name, prompt, self.calls[prompt])

    return Model


def write(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")


def test_routing_attempts_and_errors(spark):
    def reply(name, prompt, n):
        if prompt == "never" or (prompt == "third" and n < 3):
            raise RuntimeError("busy")
        return f"{name}:{prompt}"

    rows = spark.createDataFrame([("a", "first"), ("b", "third"), ("a", "never")], "model string, prompt string").coalesce(1)
    out = model_map(rows, "prompt", fixed(reply), model_col="model", retries=3, waits=(0.2, 0.3))
    got = {r["prompt"]: (r["answer"], r["attempts"], r["error"]) for r in out.collect()}
    assert got == {"first": ("a:first", 1, None), "third": ("b:third", 3, None), "never": (None, 3, "RuntimeError: busy")}


def counted(folder, reply):
    """Like ``fixed``, but every call leaves a file that names its prompt."""
    def answer(name, prompt, n):
        (folder / f"{prompt}-{uuid.uuid4().hex}").touch()
        return reply(name, prompt, n)
    return fixed(answer)


def asked(folder):
    return Counter(f.name.rpartition("-")[0] for f in folder.iterdir())


def test_a_stopped_run_repeats_only_calls_that_are_not_stored(spark, tmp_path):
    """The first run dies at one prompt. The second asks for what the first had not stored, and the third for nothing."""
    first, second, third = (tmp_path / n for n in ("first", "second", "third"))
    for folder in (first, second, third):
        folder.mkdir()
    rows = spark.createDataFrame([(k, f"p{k % 40}") for k in range(60)] + [(60, None)], "id long, prompt string")

    def deadly(name, prompt, n):
        if prompt == "p7":
            time.sleep(3)  # the other tasks end meanwhile
            os._exit(1)
        return prompt.upper()

    ledger = str(tmp_path / "ledger")
    with pytest.raises(Exception):
        ask_once(rows, "prompt", counted(first, deadly), ledger, calls_per_task=5, concurrency=1).collect()
    stored = {r["answer"] for r in read_ledger(spark, ledger).collect()}
    assert 0 < len(stored) < 41
    out = ask_once(rows, "prompt", counted(second, lambda name, prompt, n: prompt.upper()), ledger, calls_per_task=5).collect()
    assert sorted((r["id"], r["answer"]) for r in out) == [(k, f"P{k % 40}") for k in range(60)] + [(60, "")]
    assert set(asked(second)) == {p for p in [f"p{k}" for k in range(40)] + [""] if p.upper() not in stored} and set(asked(second).values()) == {1}
    assert ask_once(rows, "prompt", counted(third, lambda *a: "new"), ledger).where("answer = 'new'").count() == 0 and not asked(third)


def test_calls_without_a_verdict_are_judged_once(spark, tmp_path):
    """Made-up calls: 1 has a verdict, 2 only a user's vote, 3 an UNKNOWN one; 4 fails at first; 5 repeats 2's question and answer."""
    rows = [(1, "q1", "a"), (2, "q2", "a"), (2, "q2", "a"), (3, "q3", "a"), (4, "q4", "a"), (5, "q2", "a")]
    write(spark, tmp_path, "llm_calls", rows, "id long, question string, answer string")
    feedback = [(1, 1, "judge", "RELEVANT", "e", None), (2, 2, "user", None, None, 1), (3, 3, "judge", "UNKNOWN", None, None), (4, None, "judge", "RELEVANT", None, None)]
    write(spark, tmp_path, "call_feedback", [(*r, dt.datetime(2025, 2, 3)) for r in feedback], inference.FEEDBACK_COLUMNS)
    log, ledger = str(tmp_path / "log"), str(tmp_path / "ledger")

    def judge(broken):
        return fixed(lambda name, prompt, n: "no idea" if broken and "q4" in prompt else '{"Relevance": "NON_RELEVANT", "Explanation": "x"}')

    def run(broken):
        out = inference.judge_unjudged_calls(spark, str(tmp_path), judge(broken), log, ledger, prompt_price=0.0, completion_price=1e6, waits=(0.0,))
        return {r["id"]: (r["relevance"], r["cost"]) for r in out.collect()}

    reply, failed = count_tokens('{"Relevance": "NON_RELEVANT", "Explanation": "x"}'), 3 * count_tokens("no idea")
    assert run(True) == {2: ("NON_RELEVANT", reply), 3: ("NON_RELEVANT", reply), 4: ("UNKNOWN", failed), 5: ("NON_RELEVANT", 0)}
    assert run(False) == {4: ("NON_RELEVANT", reply)}
    assert run(False) == {}
    stored = inference.feedback_log(spark, str(tmp_path), log)
    assert stored.count() == 4 + 4 + 1 and stored.where("source = 'judge' and score is null").count() == 8


@pytest.fixture(scope="module")
def calls_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("calls"))
    write(spark, folder, "llm_calls", [(1, "good question", "x"), (2, "odd question", "y"), (2, "odd question", "y")], "id long, question string, answer string")
    write(spark, folder, "rag_answers", [("q1", "a1", "o", "d", "m"), ("q2", "a2", "o", "d", "m"), ("q3", "", "o", "d", "m")],
          "question string, answer_llm string, answer_orig string, document string, model string")
    write(spark, folder, "agent_runs", [("q1", "a", "o", "d", 0.1, [("search", "deep")]), ("q2", None, "o", "d", 0.1, None)],
          "question string, answer_agent string, answer_orig string, document string, cost double, tool_calls array<struct<name string, arguments string>>")
    return folder


def test_verdicts_are_checked(spark, calls_dir):
    def reply(name, prompt, n):
        return json.dumps({"Relevance": "RELEVANT", "Explanation": "fits"}) if "good question" in prompt else '{"Relevance": "MAYBE"}'

    judged = {r["id"]: r["relevance"] for r in inference.judge_relevance(spark, calls_dir, fixed(reply)).collect()}
    assert judged == {1: "RELEVANT", 2: "UNKNOWN"}
    checked = {r["id"]: tuple(r)[1:] for r in inference.structured_output_with_retry(spark, calls_dir, fixed(reply), waits=(0.0,)).collect()}
    assert checked == {1: ("RELEVANT", "fits", 1, None), 2: (None, None, 3, "ValueError: output does not match the schema")}


def test_answers_and_trajectories_are_judged_apart(spark, calls_dir):
    def reply(name, prompt, n):
        if prompt.startswith("Task: trajectory"):
            return json.dumps({"score": "good" if "deep" in prompt else "bad", "reasoning": "t"})
        return json.dumps({"score": " GOOD ", "reasoning": "r"}) if "q1" in prompt else "no verdict"

    scores = {r["question"]: r["score"] for r in inference.judge_answer_vs_original(spark, calls_dir, fixed(reply)).collect()}
    assert scores == {"q1": "good", "q2": "invalid"}
    runs = {r["question"]: (r["answer_score"], r["trajectory_score"]) for r in inference.judge_agent_trajectory(spark, calls_dir, fixed(reply)).collect()}
    assert runs == {"q1": ("good", "good"), "q2": ("invalid", "bad")}


def test_retrieval_loop_stops_at_the_round_cap(spark, tmp_path):
    write(spark, tmp_path, "faq_docs", [("d1", "c", "s", "install spark", "use the archive")], "id string, course string, section string, question string, answer string")
    write(spark, tmp_path, "ground_truth", [("how to install", "c", "d1"), ("done at once", "c", "d1")], "question string, course string, document string")

    def reply(name, prompt, n):
        return json.dumps({"action": "answer", "answer": "yes"} if "done at once" in prompt else {"action": "search", "query": "install"})

    trace = inference.agentic_retrieval_loop(spark, str(tmp_path), fixed(reply), max_rounds=3).collect()
    got = sorted((r["question"], r["round"], r["action"], r["n_hits"]) for r in trace)
    assert got == [("done at once", 1, "answer", 0), ("how to install", 1, "search", 1), ("how to install", 2, "search", 1), ("how to install", 3, "answer", 0)]


@pytest.fixture(scope="module")
def faq_dir(spark, tmp_path_factory):
    """Made up: two courses with a record about the same thing, and a question about each."""
    folder = str(tmp_path_factory.mktemp("faq"))
    faq = [("r1", "c1", "setup", "install spark", "use the archive"), ("r2", "c2", "setup", "install spark", "ask the admin"), ("r3", "c1", "exam", "exam date", "in may")]
    write(spark, folder, "faq_docs", faq, "id string, course string, section string, question string, answer string")
    write(spark, folder, "ground_truth", [("how to install", "c1", "r1"), ("install it", "c2", "r2"), ("unknown words", "c1", "gone")],
          "question string, course string, document string")
    return folder


def test_generated_questions_keep_their_record(spark, faq_dir):
    def reply(name, prompt, n):
        return "not json" if "exam" in prompt else json.dumps({"questions": [f"{'archive' in prompt} 1?", "two?"]})

    got = sorted(map(tuple, inference.generate_ground_truth(spark, faq_dir, fixed(reply)).collect()))
    assert got == [("False 1?", "c2", "r2"), ("True 1?", "c1", "r1"), ("two?", "c1", "r1"), ("two?", "c2", "r2")]


def test_answers_see_the_records_of_their_course(spark, faq_dir):
    out = inference.batch_rag_answers(spark, faq_dir, fixed(lambda name, prompt, n: prompt)).collect()
    got = {r["question"]: ("archive" in r["answer_llm"], "admin" in r["answer_llm"], r["answer_orig"]) for r in out}
    assert got == {"how to install": (True, False, "use the archive"), "install it": (False, True, "ask the admin"), "unknown words": (False, False, None)}


def test_chained_calls(spark, faq_dir):
    got = {tuple(r) for r in inference.enrich_with_model_chain(spark, faq_dir, fixed(lambda name, prompt, n: prompt.split("Text: ")[1].upper())).collect()}
    assert got == {("r1", "install spark", "USE THE ARCHIVE", "INSTALL SPARK"), ("r2", "install spark", "ASK THE ADMIN", "INSTALL SPARK"), ("r3", "exam date", "IN MAY", "EXAM DATE")}


def test_reranking_follows_the_model(spark, small_dir):
    """The made-up model likes prompts by their length modulo 97; some passages it can't score."""
    def reply(name, prompt, n):
        return "no" if len(prompt) % 5 == 0 else str(len(prompt) % 97)

    texts, queries = ({r[0]: r["text"] for r in spark.read.parquet(f"{small_dir}/{t}.parquet").collect()} for t in ("documents", "benchmark"))
    want = {}
    for r in corpus_search.bm25_search(spark, small_dir, 8).collect():
        score = reply("", inference.PAIR_TEMPLATE.format(query=queries[r["query_id"]], passage=texts[r["doc_id"]]), 1)
        if score != "no":
            want.setdefault(r["query_id"], []).append((-float(score), r["rank"], r["doc_id"]))
    got = {}
    for r in inference.rerank_with_model(spark, small_dir, fixed(reply), depth=8, k=3).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["first_rank"], r["doc_id"]))
    assert got == {q: sorted(hits)[:3] for q, hits in want.items()}


def test_background_judge_asks_once_per_call(spark, small_dir, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def reply(name, prompt, n):
        (calls / uuid.uuid4().hex).touch()
        return json.dumps({"Relevance": "RELEVANT" if len(prompt) % 2 else "NON_RELEVANT", "Explanation": "x"})

    log = spark.read.parquet(f"{small_dir}/llm_calls.parquet").dropDuplicates(["id"]).collect()
    root = str(tmp_path / "out")
    got = {r["id"]: r["relevance"] for r in jobs.background_judge_sample(spark, small_dir, fixed(reply), fraction=1.1, sink_root=root).collect()}
    prompts = {r["id"]: inference.RELEVANCE_TEMPLATE.format(question=r["question"], answer=r["answer"]) for r in log}
    assert got == {i: "RELEVANT" if len(p) % 2 else "NON_RELEVANT" for i, p in prompts.items()}
    assert len(list(calls.iterdir())) == len(set(prompts.values()))
    assert jobs.background_judge_sample(spark, small_dir, fixed(reply), fraction=0.0, sink_root=str(tmp_path / "none")).count() == 0


class Letters:
    """A made-up token encoder: one token per letter, each with a vector of its own; padding would show."""

    def __init__(self):
        self.shapes = []

    def tokenize(self, text):
        return [ord(c) for c in text if c.isalpha()]

    def token_vectors(self, ids, mask):
        self.shapes.append(ids.shape)
        return np.where(mask[:, :, None] > 0, np.stack([ids, ids ** 2 % 101, ids % 7 - 3], axis=2), 1e9)
