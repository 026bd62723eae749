"""Batch model calls over a table of prompts.

``model_map`` applies a supplied model to every row with ``mapInPandas``.
Inside each task a small thread pool bounds concurrent calls (total
concurrency is tasks times threads), every call is timed and retried with
waits, and a failure fills an ``error`` column instead of failing the job.
Results keep row order within a batch.

A model is any object with ``complete(prompt: str) -> str``. A factory maps a
model name to a model, so one table can route rows to several models; it is
called once per task and model name. Model output is not repeatable and calls
cost money, so jobs write results out before reusing them.

``ask_once`` keeps a ledger of finished calls. Each distinct prompt is asked
once, in small tasks whose results are stored as soon as the task ends. After a
failure, or in a later run, only calls that are not in the ledger are made.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir, path_exists, persist_parquet

Factory = Callable[[str], object]

def count_tokens(text: str | None) -> int:
    """Approximate token count: word runs plus other non-space characters."""
    import regex

    if not text:
        return 0
    return len(regex.findall(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]", text))


#: ``received_tokens`` counts the replies of all attempts, usable or not.
OUTPUT_COLUMNS = ("answer string, prompt_tokens int, completion_tokens int, latency_s double, attempts int, error string, "
                  "received_tokens int")


def _call(model, prompt: str, retries: int, waits: Sequence[float], validate: Callable[[str], bool] | None):
    last_error, received = None, 0
    for attempt in range(1, retries + 1):
        t0 = time.perf_counter()
        try:
            out = model.complete(prompt)
            latency = time.perf_counter() - t0
            received += count_tokens(out)
            if validate is not None and not validate(out):
                raise ValueError("output does not match the schema")
            return out, latency, attempt, None, received
        except Exception as exc:
            last_error = f"{type(exc).__name__}: {exc}"
            if attempt < retries:
                time.sleep(waits[min(attempt - 1, len(waits) - 1)] if waits else 0.0)
    return None, None, retries, last_error, received


def model_map(
    df: DataFrame,
    prompt_col: str,
    factory: Factory,
    model_col: str | None = None,
    model_name: str = "default",
    concurrency: int = 4,
    retries: int = 1,
    waits: Sequence[float] = (1.0, 2.0),
    validate: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Append model output columns to every row: answer, token counts, latency, attempts, error.

    Rows are routed by ``model_col`` (or all to ``model_name``). With
    ``retries=3`` and ``waits=(1, 2)`` a failed or invalid call is retried after
    one and then two seconds; the last error is kept in ``error``.
    """
    in_schema = df.schema
    out_schema = in_schema.simpleString()[len("struct<"):-1]
    schema = f"{out_schema}, {OUTPUT_COLUMNS}" if out_schema else OUTPUT_COLUMNS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models: dict[str, object] = {}
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                names = pdf[model_col].tolist() if model_col else [model_name] * len(pdf)
                for n in set(names):
                    if n not in models:
                        models[n] = factory(n)
                prompts = pdf[prompt_col].tolist()
                futures = [
                    pool.submit(_call, models[n], p or "", retries, waits, validate) for n, p in zip(names, prompts)
                ]
                res = [f.result() for f in futures]
                out = pdf.copy()
                out["answer"] = [r[0] for r in res]
                out["prompt_tokens"] = pd.Series([count_tokens(p) for p in prompts], dtype="int32")
                out["completion_tokens"] = pd.Series([count_tokens(r[0]) for r in res], dtype="int32")
                out["latency_s"] = pd.Series([r[1] for r in res], dtype="float64")
                out["attempts"] = pd.Series([r[2] for r in res], dtype="int32")
                out["error"] = [r[3] for r in res]
                out["received_tokens"] = pd.Series([r[4] for r in res], dtype="int32")
                yield out

    return df.mapInPandas(run, schema)


#: Makes Spark move a task's files to their place when the task ends, not when the job does.
TASK_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

LEDGER_COLUMNS = f"digest string, model string, {OUTPUT_COLUMNS}"


def read_ledger(spark, path: str) -> DataFrame:
    """One row per prompt digest and model of the calls stored below ``path``, finished ones before failed ones."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_COLUMNS)
    names = [c.split()[0] for c in OUTPUT_COLUMNS.split(", ")]
    rows = spark.read.schema(LEDGER_COLUMNS).option("recursiveFileLookup", "true").parquet(path)
    best = F.min_by(F.struct(*names), F.struct(F.col("error").isNotNull(), "answer", "latency_s")).alias("best")
    return rows.groupBy("digest", "model").agg(best).select("digest", "model", "best.*")


def ask_once(
    df: DataFrame,
    prompt_col: str,
    factory: Factory,
    ledger: str | None = None,
    model_col: str | None = None,
    model_name: str = "default",
    calls_per_task: int = 200,
    tasks_per_core: int = 64,
    **options,
) -> DataFrame:
    """``model_map`` for every row, but each distinct prompt and model is asked once and stored in ``ledger``.

    The calls are spread over tasks of about ``calls_per_task``, or more calls where
    that would make over ``tasks_per_core``, as each task writes a file. A task's
    results stay when it ends, even if the job fails later. A failed task repeats
    only its own calls; another run with the same ledger makes only the calls that
    it lacks or that ended in an error. Without ``ledger`` the run gets a new one.
    ``options`` go to ``model_map``. Null prompts are asked as empty ones.
    """
    spark = df.sparkSession
    run = new_run_dir(spark, "ask_once")
    ledger = ledger or f"{run}/ledger"
    model = F.coalesce(F.col(model_col).cast("string"), F.lit("")) if model_col else F.lit(model_name)
    prompt = F.coalesce(F.col(prompt_col), F.lit(""))
    keyed = df.withColumn("_digest", F.sha2(prompt, 256)).withColumn("_model", model)
    done = read_ledger(spark, ledger).where("error IS NULL").select("digest", "model")
    asked = keyed.select(F.col("_digest").alias("digest"), F.col("_model").alias("model"), prompt.alias("prompt")).join(
        done, ["digest", "model"], "left_anti").dropDuplicates(["digest", "model"])
    asked = persist_parquet(asked, f"{run}/asked")
    n = asked.count()
    if n:
        tasks = min(-(-n // calls_per_task), tasks_per_core * spark.sparkContext.defaultParallelism)
        answered = model_map(asked.repartition(tasks), "prompt", factory, model_col="model", **options)
        answered.drop("prompt").write.options(**TASK_COMMIT).parquet(f"{ledger}/{run.rsplit('/', 1)[-1]}")
    known = read_ledger(spark, ledger).withColumnsRenamed({"digest": "_digest", "model": "_model"})
    return keyed.join(known, ["_digest", "_model"]).drop("_digest", "_model")


def valid_json(required: Sequence[str], enums: dict[str, Sequence[str]] | None = None) -> Callable[[str], bool]:
    """A validator: the text is a JSON object with the required keys and allowed values."""

    def check(text: str) -> bool:
        try:
            obj = json.loads(text)
        except (TypeError, ValueError):
            return False
        if not isinstance(obj, dict) or any(k not in obj for k in required):
            return False
        for k, allowed in (enums or {}).items():
            if obj.get(k) not in allowed:
                return False
        return True

    return check
