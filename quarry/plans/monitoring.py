"""Monitoring jobs over the assistant's call log and its feedback.

Inputs in ``data_dir``:

* ``llm_calls``: one row per model call (id, question, answer, course, model,
  instructions, prompt, token counts, response_time, cost, timestamp).
  Redelivered calls are exact copies sharing an id, so every job counts a
  call once by ``dropDuplicates(["id"])``.
* ``call_feedback``: judge and user feedback rows (id, conversation_id,
  source, relevance, explanation, score, timestamp); copies share an id.
* ``price_list``: dollars per million input and output tokens per model.

All aggregates are plain grouped aggregations (partial aggregation on the map
side, one shuffle on the group key). Sums of money use decimals so results do
not depend on summation order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import preview
from quarry.functions.time import utc_bucket, utc_day
from quarry.operators.percentiles import exact_percentiles
from quarry.plans.upkeep import read_latest
from quarry.session import new_run_dir, persist_parquet, read_table, read_text, run_stamp, write_text

RELEVANCE_VALUES = ("RELEVANT", "PARTLY_RELEVANT", "NON_RELEVANT")
JUDGE_VALUES = ("RELEVANT", "PARTLY_RELEVANT", "NON_RELEVANT", "UNKNOWN")


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call log with each call once."""
    return read_table(spark, data_dir, "llm_calls").dropDuplicates(["id"])


def feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feedback log with each feedback row once."""
    return read_table(spark, data_dir, "call_feedback").dropDuplicates(["id"])


# ---------------------------------------------------------------- cost


def model_prices(models: DataFrame, prices: DataFrame, exact_only: bool = False) -> DataFrame:
    """The price row of each model name: model, price_model, in_price, out_price.

    The longest price-list name contained in the model name wins (case counts;
    equal lengths: first by code points), so its own name comes first. Each
    distinct name's substrings are joined to the list by equality, which holds
    for price lists of any size. With ``exact_only`` only the own name counts.
    """
    names, n = models.where("model IS NOT NULL").select("model").distinct(), F.length("model")
    within = F.flatten(F.transform(
        F.sequence(F.lit(1), n), lambda i: F.transform(F.sequence(F.lit(1), n - i + 1), lambda k: F.col("model").substr(i, k))))
    pieces = F.array("model") if exact_only else F.when(n > 0, F.array_distinct(within)).otherwise(F.array("model"))
    listed = prices.select(
        F.col("model").alias("price_model"), F.col("input_per_million").alias("in_price"), F.col("output_per_million").alias("out_price"))
    best = F.min_by(F.struct(*listed.columns), F.struct(-F.length("price_model"), "price_model")).alias("p")
    return names.select("model", F.explode(pieces).alias("price_model")).join(listed, "price_model").groupBy("model").agg(best).select("model", "p.*")


def priced_calls(call_df: DataFrame, prices: DataFrame, exact_only: bool = False) -> DataFrame:
    """Calls with ``price_model``, ``in_price`` and ``out_price`` (null when unpriced)."""
    return call_df.join(model_prices(call_df, prices, exact_only), "model", "left")


def token_cost(prompt_tokens: Column, completion_tokens: Column, in_price: Column, out_price: Column) -> Column:
    """Exact decimal dollars for token counts at prices per million tokens."""
    dec = "decimal(20,0)"
    c = (prompt_tokens.cast(dec) * in_price + completion_tokens.cast(dec) * out_price) / F.lit(1_000_000).cast(dec)
    return c.cast("decimal(38,10)")


def call_cost_by_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every call from the price list; unknown models cost zero and are flagged."""
    pc = priced_calls(calls(spark, data_dir), read_table(spark, data_dir, "price_list"))
    cost = token_cost(F.col("prompt_tokens"), F.col("completion_tokens"), F.col("in_price"), F.col("out_price"))
    return pc.select(
        "id", "model", F.col("price_model").isNotNull().alias("priced"),
        F.coalesce(cost, F.lit(0).cast("decimal(38,10)")).alias("cost"),
    )


def token_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and approximate tokens of stored prompts, and their input cost, per model.

    Tokens are runs of letters and digits plus every other non-space character.
    """
    tok = F.regexp_count(F.coalesce("prompt", F.lit("")), F.lit(r"[\p{L}\p{N}]+")) + F.regexp_count(
        F.coalesce("prompt", F.lit("")), F.lit(r"(?U)[^\p{L}\p{N}\s]")
    )
    # Counted before copies are dropped, so that no prompt is shuffled.
    counted = read_table(spark, data_dir, "llm_calls").select("id", "model", F.length("prompt").alias("chars"), tok.alias("tokens"))
    per_model = counted.dropDuplicates(["id"]).groupBy("model").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("long").alias("sum_chars"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("sum_tokens"),
    )
    pm = priced_calls(per_model, read_table(spark, data_dir, "price_list"), exact_only=True)
    cost = (F.col("sum_tokens").cast("decimal(20,0)") * F.col("in_price") / F.lit(1_000_000).cast("decimal(20,0)")).cast(
        "decimal(38,10)"
    )
    return pm.select(
        "model", "n_calls", "sum_chars", "sum_tokens",
        (F.col("sum_tokens") / F.col("n_calls")).cast("double").alias("avg_tokens"),
        F.coalesce(cost, F.lit(0).cast("decimal(38,10)")).alias("input_cost"),
    )


# ---------------------------------------------------------------- usage


def usage_headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of calls, mean latency, total cost and mean stored total tokens."""
    return calls(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("response_time").alias("avg_response_time"),
        F.sum("cost").alias("total_cost"),
        F.avg("total_tokens").cast("double").alias("avg_total_tokens"),
    )


def _share(df: DataFrame, n_col: str = "n") -> DataFrame:
    total = F.sum(n_col).over(Window.partitionBy())
    return df.withColumn("share", (F.col(n_col) / total).cast("double"))


def calls_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per model name as stored, with their share of all calls."""
    g = calls(spark, data_dir).groupBy("model").agg(F.count(F.lit(1)).alias("n_calls"))
    return _share(g, "n_calls").select("model", "n_calls", "share")


def judge_relevance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge verdicts as stored (null its own group) with counts and shares."""
    g = feedback(spark, data_dir).filter(F.col("source") == "judge").groupBy("relevance").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _share(g).select("relevance", "n", "share")


def thumbs_up_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total thumbs up and down from user feedback (0 and 0 when there is none)."""
    u = feedback(spark, data_dir).filter(F.col("source") == "user")
    return u.agg(
        F.count(F.when(F.col("score") == 1, F.lit(1))).alias("thumbs_up"),
        F.count(F.when(F.col("score") == -1, F.lit(1))).alias("thumbs_down"),
    )


def usage_time_buckets(spark: SparkSession, data_dir: str, unit: str = "hour") -> DataFrame:
    """Calls, mean tokens and positive cost per aligned time bucket [start, start + 1 unit)."""
    c = calls(spark, data_dir).withColumn("bucket_start", utc_bucket("timestamp", unit))
    return c.groupBy("bucket_start").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("total_tokens").cast("double").alias("avg_total_tokens"),
        F.coalesce(F.sum(F.when(F.col("cost") > 0, F.col("cost"))), F.lit(0.0)).alias("cost"),
    )


def cumulative_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost and its running total; the window runs over one row per day."""
    daily = calls(spark, data_dir).groupBy(utc_day("timestamp").alias("day")).agg(F.sum("cost").alias("day_cost"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_cost", F.sum("day_cost").over(w))


def latest_calls_preview(spark: SparkSession, data_dir: str, n: int = 10, width: int = 100) -> DataFrame:
    """The latest calls (time descending, id ascending) with short previews."""
    order = [F.col("timestamp").desc(), F.col("id").asc()]
    top = calls(spark, data_dir).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "id", "timestamp", "model",
        preview("question", width).alias("question_preview"),
        preview("answer", width).alias("answer_preview"),
    )


def recent_calls_with_feedback(spark: SparkSession, data_dir: str, relevance: str | None = None, n: int = 5) -> DataFrame:
    """Most recent calls joined to their feedback; the limit applies to joined rows.

    Each qualifying call yields at least one row, so the first ``n`` rows come
    from the ``n`` most recent qualifying calls: those are found first (a
    map-side top-n), and only their feedback is joined.
    """
    c = calls(spark, data_dir).select("id", "timestamp", "question")
    fb = feedback(spark, data_dir).select(
        F.col("id").alias("feedback_id"), "conversation_id", "source", "relevance", "score"
    )
    if relevance is not None:
        fb = fb.filter(F.col("relevance") == relevance)
        c = c.join(fb.select(F.col("conversation_id").alias("id")).distinct(), "id", "left_semi")
    top = c.orderBy(F.col("timestamp").desc(), F.col("id").asc()).limit(n)
    joined = top.join(fb, top["id"] == fb["conversation_id"], "inner" if relevance is not None else "left")
    out = joined.select("id", "timestamp", "question", "feedback_id", "source", "relevance", "score")
    return out.orderBy(F.col("timestamp").desc(), F.col("id").asc(), F.col("feedback_id").asc_nulls_last()).limit(n)


def judge_user_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call, the latest judge verdict against the latest user vote; counts per pair."""
    fb = feedback(spark, data_dir).filter(F.col("conversation_id").isNotNull())
    judge = fb.filter((F.col("source") == "judge") & F.col("relevance").isin(*RELEVANCE_VALUES)).groupBy(
        "conversation_id"
    ).agg(F.max(F.struct("timestamp", "id", "relevance")).alias("j"))
    user = fb.filter((F.col("source") == "user") & F.col("score").isin(1, -1)).groupBy("conversation_id").agg(
        F.max(F.struct("timestamp", "id", "score")).alias("u")
    )
    both = judge.join(user, "conversation_id")
    return both.groupBy(
        F.col("j.relevance").alias("judge"),
        F.when(F.col("u.score") == 1, F.lit("up")).otherwise(F.lit("down")).alias("user_vote"),
    ).agg(F.count(F.lit(1)).alias("n"))


def response_time_distribution(spark: SparkSession, data_dir: str, width: float = 0.5, last_bucket: int = 20) -> DataFrame:
    """Fixed-width latency histogram per model, with the model's mean and exact 95th percentile."""
    c = calls(spark, data_dir).select("model", "response_time")
    bucket = F.least(F.floor(F.col("response_time") / F.lit(width)), F.lit(last_bucket)).cast("int")
    hist = c.groupBy("model", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    stats = c.groupBy("model").agg(F.avg("response_time").alias("model_mean")).join(
        exact_percentiles(c, ["model"], "response_time", {"model_p95": 0.95}), "model")
    return hist.join(stats, "model").select(
        "model", "bucket", (F.col("bucket") * F.lit(width)).cast("double").alias("lower_s"), "n", "model_mean", "model_p95"
    )


def daily_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and model as stored: calls, median, 95th and 99th percentile of response time.

    Exact percentiles with linear interpolation, so latency regressions show per
    model and day.
    """
    c = calls(spark, data_dir).select(utc_day("timestamp").alias("day"), "model", "response_time")
    return c.groupBy("day", "model").agg(F.count(F.lit(1)).alias("n_calls")).join(
        exact_percentiles(c, ["day", "model"], "response_time", {"p50": 0.5, "p95": 0.95, "p99": 0.99}), ["day", "model"])


# ---------------------------------------------------------------- validation


def validate_feedback_rows(fb: DataFrame, call_ids: DataFrame) -> DataFrame:
    """Feedback with ``valid`` and the first failed rule as ``reason``."""
    ids = call_ids.select(F.col("id").alias("_cid")).distinct().withColumn("_parent", F.lit(True))
    j = fb.join(ids, fb["conversation_id"] == ids["_cid"], "left")
    reason = (
        F.when(F.col("conversation_id").isNull() | F.col("_parent").isNull(), F.lit("no_parent"))
        .when(~F.coalesce(F.col("source").isin("user", "judge"), F.lit(False)), F.lit("bad_source"))
        .when((F.col("source") == "user") & ~F.coalesce(F.col("score").isin(1, -1), F.lit(False)), F.lit("bad_score"))
        .when(
            (F.col("source") == "judge") & ~F.coalesce(F.col("relevance").isin(*JUDGE_VALUES), F.lit(False)),
            F.lit("bad_relevance"),
        )
        .when(F.col("timestamp").isNull(), F.lit("no_time"))
    )
    return j.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_cid", "_parent")


def validate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split feedback into accepted and rejected rows (both written); return one row per id."""
    checked = validate_feedback_rows(feedback(spark, data_dir), read_table(spark, data_dir, "llm_calls").select("id"))
    out = new_run_dir(spark, "validate_feedback")
    checked = persist_parquet(checked, f"{out}/checked")
    checked.filter("valid").drop("reason").write.parquet(f"{out}/accepted")
    checked.filter("NOT valid").write.parquet(f"{out}/rejected")
    return checked.select("id", "conversation_id", "source", "valid", "reason")


# ---------------------------------------------------------------- sampling and loads


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` calls: the smallest seeded hashes of the call ids.

    Depends only on ids and the seed; ``orderBy().limit()`` keeps a top-n per
    task, so no task sees more than n rows from another.
    """
    c = calls(spark, data_dir).select("id", "question", "answer")
    h = F.xxhash64(F.lit(seed), F.col("id"))
    return c.orderBy(h, F.col("id")).limit(n)


DEFAULT_CURSOR = _dt.datetime(2025, 3, 17, tzinfo=_dt.timezone.utc)


def incremental_load(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, cursor: _dt.datetime = DEFAULT_CURSOR
) -> DataFrame:
    """Load call records newer than the cursor, upsert them by id, then advance the cursor.

    With ``state_dir`` holding a stored cursor, that cursor wins over the
    parameter. The target table is written as a new complete version (old rows
    not in the load, plus the load); the cursor file is written only after the
    version's write succeeded.
    """
    state = state_dir or new_run_dir(spark, "incremental_load_cursor")
    stored = read_text(spark, f"{state}/cursor.txt")
    if stored:
        cursor_us = int(stored.strip())
    else:
        cursor_us = int(cursor.astimezone(_dt.timezone.utc).timestamp() * 1_000_000)
    raw = read_table(spark, data_dir, "llm_calls")
    loaded = raw.filter(F.col("timestamp") > F.timestamp_micros(F.lit(cursor_us))).select(
        "id", "timestamp", "model", "cost"
    ).dropDuplicates(["id"])
    stamp = run_stamp()
    loaded = persist_parquet(loaded, f"{state}/loads/{stamp}")
    old, merged = read_latest(spark, f"{state}/table"), loaded
    if old is not None:
        merged = old.join(loaded.select("id"), "id", "left_anti").unionByName(loaded)
    merged.write.parquet(f"{state}/table/v={stamp}")
    newest = loaded.agg(F.unix_micros(F.max("timestamp")).alias("us")).first()["us"]
    if newest is not None:
        write_text(spark, f"{state}/cursor.txt", str(int(newest)))
    return loaded


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables as views, stating what the jobs above
# return; tests compare each job with its statement.

CALL_COST_BY_PRICE_LIST_SQL = """
WITH c AS (SELECT DISTINCT id, model, prompt_tokens, completion_tokens FROM llm_calls),
m AS (
  SELECT c.id, p.model AS pm, p.input_per_million AS ip, p.output_per_million AS op
  FROM c JOIN price_list p ON c.model = p.model OR contains(c.model, p.model)
  QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY (c.model = p.model) DESC, length(p.model) DESC, p.model) = 1
)
SELECT c.id, c.model, m.pm IS NOT NULL AS priced,
  CAST(coalesce((CAST(c.prompt_tokens AS DECIMAL(18,0)) * m.ip + CAST(c.completion_tokens AS DECIMAL(18,0)) * m.op)
    * CAST(0.000001 AS DECIMAL(7,6)), 0) AS DECIMAL(38,10)) AS cost
FROM c LEFT JOIN m ON c.id = m.id
"""

USAGE_HEADLINE_STATS_SQL = """
WITH c AS (SELECT DISTINCT * FROM llm_calls)
SELECT count(*) AS n_calls, avg(response_time) AS avg_response_time, sum(cost) AS total_cost,
  avg(total_tokens)::DOUBLE AS avg_total_tokens
FROM c
"""

CALLS_PER_MODEL_SQL = """
WITH c AS (SELECT DISTINCT id, model FROM llm_calls)
SELECT model, count(*) AS n_calls, count(*) / sum(count(*)) OVER () AS share FROM c GROUP BY model
"""

JUDGE_RELEVANCE_DISTRIBUTION_SQL = """
WITH f AS (SELECT DISTINCT id, relevance FROM call_feedback WHERE source = 'judge')
SELECT relevance, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM f GROUP BY relevance
"""

THUMBS_UP_DOWN_SQL = """
WITH f AS (SELECT DISTINCT id, score FROM call_feedback WHERE source = 'user')
SELECT count(*) FILTER (WHERE score = 1) AS thumbs_up, count(*) FILTER (WHERE score = -1) AS thumbs_down FROM f
"""

USAGE_TIME_BUCKETS_SQL = """
WITH c AS (SELECT DISTINCT id, timestamp, total_tokens, cost FROM llm_calls)
SELECT date_trunc('hour', timestamp) AS bucket_start, count(*) AS n_calls,
  avg(total_tokens)::DOUBLE AS avg_total_tokens, coalesce(sum(cost) FILTER (WHERE cost > 0), 0.0) AS cost
FROM c GROUP BY 1
"""

CUMULATIVE_COST_SQL = """
WITH c AS (SELECT DISTINCT id, timestamp, cost FROM llm_calls),
d AS (SELECT CAST(timestamp AS DATE) AS day, sum(cost) AS day_cost FROM c GROUP BY 1)
SELECT day, day_cost, sum(day_cost) OVER (ORDER BY day) AS cumulative_cost FROM d
"""

LATEST_CALLS_PREVIEW_SQL = """
WITH c AS (SELECT DISTINCT id, timestamp, model, question, answer FROM llm_calls)
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id) AS INTEGER) AS rank_no, id, timestamp, model,
  substring(question, 1, 100) AS question_preview, substring(answer, 1, 100) AS answer_preview
FROM c ORDER BY timestamp DESC, id LIMIT 10
"""

RECENT_CALLS_WITH_FEEDBACK_SQL = """
WITH c AS (SELECT DISTINCT id, timestamp, question FROM llm_calls),
f AS (SELECT DISTINCT * FROM call_feedback)
SELECT c.id, c.timestamp, c.question, f.id AS feedback_id, f.source, f.relevance, f.score
FROM c LEFT JOIN f ON f.conversation_id = c.id
ORDER BY c.timestamp DESC, c.id, f.id NULLS LAST LIMIT 5
"""

JUDGE_USER_AGREEMENT_SQL = """
WITH f AS (SELECT DISTINCT * FROM call_feedback WHERE conversation_id IS NOT NULL),
j AS (
  SELECT conversation_id, relevance FROM f
  WHERE source = 'judge' AND relevance IN ('RELEVANT', 'PARTLY_RELEVANT', 'NON_RELEVANT')
  QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY timestamp DESC, id DESC) = 1
),
u AS (
  SELECT conversation_id, score FROM f WHERE source = 'user' AND score IN (1, -1)
  QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY timestamp DESC, id DESC) = 1
)
SELECT j.relevance AS judge, CASE WHEN u.score = 1 THEN 'up' ELSE 'down' END AS user_vote, count(*) AS n
FROM j JOIN u USING (conversation_id) GROUP BY 1, 2
"""

RESPONSE_TIME_DISTRIBUTION_SQL = """
WITH c AS (SELECT DISTINCT id, model, response_time FROM llm_calls),
h AS (SELECT model, CAST(least(floor(response_time / 0.5), 20) AS INTEGER) AS bucket, count(*) AS n FROM c GROUP BY 1, 2),
s AS (SELECT model, avg(response_time) AS model_mean, quantile_cont(response_time, 0.95) AS model_p95 FROM c GROUP BY 1)
SELECT h.model, h.bucket, h.bucket * 0.5::DOUBLE AS lower_s, h.n, s.model_mean, s.model_p95
FROM h JOIN s USING (model)
"""

VALIDATE_FEEDBACK_SQL = """
WITH f AS (SELECT DISTINCT * FROM call_feedback),
ids AS (SELECT DISTINCT id FROM llm_calls),
r AS (
  SELECT f.id, f.conversation_id, f.source,
    CASE
      WHEN f.conversation_id IS NULL OR ids.id IS NULL THEN 'no_parent'
      WHEN f.source IS NULL OR f.source NOT IN ('user', 'judge') THEN 'bad_source'
      WHEN f.source = 'user' AND (f.score IS NULL OR f.score NOT IN (1, -1)) THEN 'bad_score'
      WHEN f.source = 'judge' AND (f.relevance IS NULL
        OR f.relevance NOT IN ('RELEVANT', 'PARTLY_RELEVANT', 'NON_RELEVANT', 'UNKNOWN')) THEN 'bad_relevance'
      WHEN f.timestamp IS NULL THEN 'no_time'
    END AS reason
  FROM f LEFT JOIN ids ON f.conversation_id = ids.id
)
SELECT id, conversation_id, source, reason IS NULL AS valid, reason FROM r
"""

TOKEN_ACCOUNTING_SQL = """
WITH c AS (SELECT DISTINCT id, model, prompt FROM llm_calls),
t AS (
  SELECT model, count(*) AS n_calls, coalesce(sum(length(prompt)), 0)::BIGINT AS sum_chars,
    coalesce(sum(len(regexp_extract_all(prompt, '[\\pL\\pN]+'))
      + len(regexp_extract_all(prompt, '[^\\pL\\pN\\s\\pZ\\x{0B}\\x{85}]'))), 0)::BIGINT AS sum_tokens
  FROM c GROUP BY model
)
SELECT t.model, t.n_calls, t.sum_chars, t.sum_tokens, t.sum_tokens / t.n_calls AS avg_tokens,
  CAST(coalesce(CAST(t.sum_tokens AS DECIMAL(18,0)) * p.input_per_million * CAST(0.000001 AS DECIMAL(7,6)), 0)
    AS DECIMAL(38,10)) AS input_cost
FROM t LEFT JOIN price_list p ON t.model = p.model
"""

INCREMENTAL_LOAD_CURSOR_SQL = """
SELECT DISTINCT id, timestamp, model, cost FROM llm_calls WHERE timestamp > TIMESTAMPTZ '2025-03-17 00:00:00+00'
"""

DAILY_LATENCY_PERCENTILES_SQL = """
WITH c AS (SELECT DISTINCT id, timestamp, model, response_time FROM llm_calls)
SELECT CAST(timestamp AS DATE) AS day, model, count(*) AS n_calls, quantile_cont(response_time, 0.5) AS p50,
  quantile_cont(response_time, 0.95) AS p95, quantile_cont(response_time, 0.99) AS p99
FROM c GROUP BY 1, 2
"""
