"""Structured Streaming jobs over the call log, the feedback log and the corpus.

Every job reads its table as a file stream, keeps bounded state with
event-time watermarks, and writes through ``foreachBatch`` into a folder per
micro-batch id (``batch=<id>``, overwritten on replay), so a restart from the
checkpoint after a failure rewrites the same batch instead of duplicating it.
Readers of a sink take, per key, the row of the highest batch id.

The ``(spark, data_dir)`` functions run the stream to completion with an
``availableNow`` trigger and return the final table; ``sink_root`` keeps the
checkpoint and sink across runs when given.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import utc_day
from quarry.operators.textindex import index_documents, postings_table
from quarry.session import folder_bytes, list_dirs, list_files, new_run_dir, path_exists, persist_parquet, publish_text, read_table, read_text, run_stamp, setting

LATE_BOUND = "3 days"

#: How much of a table one micro-batch takes. A batch's fixed cost is that of thousands of small files.
BATCH_BYTES = 256 * 1024**2

#: How much of the input tables one partition of a stream's state is for.
STATE_BYTES = 32 * 1024**2


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table as a file stream with the table's own schema.

    A table stored as a folder of part files is watched as such. For a table
    that is one file, the folder that holds it is watched and only files of its
    name are taken. A batch takes as many files as make up ``BATCH_BYTES``, so
    the number of batches follows the table's size, not that of its files.
    """
    schema = spark.read.parquet(_table_path(data_dir, name)).schema
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if f"{name}.parquet" in list_dirs(spark, data_dir):
        return stream.parquet(_table_path(data_dir, name))
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def state_partitions(spark: SparkSession, data_dir: str, names: list[str]) -> int:
    """Partitions for the state of a stream over these tables: enough for their size and all cores, at most the session's number."""
    size = sum(folder_bytes(spark, _table_path(data_dir, name)) for name in names)
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(spark.sparkContext.defaultParallelism, size // STATE_BYTES))


def run_to_end(stream: DataFrame, sink: str, checkpoint: str, mode: str = "update", writer=None, partitions: int | None = None) -> None:
    """Process everything available now, batch by batch, then stop.

    Every batch writes files for each partition of the state. So there are no
    more ``partitions`` than given, and no batch without rows follows the last
    one: state that has expired goes with the next run's first batch. A stream
    that has a checkpoint keeps the number of partitions that it began with.
    """
    spark = stream.sparkSession
    with setting(spark, "spark.sql.shuffle.partitions", partitions), setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        q = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(writer or _batch_writer(sink))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All batch folders of a sink with their batch id (empty when none was written)."""
    if not list_dirs(spark, sink):
        return spark.createDataFrame([], f"{schema}, batch int")
    return spark.read.schema(f"{schema}, batch int").parquet(sink)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch")


def _dedup(stream: DataFrame, ts: str = "timestamp", key: str = "id", delay: str = LATE_BOUND) -> DataFrame:
    """Copies sharing an id (and so a timestamp) count once; state expires with the watermark."""
    return stream.withWatermark(ts, delay).dropDuplicates([key, ts])


# ---------------------------------------------------------------- usage buckets


def usage_bucket_stream(calls: DataFrame, width: str = "5 minutes", delay: str = LATE_BOUND) -> DataFrame:
    return _dedup(calls, delay=delay).groupBy(F.window("timestamp", width).alias("w")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("total_tokens").cast("long").alias("sum_tokens"),
        F.avg("response_time").alias("avg_response_time"),
        F.sum(F.when(F.col("cost") > 0, F.col("cost"))).alias("cost"),
    ).select(F.col("w.start").alias("bucket_start"), "n_calls", "sum_tokens", "avg_response_time", "cost")


def live_usage_buckets(spark: SparkSession, data_dir: str, sink_root: str | None = None) -> DataFrame:
    """Five-minute usage buckets of the call log read as a stream; returns the final buckets."""
    root = sink_root or new_run_dir(spark, "live_usage_buckets")
    run_to_end(usage_bucket_stream(read_stream(spark, data_dir, "llm_calls")), f"{root}/sink", f"{root}/checkpoint",
               partitions=state_partitions(spark, data_dir, ["llm_calls"]))
    rows = read_sink(spark, f"{root}/sink", "bucket_start timestamp, n_calls long, sum_tokens long, avg_response_time double, cost double")
    return latest_per_key(rows, ["bucket_start"]).withColumn("cost", F.coalesce("cost", F.lit(0.0)))


# ---------------------------------------------------------------- late feedback


def late_feedback_join(calls: DataFrame, feedback: DataFrame, bound: str = "24 hours", delay: str = LATE_BOUND) -> DataFrame:
    """Stream-stream left join of calls to user feedback arriving within ``bound`` of the call."""
    c = _dedup(calls, delay=delay).select(F.col("id"), F.col("timestamp"))
    f = _dedup(feedback, delay=delay).filter(F.col("source") == "user").select(
        F.col("id").alias("feedback_id"), "conversation_id", "score", F.col("timestamp").alias("feedback_time")
    )
    cond = (
        (F.col("conversation_id") == F.col("id"))
        & (F.col("feedback_time") >= F.col("timestamp"))
        & (F.col("feedback_time") <= F.col("timestamp") + F.expr(f"INTERVAL {bound}"))
    )
    return c.join(f, cond, "leftOuter").select("id", "timestamp", "feedback_id", "score", "feedback_time")


def attach_late_feedback(spark: SparkSession, data_dir: str, sink_root: str | None = None) -> DataFrame:
    """Calls with their user feedback from the following day, as a streaming join.

    Matches are emitted as they happen and calls without a match once their
    bound has passed the watermark. When the input is exhausted, calls whose
    bound is still open have no match by then, so the final table adds them
    with empty feedback.
    """
    root = sink_root or new_run_dir(spark, "attach_late_feedback")
    joined = late_feedback_join(read_stream(spark, data_dir, "llm_calls"), read_stream(spark, data_dir, "call_feedback"))
    run_to_end(joined, f"{root}/sink", f"{root}/checkpoint", mode="append", partitions=state_partitions(spark, data_dir, ["llm_calls", "call_feedback"]))
    schema = "id long, timestamp timestamp, feedback_id long, score int, feedback_time timestamp"
    emitted = read_sink(spark, f"{root}/sink", schema).drop("batch").distinct()
    calls = read_table(spark, data_dir, "llm_calls").select("id", "timestamp").dropDuplicates(["id"])
    open_calls = calls.join(emitted.select("id"), "id", "left_anti").select(
        "id", "timestamp",
        F.lit(None).cast("long").alias("feedback_id"), F.lit(None).cast("int").alias("score"),
        F.lit(None).cast("timestamp").alias("feedback_time"),
    )
    unmatched_twice = emitted.filter(F.col("feedback_id").isNull()).join(
        emitted.filter(F.col("feedback_id").isNotNull()).select("id"), "id", "left_anti"
    )
    return emitted.filter(F.col("feedback_id").isNotNull()).unionByName(unmatched_twice).unionByName(open_calls)


# ---------------------------------------------------------------- alerts


def thumbs_down_stream(feedback: DataFrame, length: str = "1 hour", slide: str = "5 minutes", delay: str = LATE_BOUND) -> DataFrame:
    f = _dedup(feedback, delay=delay).filter((F.col("source") == "user") & (F.col("score") == -1))
    return f.groupBy(F.window("timestamp", length, slide).alias("w")).agg(F.count(F.lit(1)).alias("n_down")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_down"
    )


def thumbs_down_alerts(spark: SparkSession, data_dir: str, threshold: int = 5, sink_root: str | None = None) -> DataFrame:
    """Sliding one-hour windows (every five minutes) whose thumbs-down count reaches ``threshold``.

    Each micro-batch writes the windows it updated that reach the threshold to
    the alert table; the final alerts keep each window's latest count.
    """
    root = sink_root or new_run_dir(spark, "thumbs_down_alerts")
    alerts = f"{root}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("n_down") >= threshold).write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")

    run_to_end(thumbs_down_stream(read_stream(spark, data_dir, "call_feedback")), alerts, f"{root}/checkpoint", writer=write,
               partitions=state_partitions(spark, data_dir, ["call_feedback"]))
    rows = read_sink(spark, alerts, "window_start timestamp, window_end timestamp, n_down long")
    return latest_per_key(rows, ["window_start"])


# ---------------------------------------------------------------- index upkeep


POSTINGS = "term string, doc_id long, tf int, first_pos int, doc_len int"


def read_snapshot(spark: SparkSession, root: str) -> dict:
    """The newest list of segments: the last batch that is in it, and each segment's folder and number of documents, oldest first."""
    numbers = [int(name) for name in list_files(spark, f"{root}/snapshots") if name.isdigit()]
    return json.loads(read_text(spark, f"{root}/snapshots/{max(numbers)}")) if numbers else {"batch": -1, "segments": []}


def latest_texts(parts: list[tuple[DataFrame, DataFrame]]) -> tuple[DataFrame, DataFrame]:
    """Postings and document ids of several (postings, ids) parts, oldest first; a document's last part counts.

    Only the ids of newer parts are compared with older postings, so the newest part is never shuffled.
    """
    postings, ids = parts[-1]
    for older, older_ids in reversed(parts[:-1]):
        postings, ids = postings.unionByName(older.join(ids, "doc_id", "left_anti")), ids.unionByName(older_ids)
    return postings.where("doc_id IS NOT NULL"), ids.distinct() if len(parts) > 1 else ids


def read_segments(spark: SparkSession, segments: list[dict]) -> list[tuple[DataFrame, DataFrame]]:
    return [(spark.read.schema(POSTINGS).parquet(f"{s['path']}/postings"), spark.read.schema("doc_id long").parquet(f"{s['path']}/documents")) for s in segments]


def index_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Add one batch to the index as a segment, merged with the segments that are not more than twice its size.

    Each segment is then more than twice as large as the next, so however many
    batches there are, readers open few. Readers see the batch once the new
    snapshot is published. A batch that is in the newest snapshot changes nothing.
    """
    snapshot = read_snapshot(spark, root)
    if batch_id <= snapshot["batch"]:
        return
    rows = batch.select("doc_id", "text")
    ids = persist_parquet(rows.select("doc_id").distinct(), new_run_dir(spark, "batch_documents"))
    parts = [(postings_table(index_documents(rows)), ids)]
    kept, size = snapshot["segments"], ids.count()
    while kept and kept[-1]["documents"] <= 2 * size:
        parts = read_segments(spark, kept[-1:]) + parts
        size += kept[-1]["documents"]
        kept = kept[:-1]
    path = f"{root}/segments/{batch_id}-{run_stamp()}"
    for table, name in zip(latest_texts(parts), ("postings", "documents")):
        table.write.parquet(f"{path}/{name}")
    size = spark.read.parquet(f"{path}/documents").count()
    publish_text(spark, f"{root}/snapshots/{batch_id}", json.dumps({"batch": batch_id, "segments": [*kept, {"path": path, "documents": size}]}))


def streaming_index_upsert(spark: SparkSession, data_dir: str, sink_root: str | None = None) -> DataFrame:
    """Index documents as they arrive; the final index equals a full rebuild.

    Readers may open the index at any time with :func:`read_streamed_index`;
    the term statistics of the final index are written beside it.
    """
    root = sink_root or new_run_dir(spark, "streaming_index_upsert")

    def write(batch: DataFrame, batch_id: int) -> None:
        index_batch(spark, batch, batch_id, root)

    run_to_end(read_stream(spark, data_dir, "documents"), root, f"{root}/checkpoint", mode="append", writer=write)
    index = read_streamed_index(spark, root)
    index_term_stats(index).write.parquet(f"{root}/terms/v={run_stamp()}")
    return index


def read_streamed_index(spark: SparkSession, root: str) -> DataFrame:
    """The current index: whole batches only and, per document, the latest text that came.

    A document whose latest text has no terms has no postings any more.
    """
    segments = read_snapshot(spark, root)["segments"]
    if not segments:
        return spark.createDataFrame([], POSTINGS)
    return latest_texts(read_segments(spark, segments))[0].select("term", "doc_id", "tf", "first_pos", "doc_len")


def index_term_stats(index: DataFrame) -> DataFrame:
    """Current document frequency and total frequency per term of a streamed index."""
    return index.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf"))


# ---------------------------------------------------------------- call log


CALL_COLUMNS = [
    "id", "question", "answer", "course", "model", "instructions", "prompt",
    "prompt_tokens", "completion_tokens", "total_tokens", "response_time", "cost", "timestamp",
]


def split_valid_calls(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid-with-reason) call records; a missing time becomes the load time."""
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("question").isNull(), F.lit("missing_question"))
        .when(F.col("answer").isNull(), F.lit("missing_answer"))
        .when(F.col("model").isNull(), F.lit("missing_model"))
        .when(F.col("course").isNull(), F.lit("missing_course"))
        .when(
            (F.col("prompt_tokens") < 0) | (F.col("completion_tokens") < 0) | (F.col("total_tokens") < 0),
            F.lit("negative_tokens"),
        )
    )
    b = batch.withColumn("reason", reason)
    valid = b.filter(F.col("reason").isNull()).drop("reason").withColumn(
        "timestamp", F.coalesce(F.col("timestamp"), F.current_timestamp())
    )
    return valid, b.filter(F.col("reason").isNotNull())


def read_call_log(spark: SparkSession, root: str, calls: DataFrame) -> DataFrame:
    """The log below ``root``, with the columns of ``calls`` and the day; empty when nothing was logged yet."""
    schema = calls.select(*CALL_COLUMNS, F.lit(None).cast("date").alias("day")).schema
    if not path_exists(spark, f"{root}/log"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/log")


def append_to_call_log(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Append one batch of calls to the day-partitioned log, each id once.

    The batch's new rows are staged under its batch id before they touch the
    log; a replay after a failure reuses the staged rows, and rows whose id is
    already in the log are skipped, so a batch is stored exactly once. A day's
    rows are brought together first, since each task writes a file for each of its days.
    """
    log, stage, quarantine = f"{root}/log", f"{root}/staging/batch={batch_id}", f"{root}/quarantine"
    valid, invalid = split_valid_calls(batch.select(*CALL_COLUMNS))
    invalid.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
    if not path_exists(spark, f"{stage}/_SUCCESS"):
        new = valid.dropDuplicates(["id"]).join(read_call_log(spark, root, batch).select("id"), "id", "left_anti")
        new.withColumn("day", utc_day("timestamp")).write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage).join(read_call_log(spark, root, batch).select("id"), "id", "left_anti")
    staged.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(log)


def append_call_log(spark: SparkSession, data_dir: str, sink_root: str | None = None) -> DataFrame:
    """Validate, default, de-duplicate and append the call log table; return the log after the load."""
    root = sink_root or new_run_dir(spark, "append_call_log")

    def write(batch: DataFrame, batch_id: int) -> None:
        append_to_call_log(spark, batch, batch_id, root)

    run_to_end(read_stream(spark, data_dir, "llm_calls"), f"{root}/log", f"{root}/checkpoint", mode="append", writer=write)
    return read_call_log(spark, root, read_table(spark, data_dir, "llm_calls")).select(
        "id", "question", "answer", "course", "model", "prompt_tokens", "completion_tokens", "total_tokens",
        "response_time", "cost", "timestamp", "day",
    )


def background_judge_sample(
    spark: SparkSession, data_dir: str, factory, fraction: float = 0.1, seed: int = 11, sink_root: str | None = None
) -> DataFrame:
    """Judge a seeded sample of calls as they are logged; returns the verdict table.

    ``factory`` maps the name ``judge`` to a model. Finished calls are kept in a
    ledger beside the verdicts, so a batch that is run again asks nothing twice.
    """
    from quarry.plans.inference import judge_calls

    root = sink_root or new_run_dir(spark, "background_judge_sample")
    calls = _dedup(read_stream(spark, data_dir, "llm_calls"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    sample = calls.filter(bucket < fraction).select("id", "question", "answer", "timestamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        judge_calls(batch, factory, f"{root}/ledger").write.mode("overwrite").parquet(f"{root}/verdicts/batch={batch_id}")

    run_to_end(sample, f"{root}/verdicts", f"{root}/checkpoint", mode="append", writer=write, partitions=state_partitions(spark, data_dir, ["llm_calls"]))
    verdicts = "id long, relevance string, explanation string, prompt_tokens int, completion_tokens int"
    if not path_exists(spark, f"{root}/verdicts"):
        return spark.createDataFrame([], verdicts)
    return spark.read.schema(verdicts).parquet(f"{root}/verdicts")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables as views: the batch results each stream
# must end with once the whole table has arrived.

LIVE_USAGE_BUCKETS_SQL = """
WITH c AS (SELECT DISTINCT id, timestamp, total_tokens, response_time, cost FROM llm_calls)
SELECT to_timestamp(floor(epoch(timestamp) / 300) * 300) AS bucket_start, count(*) AS n_calls,
  CAST(sum(total_tokens) AS BIGINT) AS sum_tokens, avg(response_time) AS avg_response_time,
  coalesce(sum(cost) FILTER (WHERE cost > 0), 0.0) AS cost
FROM c GROUP BY 1
"""

ATTACH_LATE_FEEDBACK_SQL = """
WITH c AS (SELECT DISTINCT id, timestamp FROM llm_calls),
f AS (SELECT DISTINCT id, conversation_id, score, timestamp FROM call_feedback WHERE source = 'user')
SELECT c.id, c.timestamp, f.id AS feedback_id, f.score, f.timestamp AS feedback_time
FROM c LEFT JOIN f ON f.conversation_id = c.id AND f.timestamp >= c.timestamp
  AND f.timestamp <= c.timestamp + INTERVAL 24 HOUR
"""

THUMBS_DOWN_ALERTS_SQL = """
WITH f AS (SELECT DISTINCT id, timestamp FROM call_feedback WHERE source = 'user' AND score = -1),
w AS (
  SELECT to_timestamp(floor(epoch(timestamp) / 300) * 300 - k * 300) AS window_start FROM f, range(0, 12) r(k)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_down FROM w
GROUP BY window_start HAVING count(*) >= 5
"""

APPEND_CALL_LOG_SQL = """
SELECT DISTINCT id, question, answer, course, model, prompt_tokens, completion_tokens, total_tokens, response_time, cost,
  timestamp, CAST(timestamp AS DATE) AS day
FROM llm_calls
WHERE id IS NOT NULL AND question IS NOT NULL AND answer IS NOT NULL AND model IS NOT NULL AND course IS NOT NULL
  AND coalesce(prompt_tokens, 0) >= 0 AND coalesce(completion_tokens, 0) >= 0 AND coalesce(total_tokens, 0) >= 0
"""
