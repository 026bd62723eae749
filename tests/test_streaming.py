"""Streaming jobs end with the same tables as the batch statements."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.textindex import index_documents, postings_table
from quarry.plans import upkeep
from quarry.session import setting
from quarry.streaming import jobs

CASES = [
    (jobs.live_usage_buckets, jobs.LIVE_USAGE_BUCKETS_SQL),
    (jobs.attach_late_feedback, jobs.ATTACH_LATE_FEEDBACK_SQL),
    (jobs.thumbs_down_alerts, jobs.THUMBS_DOWN_ALERTS_SQL),
    (jobs.append_call_log, jobs.APPEND_CALL_LOG_SQL),
    (jobs.streaming_index_upsert, upkeep.BUILD_TEXT_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_ends_like_batch(spark, tables, job, sql, folder, same_rows):
    data_dir = tables(folder)
    same_rows(job(spark, data_dir), sql, data_dir)


def test_restart_adds_nothing(spark, sf_dir, tmp_path, same_rows):
    root = str(tmp_path / "log")
    first = jobs.append_call_log(spark, sf_dir, sink_root=root).count()
    again = jobs.append_call_log(spark, sf_dir, sink_root=root)
    assert again.count() == first
    assert again.select("id").distinct().count() == first


@pytest.fixture(scope="module")
def in_parts(spark, small_dir, tmp_path_factory):
    """The small call and feedback logs as folders of four part files, oldest rows first, some copies in the next part."""
    root = tmp_path_factory.mktemp("parts")
    for table in ("llm_calls", "call_feedback"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        cuts = [None, *rows.selectExpr("percentile_approx(timestamp, array(0.25, 0.5, 0.75)) AS p").first()["p"], None]
        for low, high in zip(cuts, cuts[1:]):
            part = rows if low is None else rows.where(F.col("timestamp") >= F.lit(low) - F.expr("INTERVAL 1 HOUR"))
            part = part if high is None else part.where(F.col("timestamp") < F.lit(high))
            part.coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
    return str(root)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_many_batches_end_like_batch(spark, small_dir, in_parts, job, sql, same_rows, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)  # one file a batch
    same_rows(job(spark, in_parts), sql, small_dir)


def test_small_files_share_a_batch(spark, in_parts, tmp_path):
    jobs.live_usage_buckets(spark, in_parts, sink_root=str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/sink").select("batch").distinct().count()
    assert stored == 1


def test_small_stream_keeps_little_state(spark, in_parts, tmp_path):
    """One batch and one partition of state per core, though the session shuffles into more."""
    jobs.thumbs_down_alerts(spark, in_parts, sink_root=str(tmp_path))
    assert len([f for f in (tmp_path / "checkpoint/offsets").iterdir() if f.name.isdigit()]) == 1
    assert len([f for f in (tmp_path / "checkpoint/state/0").iterdir() if f.name.isdigit()]) == spark.sparkContext.defaultParallelism


def test_log_has_one_file_for_a_small_day(spark, in_parts, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        jobs.append_call_log(spark, in_parts, sink_root=str(tmp_path))
    days = list((tmp_path / "log").glob("day=*"))
    assert days and all(len(list(day.glob("*.parquet"))) == 1 for day in days)


def test_index_shows_whole_batches_and_latest_texts(spark, tmp_path):
    root = str(tmp_path)

    def batch(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    def index():
        return {(r["doc_id"], r["term"]) for r in jobs.read_streamed_index(spark, root).collect()}

    assert index() == set()
    jobs.index_batch(spark, batch((1, "alpha beta"), (2, "gamma")), 0, root)
    for _ in range(2):  # the second time as a replay
        jobs.index_batch(spark, batch((1, ""), (3, "delta")), 1, root)
        assert index() == {(2, "gamma"), (3, "delta")}


def test_newest_postings_are_not_shuffled(spark, tmp_path):
    jobs.index_batch(spark, spark.createDataFrame([(1, "alpha beta"), (2, "gamma")], "doc_id long, text string"), 0, str(tmp_path))
    index = jobs.read_streamed_index(spark, str(tmp_path))
    assert "Exchange" not in index._jdf.queryExecution().executedPlan().toString()
    assert index.count() == 3


def test_index_keeps_few_segments(spark, tmp_path, monkeypatch):
    """Made-up batches, each with a new document and a new text of an old one; one batch stops before it is published."""
    root, texts = str(tmp_path), {}
    for k in range(20):
        rows = {k: f"new w{k}", k // 2: f"changed w{k} w{k}"}
        if k == 7:
            with monkeypatch.context() as broken, pytest.raises(RuntimeError):
                broken.setattr(jobs, "publish_text", lambda *a: (_ for _ in ()).throw(RuntimeError("lost")))
                jobs.index_batch(spark, spark.createDataFrame([(99, "never seen")], "doc_id long, text string"), k, root)
        jobs.index_batch(spark, spark.createDataFrame(list(rows.items()), "doc_id long, text string"), k, root)
        texts |= rows
    assert len(jobs.read_snapshot(spark, root)["segments"]) <= 5
    want = postings_table(index_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert sorted(map(tuple, jobs.read_streamed_index(spark, root).collect())) == sorted(map(tuple, want.collect()))


def test_log_without_valid_calls_is_empty(spark, small_dir, tmp_path):
    calls = spark.read.parquet(f"{small_dir}/llm_calls.parquet").limit(5)
    calls.withColumn("question", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/llm_calls.parquet")
    assert jobs.append_call_log(spark, str(tmp_path)).count() == 0
