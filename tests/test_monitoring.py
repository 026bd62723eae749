"""Monitoring jobs against DuckDB statements of the same results."""

import pytest

from quarry.plans import monitoring as m

CASES = [
    (m.call_cost_by_price_list, m.CALL_COST_BY_PRICE_LIST_SQL),
    (m.usage_headline_stats, m.USAGE_HEADLINE_STATS_SQL),
    (m.calls_per_model, m.CALLS_PER_MODEL_SQL),
    (m.judge_relevance_distribution, m.JUDGE_RELEVANCE_DISTRIBUTION_SQL),
    (m.thumbs_up_down, m.THUMBS_UP_DOWN_SQL),
    (m.usage_time_buckets, m.USAGE_TIME_BUCKETS_SQL),
    (m.cumulative_cost, m.CUMULATIVE_COST_SQL),
    (m.latest_calls_preview, m.LATEST_CALLS_PREVIEW_SQL),
    (m.recent_calls_with_feedback, m.RECENT_CALLS_WITH_FEEDBACK_SQL),
    (m.judge_user_agreement, m.JUDGE_USER_AGREEMENT_SQL),
    (m.response_time_distribution, m.RESPONSE_TIME_DISTRIBUTION_SQL),
    (m.validate_feedback, m.VALIDATE_FEEDBACK_SQL),
    (m.token_accounting, m.TOKEN_ACCOUNTING_SQL),
    (m.incremental_load, m.INCREMENTAL_LOAD_CURSOR_SQL),
    (m.daily_latency_percentiles, m.DAILY_LATENCY_PERCENTILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, tables, job, sql, folder, same_rows):
    data_dir = tables(folder)
    same_rows(job(spark, data_dir), sql, data_dir)


def test_seeded_sample_depends_only_on_ids_and_seed(spark, sf_dir):
    first = sorted(r["id"] for r in m.seeded_sample(spark, sf_dir, n=50, seed=3).collect())
    again = sorted(r["id"] for r in m.seeded_sample(spark, sf_dir, n=50, seed=3).collect())
    other = sorted(r["id"] for r in m.seeded_sample(spark, sf_dir, n=50, seed=4).collect())
    assert first == again
    assert len(first) == len(set(first)) == 50
    assert first != other
    n_calls = spark.read.parquet(f"{sf_dir}/llm_calls.parquet").select("id").distinct().count()
    assert m.seeded_sample(spark, sf_dir, n=n_calls + 10).count() == n_calls
