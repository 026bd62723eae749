"""Ranking evaluation over run, qrels and query tables.

* run     (query_id, doc_id, rank)      rank from 1
* qrels   (query_id, doc_id[, grade])   known relevant documents
* queries (query_id)                    the denominator: every query counts

Every metric is a join plus a per-query aggregate and a global mean. Queries
without results or without judgements are never dropped from the denominator,
because the evaluation always starts from the query table. A query holds at
most k run rows, so per-query windows stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_run(
    run: DataFrame,
    qrels: DataFrame,
    queries: DataFrame,
    group: Sequence[str] = (),
    group_values: Sequence[tuple] = (),
) -> DataFrame:
    """Mark each hit relevant or not; add one empty row per query with no hits.

    Columns: [group...,] query_id, rank, doc_id, relevant, n_relevant.
    ``n_relevant`` is the query's number of qrels (0 when none). Queries
    without hits get rank, doc_id and relevant null. When the run holds several
    systems or settings, ``group`` names their columns and ``group_values``
    lists every setting (a parameter list), so a setting that found nothing for
    a query still counts that query.
    """
    g = list(group)
    q = qrels.select("query_id", "doc_id").distinct().withColumn("_rel", F.lit(True))
    nrel = qrels.select("query_id", "doc_id").distinct().groupBy("query_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    hits = run.select(*g, "query_id", "rank", "doc_id").join(q, ["query_id", "doc_id"], "left").withColumn(
        "relevant", F.coalesce(F.col("_rel"), F.lit(False))
    ).drop("_rel")
    qids = queries.select("query_id").distinct()
    if g:
        settings = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(g, vals)]) for vals in group_values])
        qids = qids.select("query_id", F.explode(settings).alias("_s")).select("query_id", *[F.col(f"_s.{c}").alias(c) for c in g])
        for c in g:
            qids = qids.withColumn(c, F.col(c).cast(run.schema[c].dataType))
    missing = qids.join(run.select(*g, "query_id").distinct(), [*g, "query_id"], "left_anti")
    empty = missing.select(
        *g,
        "query_id",
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast(run.schema["doc_id"].dataType).alias("doc_id"),
        F.lit(None).cast("boolean").alias("relevant"),
    )
    out = hits.select(*g, "query_id", "rank", "doc_id", "relevant").unionByName(empty)
    return out.join(nrel, "query_id", "left").withColumn(
        "n_relevant", F.coalesce(F.col("n_relevant"), F.lit(0)).cast("long")
    ).select(*g, "query_id", "rank", "doc_id", "relevant", "n_relevant")


def per_query(labelled: DataFrame, k: int | None = None, group: Sequence[str] = ()) -> DataFrame:
    """Per-query summary: first relevant rank, relevant hit count, hit count, reciprocal-rank sum."""
    g = list(group)
    lab = labelled if k is None else labelled.filter(F.col("rank").isNull() | (F.col("rank") <= k))
    rel = F.col("relevant") == F.lit(True)
    return lab.groupBy(*g, "query_id").agg(
        F.min(F.when(rel, F.col("rank"))).alias("first_rank"),
        F.count(F.when(rel, F.lit(1))).alias("n_rel_hits"),
        F.count(F.col("rank")).alias("n_hits"),
        F.coalesce(F.sum(F.when(rel, F.lit(1.0) / F.col("rank"))), F.lit(0.0)).alias("rr_sum"),
        F.max("n_relevant").alias("n_relevant"),
    )


def hit_rate_mrr(labelled: DataFrame, group: Sequence[str] = (), k: int | None = None) -> DataFrame:
    """n_queries, hit_rate and MRR of the first relevant hit (0 when none)."""
    pq = per_query(labelled, k, group)
    return pq.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.avg(F.when(F.col("first_rank").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))).alias("hit_rate"),
        F.avg(F.coalesce(F.lit(1.0) / F.col("first_rank"), F.lit(0.0))).alias("mrr"),
    )


def mrr_all_hits(labelled: DataFrame, k: int | None = None) -> DataFrame:
    """Mean over queries of the summed reciprocal ranks of all relevant hits (may exceed 1)."""
    pq = per_query(labelled, k)
    return pq.agg(F.count(F.lit(1)).alias("n_queries"), F.avg("rr_sum").alias("mrr_total"))


def precision_recall(labelled: DataFrame, k: int) -> DataFrame:
    """Mean precision@k over all queries; recall@k and F1 over judged queries."""
    pq = per_query(labelled, k)
    p = F.col("n_rel_hits") / F.lit(float(k))
    r = F.when(F.col("n_relevant") > 0, F.col("n_rel_hits") / F.col("n_relevant"))
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    pq = pq.withColumn("p", p).withColumn("r", r).withColumn("f1", F.when(F.col("n_relevant") > 0, f1))
    return pq.agg(
        F.lit(k).cast("int").alias("k"),
        F.avg("p").alias("precision"),
        F.avg("r").alias("recall"),
        F.avg("f1").alias("f1"),
        F.count(F.when(F.col("n_relevant") > 0, F.lit(1))).alias("n_judged"),
    )


def mean_average_precision(labelled: DataFrame, k: int) -> DataFrame:
    """MAP@k over queries with at least one qrel; AP divides by min(qrel count, k)."""
    lab = labelled.filter(F.col("n_relevant") > 0)
    hits = lab.filter(F.col("rank").isNotNull() & (F.col("rank") <= k))
    w = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    rel_int = F.when(F.col("relevant"), F.lit(1)).otherwise(F.lit(0))
    hits = hits.withColumn("rel_upto", F.sum(rel_int).over(w))
    ap_num = hits.groupBy("query_id").agg(
        F.coalesce(F.sum(F.when(F.col("relevant"), F.col("rel_upto") / F.col("rank"))), F.lit(0.0)).alias("num")
    )
    judged = lab.select("query_id", "n_relevant").distinct()
    ap = judged.join(ap_num, "query_id", "left").withColumn(
        "ap", F.coalesce(F.col("num"), F.lit(0.0)) / F.least(F.col("n_relevant"), F.lit(k))
    )
    return ap.agg(F.avg("ap").alias("map"), F.count(F.lit(1)).alias("n_judged"))


def ndcg(labelled: DataFrame, k: int) -> DataFrame:
    """NDCG@k with gain 2^grade - 1 (grade 1 for qrels) and discount log2(i + 1)."""
    lab = labelled.filter(F.col("n_relevant") > 0)
    gain = F.when(F.col("relevant"), F.lit(1.0)).otherwise(F.lit(0.0))
    dcg = lab.filter(F.col("rank").isNotNull() & (F.col("rank") <= k)).groupBy("query_id").agg(
        F.sum(gain / F.log2(F.col("rank") + 1)).alias("dcg")
    )
    judged = lab.select("query_id", "n_relevant").distinct()
    ideal = F.aggregate(
        F.sequence(F.lit(1), F.least(F.col("n_relevant"), F.lit(k)).cast("int")),
        F.lit(0.0),
        lambda acc, i: acc + F.lit(1.0) / F.log2(i + 1),
    )
    per = judged.join(dcg, "query_id", "left").withColumn("idcg", ideal).withColumn(
        "ndcg", F.coalesce(F.col("dcg"), F.lit(0.0)) / F.col("idcg")
    )
    return per.agg(F.avg("ndcg").alias("ndcg"), F.count(F.lit(1)).alias("n_judged"))


def mean_first_rank(labelled: DataFrame, k: int) -> DataFrame:
    """Mean first relevant rank over queries with a relevant hit, beside hit and miss counts."""
    pq = per_query(labelled, k)
    return pq.agg(
        F.avg("first_rank").alias("mean_rank"),
        F.count(F.col("first_rank")).alias("n_hit"),
        F.count(F.when(F.col("first_rank").isNull(), F.lit(1))).alias("n_miss"),
    )


def expected_reciprocal_rank(labelled: DataFrame, k: int, max_grade: int = 1) -> DataFrame:
    """ERR of a cascade user: sum_r 1/r * R_r * prod_{i<r} (1 - R_i), R = (2^g - 1) / 2^max."""
    lab = labelled.filter(F.col("rank").isNull() | (F.col("rank") <= k))
    grade = F.when(F.col("relevant"), F.lit(1.0)).otherwise(F.lit(0.0))
    lab = lab.withColumn("R", (F.pow(F.lit(2.0), grade) - 1) / F.lit(2.0 ** max_grade))
    w = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    lab = lab.withColumn("stop_before", F.exp(F.coalesce(F.sum(F.log(F.lit(1.0) - F.col("R"))).over(w), F.lit(0.0))))
    per = lab.groupBy("query_id").agg(
        F.coalesce(
            F.sum(F.when(F.col("rank").isNotNull(), F.col("R") * F.col("stop_before") / F.col("rank"))), F.lit(0.0)
        ).alias("err")
    )
    return per.agg(F.avg("err").alias("err"), F.count(F.lit(1)).alias("n_queries"))


def per_query_auc(labelled: DataFrame, k: int) -> DataFrame:
    """Per query: share of (relevant, non-relevant) pairs where the relevant hit ranks higher."""
    hits = labelled.filter(F.col("rank").isNotNull() & (F.col("rank") <= k))
    w = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    nonrel = F.when(~F.col("relevant"), F.lit(1)).otherwise(F.lit(0))
    hits = hits.withColumn("neg_upto", F.sum(nonrel).over(w))
    per = hits.groupBy("query_id").agg(
        F.count(F.when(F.col("relevant"), F.lit(1))).cast("int").alias("n_pos"),
        F.count(F.when(~F.col("relevant"), F.lit(1))).cast("int").alias("n_neg"),
        F.sum(F.when(F.col("relevant"), F.col("neg_upto"))).alias("neg_above_pos"),
    )
    per = per.filter((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    correct = F.col("n_pos") * F.col("n_neg") - F.col("neg_above_pos")
    return per.select(
        "query_id",
        (correct / (F.col("n_pos") * F.col("n_neg"))).cast("double").alias("auc"),
        "n_pos",
        "n_neg",
    )
