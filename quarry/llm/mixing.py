"""Mixing sources: how often a training mix takes each document.

Sources get token budgets by weight. A budget is filled with whole epochs of
its source first; the rest is a weighted random selection without replacement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.text import words
from quarry.session import new_run_dir, persist_parquet

#: Rows of a source that one task orders at a time, on average.
BUCKET_ROWS = 2000


def lexical_variety(tokens: Column) -> Column:
    """Quality weight of a text in (0, 1]: how varied its words are for its length.

    log(distinct words + 1) / log(words + 1), which does not fall with length
    as the plain share does; repeated filler scores low. 1 for an empty text.
    """
    share = F.log1p(F.size(F.array_distinct(tokens))) / F.log1p(F.size(tokens))
    return F.when(F.size(tokens) > 0, share).otherwise(1.0)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources with ``source`` and ``source_size``.

    The weights repeat over the sources in code-point order, null last. The
    budget is ``share`` of all sizes. A target stops at ``max_epochs`` times its
    source's size, and what is left over goes to the others by weight. All
    targets below that cap are then the same multiple of their weight, so one
    ordered pass finds them. The table has one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight", F.get(cycle, F.pmod(F.col("source_no") - 1, F.lit(len(weights))))).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_epochs)))
    everything = W.partitionBy()
    by_level = W.orderBy("level", "source_no")
    level = ranked.withColumn("level", F.col("cap") / F.col("weight")).withColumn(
        "budget", F.sum("source_size").over(everything) * F.lit(float(share)))
    used = F.coalesce(F.sum("cap").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing))
    capped = level.withColumn("capped", used + F.col("level") * open_weight <= F.col("budget"))
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    shared = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", rest * F.col("weight") / shared))
    return capped.withColumn("target", target).select("source", "source_no", "source_size", "target", *[
        c for c in sources.columns if c not in ("source", "source_size")])


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 42, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many times the mix takes each document, one row per document.

    Returns ``doc_id, source, size, source_size, target, copies, taken``, sizes
    in words. The fractional part of a budget goes to documents in the order of
    exponential keys divided by their quality weight (``lexical_variety``), up
    to the document whose middle passes the budget. Keys depend on the id and
    the seed only, so a rerun gives the same mix.

    Running totals inside a source are sums of key ranges plus a running total
    inside each range; no task orders a whole source. Null texts have size 0,
    null is a source of its own, equal keys are ordered by id. Rows with the
    same id get the same key and are counted one by one. Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    tokens = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words(F.col(text_col)).alias("tokens"))
    sized = persist_parquet(
        tokens.select("doc_id", "source", F.size("tokens").cast("long").alias("size"), lexical_variety(F.col("tokens")).alias("quality")),
        new_run_dir(spark, "mix_sources"))
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"), F.min("quality").alias("least_quality"))
    targets = source_targets(totals, weights, share, max_epochs).withColumnRenamed("source", "source_name")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / F.lit(float(1 << 53))
    keyed = sized.join(targets, F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name").withColumn(
        "key", -F.log(uniform) / F.col("quality"))
    # exp(-key * least quality) is spread over (0, 1) with bounded density, so ranges of it are even.
    keyed = keyed.withColumn("bucket", F.floor(
        (1 - F.exp(-F.col("key") * F.col("least_quality"))) * F.ceil(F.col("n_docs") / BUCKET_ROWS)))
    before = F.sum("bucket_size").over(W.partitionBy("source_no").orderBy("bucket")) - F.col("bucket_size")
    offsets = keyed.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size")).select(
        "source_no", "bucket", before.alias("offset"))
    in_bucket = W.partitionBy("source_no", "bucket").orderBy("key", "doc_id").rowsBetween(W.unboundedPreceding, 0)
    placed = keyed.join(offsets, ["source_no", "bucket"]).withColumn(
        "middle", F.col("offset") + F.sum("size").over(in_bucket) - F.col("size") / 2)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    partial = F.col("target") - epochs * F.col("source_size")
    copies = (epochs + F.when((partial > 0) & (F.col("middle") <= partial), 1).otherwise(0)).cast("int")
    return placed.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
