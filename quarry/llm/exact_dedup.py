"""Exact duplicates: texts that are equal after runs of white space become one space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import SPACES
from quarry.session import new_run_dir, persist_parquet


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; ``keep_id`` is
    the smallest id of the group. The content itself is a grouping key each
    time copies are combined: first inside a task, then over ``salts`` parts of
    a digest's group, so that a text with very many copies is spread, then over
    the parts. Only digests go into the final join; two texts with one SHA-256
    digest stop the job instead of being mixed up.

    Null and empty texts are equal to each other. A null id never wins over
    another id. Rows that repeat an id and its text count towards the size and
    share their fate. Other columns of ``docs`` are ignored. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("content")).select(
        "doc_id", "content", F.unhex(F.sha2("content", 256)).alias("digest"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    parts = rows.groupBy("digest", salt, "content").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    texts = parts.repartition("digest").groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    groups = texts.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.count(F.lit(1)).alias("texts"))
    groups = groups.select("digest", "keep_id", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
        F.raise_error(F.lit("two texts share a SHA-256 digest")).cast("long")).alias("group_size"))
    groups = persist_parquet(groups, new_run_dir(spark, "exact_duplicates"))
    return rows.select("doc_id", "digest").join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
