"""Collection and index upkeep: versioned writes, upserts, snapshot diffs.

Parquet has no in-place update, so every change writes a new complete
version under ``<root>/v=<stamp>`` and readers take the newest version that
finished (it holds a ``_SUCCESS`` marker). A path being read is never
overwritten, and a failed write leaves the previous version current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.textindex import index_documents, postings_table
from quarry.plans.corpus_search import load_documents
from quarry.session import list_dirs, new_run_dir, path_exists, run_stamp


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version below ``root``; return its path."""
    path = f"{root}/v={run_stamp()}"
    df.write.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version below ``root`` (None when there is none)."""
    for v in reversed([d for d in list_dirs(spark, root) if d.startswith("v=")]):
        if path_exists(spark, f"{root}/{v}/_SUCCESS"):
            return f"{root}/{v}"
    return None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_version(spark, root)
    return spark.read.parquet(path) if path else None


def upsert_rows(existing: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Every batch row (one per key) plus every existing row whose key is not in the batch."""
    keys = [key] if isinstance(key, str) else list(key)
    b = batch.dropDuplicates(keys)
    return existing.join(b.select(*keys), keys, "left_anti").unionByName(b)


def upsert_version(spark: SparkSession, existing: DataFrame, batch: DataFrame, key: str, root: str | None = None) -> DataFrame:
    """Write the upserted collection as a new complete version and return it.

    With ``root`` naming a collection, its latest version is the existing one
    (the argument is used only when the collection is empty); re-applying the
    same batch gives a version with the same rows.
    """
    root = root or new_run_dir(spark, "upsert_documents")
    current = read_latest(spark, root)
    base = current if current is not None else existing
    path = write_version(upsert_rows(base, batch, key), root)
    return spark.read.parquet(path)


def snapshot_changes(old: DataFrame, new: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """Per key in either snapshot: created, deleted, changed or same (nulls compare equal)."""
    o = old.select(key, *[F.col(c).alias(f"old_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"new_{c}") for c in compare], F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full_outer")
    same = None
    for c in compare:
        eq = F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        same = eq if same is None else same & eq
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("created"))
        .when(F.col("_in_new").isNull(), F.lit("deleted"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(key, change.alias("change"))


def build_text_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the postings of the documents table as a new complete index version.

    Readers use :func:`latest_version`; rebuilding over the same input yields
    the same postings.
    """
    root = root or new_run_dir(spark, "text_index")
    postings = postings_table(index_documents(load_documents(spark, data_dir)))
    path = write_version(postings, root)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the tables as views, stating what the index build returns.

BUILD_TEXT_INDEX_SQL = r"""
WITH dt AS (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS toks FROM documents WHERE length(text) > 0),
p AS (SELECT doc_id, len(toks) AS doc_len, unnest(toks) AS term, generate_subscripts(toks, 1) - 1 AS pos FROM dt)
SELECT term, doc_id, CAST(count(*) AS INTEGER) AS tf, CAST(min(pos) AS INTEGER) AS first_pos,
  CAST(any_value(doc_len) AS INTEGER) AS doc_len
FROM p GROUP BY term, doc_id
"""
