"""Top-k per group with a deterministic tie rule.

Scores are compared rounded to 9 decimal places, so sums that differ only by
floating-point order tie, and ties are broken by the given id columns. The
``row_number() <= k`` filter is planned by Spark as a ``WindowGroupLimit``:
each map task keeps only its local top k per group before the shuffle, so a
query with millions of candidates still sends at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ranked(score, tie: Sequence = ()) -> list[Column]:
    """Ordering: score rounded to 9 places descending, then tie columns ascending."""
    s = F.col(score) if isinstance(score, str) else score
    return [F.round(s, 9).desc()] + [c.asc() for c in _cols(tie)]


def top_k(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    k: int | None,
    tie: Sequence = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``k`` best rows per ``group`` and number them from 1 in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*ranked(score, tie))
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.filter(F.col(rank_col) <= k)
    return out


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence, col: str) -> DataFrame:
    """Number rows 1.. within ``group`` by an explicit ordering."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(col, F.row_number().over(w))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the first row per key under ``order`` (``dropDuplicates`` keeps any row)."""
    w = Window.partitionBy(*key).orderBy(*_cols(order))
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
