"""Fusing ranked lists by reciprocal rank.

The fusion is a ``unionByName`` of run tables followed by one grouped sum per
(query, document), so any number of lists costs one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.lexical import rank_hits


def rrf(runs: Sequence[DataFrame], k: float = 60.0, base: int = 1, top: int | None = 10) -> DataFrame:
    """Reciprocal rank fusion (Cormack et al.): sum over lists of 1 / (k + rank - 1 + base).

    Each run is (query_id, doc_id, rank); lists are keyed on ids, and their
    order does not matter. Returns a run table of the fused top ``top``.
    """
    union = None
    for r in runs:
        part = r.select("query_id", "doc_id", "rank")
        union = part if union is None else union.unionByName(part)
    fused = union.groupBy("query_id", "doc_id").agg(
        F.sum(F.lit(1.0) / (F.lit(float(k)) + F.col("rank") - 1 + F.lit(base))).alias("score")
    )
    return rank_hits(fused, top, positive_only=False)


def rrf_sweep(runs: Sequence[DataFrame], ks: Sequence[float], top: int, base: int = 1) -> DataFrame:
    """RRF for several constants at once: query_id, doc_id, rank, score, k.

    The constants are exploded from a literal array, so every list is read once
    and the sweep is one more grouping column.
    """
    union = None
    for r in runs:
        part = r.select("query_id", "doc_id", "rank")
        union = part if union is None else union.unionByName(part)
    kcol = F.explode(F.array(*[F.lit(float(x)) for x in ks])).alias("k")
    fused = union.select("*", kcol).groupBy("k", "query_id", "doc_id").agg(
        F.sum(F.lit(1.0) / (F.col("k") + F.col("rank") - 1 + F.lit(base))).alias("score")
    )
    from quarry.operators.ranking import top_k

    return top_k(fused, ["k", "query_id"], "score", top, ["doc_id"]).select(
        "k", "query_id", "doc_id", F.col("rank").cast("int").alias("rank"), "score"
    )
