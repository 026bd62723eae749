"""Phrase search from positional postings alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.lexical import B, K1, bm25_idf
from quarry.operators.textindex import TextIndex


def phrase_scores(phrases: DataFrame, index: TextIndex, ids: Sequence[str] = ("query_id",), k1: float = K1, b: float = B) -> DataFrame:
    """``ids``, ``doc_id`` and the BM25 ``score`` of every document that holds a phrase.

    ``phrases`` has the columns ``ids`` and ``tokens``; the index has one field
    and positions. Only documents with a phrase's rarest term are looked at. There,
    each token says where the phrase would have to start, and a document matches
    if all tokens agree on a place. A phrase without tokens matches nothing.
    """
    ids = list(ids)
    placed = phrases.select(*ids, "tokens", F.posexplode("tokens").alias("place", "term"))
    known = placed.join(index.terms.select("term", "df"), "term").select(
        *ids, "term", "place", "df", F.size("tokens").alias("n_tokens"), (F.array_position("tokens", F.col("term")) == F.col("place") + 1).alias("first"))
    rarest = known.groupBy(*ids).agg(F.min(F.struct("df", "term"))["term"].alias("term"), F.count(F.lit(1)).alias("n_known"), F.max("n_tokens").alias("n_tokens"))
    possible = rarest.where("n_known = n_tokens").join(index.postings.select("term", "doc_id"), "term").select(*ids, "doc_id")
    held = possible.join(known, ids).join(index.postings.select("term", "doc_id", "tf", "doc_len", "positions"), ["term", "doc_id"])
    (avg_len,) = index.avg_len.values() or (1.0,)
    share = F.col("tf") * (k1 + 1.0) / (F.col("tf") + k1 * (1.0 - b + b * F.col("doc_len") / (avg_len or 1.0)))
    starts = F.transform("positions", lambda p: p - F.col("place"))
    met = held.groupBy(*ids, "doc_id").agg(
        F.sum(F.when(F.col("first"), bm25_idf(index.n_docs) * share).otherwise(0.0)).alias("score"), F.collect_list(starts).alias("starts"),
        F.max("n_tokens").alias("n_tokens"))
    common = F.aggregate(F.slice("starts", 2, F.size("starts")), F.col("starts")[0], F.array_intersect)
    return met.where((F.size("starts") == F.col("n_tokens")) & (F.size(common) > 0)).select(*ids, "doc_id", "score")
