"""Exact substring containment between a pattern table and a document table.

Which documents contain which patterns verbatim is a theta join; expressed with
``contains`` in a join condition Spark can only run it as a nested loop. Here
both sides name pieces of a few bytes that they must share, so Spark joins on
those, and only pairs that share one are compared.

A pattern names the piece with the smallest hash among its first ones; a
document names the smallest piece of every stretch of that length. A document
that holds the pattern holds the stretch, and so names the same piece. Patterns
are classed by length, and the longer they are, the fewer pieces a text names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a piece, or less for shorter patterns, bytes of a text that are looked at together, and pieces sent on together.
PIECE, BLOCK_BYTES, BATCH_PIECES = 8, 1 << 20, 1 << 18


def hashed_pieces(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` neighbouring bytes; different pieces have different ones."""
    n = len(raw) - size + 1
    packed = np.zeros(n, np.uint64)
    for k in range(size):
        packed = packed << np.uint64(8) | raw[k:n + k]
    packed = (packed ^ packed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return packed ^ packed >> np.uint64(29)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = np.minimum(values[:-step], values[step:]), span + step
    return values


def named_pieces(raw: np.ndarray, length: int) -> np.ndarray:
    """The distinct pieces that a text names for patterns of at least ``length`` bytes."""
    size = min(PIECE, length)
    if length == 0:
        return np.zeros(1, np.uint64)
    found = [smallest(hashed_pieces(raw[at:at + BLOCK_BYTES + length - 1], size), length - size + 1)
             for at in range(0, len(raw) - length + 1, BLOCK_BYTES)]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def with_pieces(rows: DataFrame, lengths: Sequence[int], first_only: bool) -> DataFrame:
    """``id, length, piece`` for rows of (``id``, binary ``text``, ``length``).

    Patterns (``first_only``) name one piece for their own length class, documents
    all pieces for every class in ``lengths``.
    """
    def table(found: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        sizes = [len(pieces) for _, _, pieces in found]
        columns = [np.repeat(np.array(values, kind), sizes) for values, kind in zip(list(zip(*found))[:2], (np.int64, np.int32))]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.concatenate([f[2] for f in found]).view(np.int64))],
                                          names=["id", "length", "piece"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, total = [], 0
            for own, text, length in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                raw = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for n in [length] if first_only else lengths:
                    found.append((own, n, named_pieces(raw[:n] if first_only else raw, n)))
                    total += len(found[-1][2])
                if total > BATCH_PIECES:
                    yield table(found)
                    found, total = [], 0
            if found:
                yield table(found)

    return rows.mapInArrow(name, "id long, length int, piece long")


def containment_pairs(
    patterns: DataFrame,
    docs: DataFrame,
    pattern_id: str = "item_id",
    pattern_text: str = "text",
    doc_id: str = "doc_id",
    doc_text: str = "text",
) -> DataFrame:
    """Distinct (query_id, doc_id) pairs where the pattern occurs in the document text.

    Case-sensitive and exact; null patterns and null texts match nothing; an
    empty pattern is contained in every non-null text. Rows without an id are
    left out. The driver sees only which length classes there are.
    """
    size = F.octet_length("pattern")
    held = patterns.select(F.col(pattern_id).cast("long").alias("query_id"), F.col(pattern_text).alias("pattern")).dropna().distinct().withColumn(
        "length", F.when(size > 0, F.pow(F.lit(2), F.length(F.bin(size)) - 1)).otherwise(0).cast("int"))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(doc_text).alias("doc_text")).dropna()
    lengths = sorted(r["length"] for r in held.select("length").distinct().collect())
    asked = with_pieces(held.select("query_id", F.col("pattern").cast("binary"), "length"), lengths, True).withColumnRenamed("id", "query_id")
    named = with_pieces(texts.select("doc_id", F.col("doc_text").cast("binary"), F.lit(0)), lengths, False).withColumnRenamed("id", "doc_id")
    possible = named.join(asked, ["length", "piece"]).select("query_id", "doc_id").distinct()
    return possible.join(held.select("query_id", "pattern"), "query_id").join(texts, "doc_id").where(
        F.col("doc_text").contains(F.col("pattern"))).select("query_id", "doc_id").distinct()
