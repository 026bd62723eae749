"""Byte-level byte-pair encoding and decoding.

A text is cut into pieces by the tokenizer's split pattern. Each distinct piece
is encoded once per task: starting with its bytes, the neighbours that merge at
the lowest rank are folded together until none is left. Decoding joins the
tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import decoded

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of encoded pieces that a task remembers, and what an entry takes beside its text; beyond that it starts anew.
REMEMBERED_BYTES, ENTRY_BYTES = 48 << 20, 200


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file: per line a token in base64 and its rank, which is also its id."""
    lines = (r["value"].split() for r in spark.read.text(path).where("trim(value) <> ''").collect())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def default_rank_file() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece.

    A heap holds the mergeable neighbours by rank, then place. Entries whose
    parts have merged with others meanwhile are skipped, so a piece of n bytes
    takes about n log n steps however long it is.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i:i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[start], end[middle], before[stop] = stop, 0, start
        left = before[start]
        if left >= 0 and (pair := piece[left:stop]) in ranks:
            heappush(heap, (ranks[pair], left, stop))
        if stop < n and (pair := piece[start:end[stop]]) in ranks:
            heappush(heap, (ranks[pair], start, end[stop]))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class Pieces(dict):
    """Ids of pieces as little-endian unsigned 32-bit numbers; a new piece is encoded when it is looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.bytes = ranks, 0

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merged(piece.encode(), self.ranks), "<u4").tobytes()
        self.bytes += ENTRY_BYTES + 4 * len(piece) + len(ids)
        if self.bytes > REMEMBERED_BYTES:
            self.clear()
            self.bytes = 0
        self[piece] = ids
        return ids


def joined_tokens(ids: bytes, token: Callable[[int], bytes]) -> bytes:
    """The bytes that ids in their binary form stand for."""
    return b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", decoded_name: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every whole text, one row per document.

    ``ids`` is binary: the token ids as little-endian unsigned 32-bit numbers.
    With ``decoded_name``, a column of that name has the bytes that they decode
    to, read back in the same step.
    Control strings of chat templates are ordinary text. Null texts are empty
    and have no tokens. Repeated rows stay, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    types = rows.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.col("text").alias("ids"),
                        *([F.col("text").alias(decoded_name)] if decoded_name else [])).schema

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, split = Pieces(shared.value).__getitem__, regex.compile(SPLIT).findall
        token = {rank: token for token, rank in shared.value.items()}.__getitem__ if decoded_name else None
        for batch in batches:
            ids = [b"".join(map(ids_of, split(text))) for text in decoded(batch.column(1))]
            columns = [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if token:
                columns.append(pa.array([joined_tokens(x, token) for x in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=types.names)

    return rows.mapInArrow(encoded, types)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", text_name: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for: their tokens' bytes one after the other.

    Null ids give empty bytes. An id that the vocabulary lacks is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    rows = encoded.withColumn(text_name, F.col(ids_col))
    place = rows.columns.index(text_name)

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [joined_tokens(v.as_buffer() or b"", token) for v in batch.column(place)]
            yield batch.set_column(place, text_name, pa.array(texts, pa.binary()))

    return rows.mapInArrow(back, rows.schema)
