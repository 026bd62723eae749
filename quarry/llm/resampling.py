"""Importance resampling: documents drawn for their likeness to target texts.

Word runs are hashed into buckets. A bucket's gain is the log-ratio of its share
in the target texts to its share in the corpus, and a document weighs the sum of
its gains. Adding a Gumbel number to each weight and taking the largest sums
draws documents without replacement, in proportion to their likelihood ratio.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.order import with_places
from quarry.session import new_run_dir, persist_parquet

#: Words are runs of digits, ASCII letters and anything beyond ASCII; this is what lies between them.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Bytes of text that are cut into words at a time, to bound memory; a longer text is cut by itself.
BLOCK_BYTES = 4 << 20


def text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """A text column in slices of about ``BLOCK_BYTES``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
        yield texts.slice(first, last - first)
        first = last


def hashed_runs(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``length`` words: the text number and the CRC-32 of each run.

    The words are numbered by a dictionary. A run's number comes from that of the
    run without its last word and the word shifted into its place, so each
    distinct pair of the two is hashed once, starting from the shorter run's hash.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=BREAK)
    flat, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(flat), 0)
    owner = owner.filter(real).to_numpy(zero_copy_only=False)
    coded = flat.filter(real).dictionary_encode()
    word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    spelled = coded.dictionary.cast(pa.binary()).to_pylist()
    start, run = np.arange(len(word)), word
    hashes = np.array([zlib.crc32(w) for w in spelled], np.uint32)
    yield owner, hashes[run]
    for n in range(1, length):
        inside = start[:np.searchsorted(start, len(word) - n)]
        inside = inside[owner[inside] == owner[inside + n]]
        pairs = run[np.searchsorted(start, inside)] * len(spelled) + word[inside + n]
        distinct, run = np.unique(pairs, return_inverse=True)
        hashes = np.array([zlib.crc32(b" " + spelled[p % len(spelled)], int(hashes[p // len(spelled)])) for p in distinct.tolist()], np.uint32)
        start = inside
        yield owner[start], hashes[run]


def bucket_counts(texts: DataFrame, length: int, buckets: int) -> np.ndarray:
    """How many runs of all texts (one string column) fall into each bucket; tasks send one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                for _, hashes in hashed_runs(block, length):
                    total += np.bincount(hashes % np.uint32(buckets), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of smoothed shares, rounded down, per bucket."""
    n, every, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (every + n) / ((s + 1.0) * (wanted + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel(doc_id: Column, seed: int) -> Column:
    """A Gumbel number in thousandths, rounded down, that depends on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_towards(docs: DataFrame, target: DataFrame, length: int = 1, buckets: int = 10_000, percent: int = 10,
                     min_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those likest to the texts of ``target``.

    Returns every document once per row: ``doc_id, n_words, n_features, weight,
    score, rank``. Features are all runs of 1 to ``length`` words, repeats
    counted. ``rank`` numbers the drawn ones by score, equal scores by the
    smaller id, and is null for the others. ``target`` has the column
    ``text_col``, too. A rerun draws the same documents.

    Null and empty texts have no features and weight 0. Rows with the same id get
    the same random number and are drawn one by one; a null id counts as empty
    text and comes first among equals. Without target texts rare features gain.
    Other columns are ignored.
    """
    def text_of(table: DataFrame) -> Column:
        return F.coalesce(table[f"`{text_col}`"].cast("string"), F.lit("")).alias("text")

    gains = bucket_gains(bucket_counts(docs.select(text_of(docs)), length, buckets), bucket_counts(target.select(text_of(target)), length, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    rows = docs.select(docs[f"`{id_col}`"].alias("doc_id"), text_of(docs))
    number = F.lit(0).cast("long")
    types = rows.select("doc_id", number.alias("n_words"), number.alias("n_features"), number.alias("weight")).schema

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = (np.zeros(len(batch), np.int64) for _ in range(3))
            first = 0
            for block in text_blocks(batch.column(1)):
                for n, (owner, hashes) in enumerate(hashed_runs(block, length)):
                    sizes = np.bincount(owner, minlength=len(block))
                    here = slice(first, first + len(block))
                    n_features[here] += sizes
                    if n == 0:
                        n_words[here] = sizes
                    held = np.flatnonzero(sizes)
                    if len(held):
                        starts = (np.cumsum(sizes) - sizes)[held]
                        weight[first + held] += np.add.reduceat(shared.value.take(hashes % np.uint32(buckets)), starts)
                first += len(block)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n_features, weight))], names=types.names)

    scored = persist_parquet(rows.mapInArrow(weigh, types).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)),
                             new_run_dir(docs.sparkSession, "resample_towards"))
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = eligible.count() * percent // 100
    placed = with_places(eligible, F.desc("score"), F.asc_nulls_first("doc_id"), name="rank").withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.union(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))
