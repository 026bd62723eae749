"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import decoded

#: Number of hash buckets of the n-grams, and the n that are used.
BUCKETS = 1 << 15
LENGTHS = (2, 3)

#: Characters that are turned into n-grams at a time, to bound memory.
BLOCK_CHARS = 500_000

UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log-probabilities of every bucket (rows) for every language (columns), and the log-priors."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray


def ngram_blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of lower-cased texts as (text number, bucket) arrays, in bounded blocks.

    Two zero characters stand before and after each text, so n-grams at its edges
    are kept and none spans two texts. Texts longer than a block are cut with
    enough overlap that every n-gram appears once. The last characters of each
    part start none, so what a text yields does not depend on its neighbours.
    """
    width = max(LENGTHS)
    codes, owner, size = [], [], 0

    def hashed():
        chars, owners = np.concatenate(codes), np.concatenate(owner)
        n = len(chars) - width + 1
        starts = np.flatnonzero(owners[:n] >= 0)
        owners = owners[starts]
        for length in LENGTHS:
            h = chars[:n].astype(np.uint32) + np.uint32(length)
            for k in range(1, length):
                h = h * np.uint32(0x9E3779B1) + chars[k:n + k]
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x85EBCA6B)
            yield owners, (h[starts] >> np.uint32(17)).astype(np.int32)

    for number, text in enumerate(texts):
        chars = np.frombuffer(("\0" * (width - 1) + text.lower() + "\0" * (width - 1)).encode("utf-32-le", "replace"), np.uint32)
        for start in range(0, len(chars) - width + 1, BLOCK_CHARS):
            part = chars[start:start + BLOCK_CHARS + width - 1]
            codes.append(part)
            owner.append(np.r_[np.full(len(part) - width + 1, number, np.int32), np.full(width - 1, -1, np.int32)])
            size += len(part)
            if size >= BLOCK_CHARS:
                yield from hashed()
                codes, owner, size = [], [], 0
    if codes:
        yield from hashed()


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """Counts per ``lang`` and ``bucket`` over all rows of (``lang``, binary ``text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            names = sorted(set(langs))
            column = {name: k for k, name in enumerate(names)}
            number = np.array([column[name] for name in langs], np.int64)
            counts = np.zeros(len(names) * BUCKETS, np.int64)
            for owners, buckets in ngram_blocks(list(decoded(batch.column(1)))):
                counts += np.bincount(number[owners] * BUCKETS + buckets, minlength=len(counts))
            for name, k in column.items():
                totals[name] = totals.get(name, 0) + counts[k * BUCKETS:(k + 1) * BUCKETS]
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(counts[seen])],
                names=["lang", "bucket", "n"])
    return labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn the n-gram distribution of every language from all labelled rows.

    Rows without text or language teach nothing. The driver receives at most
    ``BUCKETS`` counts per language. Without any labelled row the model knows
    no language.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text")).dropna()
    counts = count_ngrams(rows).toPandas()
    priors = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(priors)
    matrix = np.full((BUCKETS, len(languages)), smoothing)
    matrix[counts["bucket"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    prior = np.array([priors[x] for x in languages], float)
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32), np.log(prior / max(prior.sum(), 1)))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """Add the most likely language of each whole text and its posterior probability.

    Null texts and those without any letter are ``und`` with score 0, as is
    everything if the model knows no language. Of equally likely languages the
    first by name wins. Columns of ``docs`` that have the names of the two new
    ones, in any case, are replaced; all others stay as they are.
    """
    languages, log_prior = model.languages, model.log_prior
    shared = docs.sparkSession.sparkContext.broadcast(model.log_prob)
    kept = [c for c in docs.columns if c.lower() not in (lang_name.lower(), score_name.lower())]
    names = [f"c{k}" for k in range(len(kept))] + ["lang", "score"]
    # The text goes to the tasks once: as the column that stays, or else as one more.
    sent = kept if text_col in kept else [*kept, text_col]
    place = sent.index(text_col)
    inner = docs.select(*[docs[f"`{c}`"].alias(f"c{k}") for k, c in enumerate(sent)])
    types = inner.select(*names[:-2], F.lit("").alias("lang"), F.lit(0.0).alias("score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_prob = shared.value
        for batch in batches:
            texts = list(decoded(batch.column(place).cast(pa.binary())))
            total = np.tile(log_prior, (len(texts), 1))
            for owners, buckets in ngram_blocks(texts) if languages else ():
                first = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
                total[owners[first]] += np.add.reduceat(log_prob[buckets], first, axis=0, dtype=np.float64)
            lettered = np.array([bool(languages) and any(map(str.isalpha, t)) for t in texts], bool)
            best, sure = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if lettered.any():
                some = total[lettered]
                odds = np.exp(some - some.max(axis=1, keepdims=True))
                best[lettered] = np.array(languages, object)[some.argmax(axis=1)]
                sure[lettered] = 1 / odds.sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(best, pa.string()), pa.array(sure)], names=names)

    return inner.mapInArrow(score, types).toDF(*kept, lang_name, score_name)

