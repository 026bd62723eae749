"""A quality classifier: regularised quadratic discriminant over document statistics."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir, persist_parquet

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:'\"?-()"
MARKS = bytes(c for c in range(33, 127) if c not in LETTERS + DIGITS + STOPS)

#: Number of statistics per document.
N_STATS = 9


def document_statistics(raw: bytes) -> list[float]:
    """Log ratios that describe how a text is written; a half is added to every count.

    Length in words, word variety, words that repeat the word before, capital
    letters, digits, marks such as ``|`` and ``#``, full stops, length of words,
    and repeated lines.
    """
    words = raw.split()
    n, distinct = len(words), len(set(words))
    letters = len(raw) - len(raw.translate(None, LETTERS))
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    lines = raw.split(b"\n")
    ratio = lambda part, whole: np.log((part + 0.5) / (whole + 1.0))
    return [np.log1p(n), np.log1p(distinct) / np.log1p(max(n, 1)), ratio(sum(map(operator.eq, words, words[1:])), n),
            ratio(count(UPPER), letters), ratio(count(DIGITS), len(raw)), ratio(count(MARKS), n), ratio(raw.count(b"."), n),
            ratio(letters, n), ratio(len(lines) - len(set(lines)), len(lines))]


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` of every whole text; null counts as empty."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    types = rows.select("doc_id", F.array(F.lit(0.0)).alias("stats")).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [document_statistics(value.as_py() or b"") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], names=["doc_id", "stats"])

    return rows.mapInArrow(measure, types)


@dataclass
class QualityModel:
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and log-density constant."""

    means: np.ndarray
    whiten: np.ndarray
    constant: np.ndarray

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Probability of class 1: a logistic of the difference of the class log-densities."""
        density = [c - 0.5 * np.square((stats - m) @ w.T).sum(axis=1) for m, w, c in zip(self.means, self.whiten, self.constant)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality_model(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on all rows of (``stats``, ``label`` 0 or 1); rows with another label are ignored.

    Spark sums the moments of each class, so the driver receives a fixed number
    of values. Each covariance is shrunk towards its own diagonal and, by one
    more pseudo-row per statistic, towards the identity, which also defines the
    model for a class with few rows or none.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, (N_STATS + 1) ** 2))
        for batch in batches:
            stats = np.array(batch.column(0).to_pylist(), float).reshape(-1, N_STATS)
            rows, label = np.c_[np.ones(len(stats)), stats], np.array(batch.column(1))
            for k in (0, 1):
                total[k] += (rows[label == k].T @ rows[label == k]).ravel()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([0, 1], total.shape[1]).astype(np.int32)), pa.array(np.tile(np.arange(total.shape[1]), 2).astype(np.int32)),
             pa.array(total.ravel())], names=["label", "cell", "value"])

    rows = labelled.select("stats", F.col("label").cast("int")).where("label in (0, 1)")
    sums = np.zeros((2, (N_STATS + 1) ** 2))
    for r in rows.mapInArrow(moments, "label int, cell int, value double").groupBy("label", "cell").agg(F.sum("value").alias("value")).collect():
        sums[r["label"], r["cell"]] = r["value"]
    means, whiten, constant = [], [], []
    everyone = sums[:, 0].sum()
    for moment in sums.reshape(2, N_STATS + 1, N_STATS + 1):
        n, mean = moment[0, 0], moment[0, 1:] / max(moment[0, 0], 1)
        scatter = moment[1:, 1:] - n * np.outer(mean, mean)
        cov = (scatter + np.eye(N_STATS)) / (n + 1)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov))
        factor = np.linalg.cholesky(cov)
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        constant.append(np.log((n + 1) / (everyone + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(whiten), np.array(constant))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  threshold: float = 0.3) -> DataFrame:
    """Score every document with a classifier learnt from the labelled ones.

    ``labels`` holds ids and labels of the rows to learn from; rows without a
    document are ignored. Returns ``doc_id``, ``score`` (0 to 1, higher: label 1
    is likelier) and ``predicted`` (1 from ``threshold`` on). Null and empty
    texts are scored by their statistics. Without labels every score is 0.5.
    """
    stats = persist_parquet(with_statistics(docs, id_col, text_col), new_run_dir(docs.sparkSession, "document_statistics"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    model = fit_quality_model(stats.join(known, "doc_id"))
    types = stats.select("doc_id", F.lit(0.0).alias("score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column(1).to_pylist(), float).reshape(-1, N_STATS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(values))], names=["doc_id", "score"])

    return stats.mapInArrow(score, types).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
