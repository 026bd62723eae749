"""Full-text index as tables: postings, term statistics and collection statistics.

The index is plain DataFrames, so it is built, joined and persisted like any
other table:

* ``postings``  one row per (field, term, doc): ``tf``, ``first_pos``, ``doc_len``, and
  ``positions`` where phrases are to be found
* ``terms``     one row per (field, term): ``df`` (documents) and ``cf`` (occurrences)
* collection    per field: number of documents and mean token count

Postings come from ``posexplode`` of each document's token array followed by a
``groupBy(field, term, doc_id)``. The texts are dealt by document before they are
tokenised, so all rows of a document meet in one task: only the texts are
shuffled, never the several times larger postings, and a hot term spreads over
all tasks.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.session import new_run_dir, path_exists, persist_parquet, read_text, setting, write_text


@dataclass
class TextIndex:
    """Postings and statistics of one or more text fields.

    ``postings`` columns: field, term, doc_id, tf, first_pos, doc_len, plus any
    ``keys`` copied from the document (exact-match filter fields such as a course)
    and, in a positional index, ``positions``: all places of the term, ascending.
    ``terms`` columns: field, term, df, cf. ``n_docs`` counts every input row,
    empty or not; ``avg_len`` maps field to the mean token count over all rows.
    A stored index may bring the ``norms`` of its documents' TF-IDF vectors.
    """

    postings: DataFrame
    terms: DataFrame
    n_docs: int
    avg_len: dict[str, float]
    keys: tuple[str, ...] = ()
    n_by_field: dict[str, int] | None = None
    norms: DataFrame | None = None

    def n_docs_col(self, field_col: str = "field") -> Column:
        """Documents per field (fields indexed from different row sets may differ)."""
        by = self.n_by_field or {}
        expr = None
        for f, v in by.items():
            cond = F.col(field_col) == F.lit(f)
            expr = F.when(cond, F.lit(float(v))) if expr is None else expr.when(cond, F.lit(float(v)))
        return expr.otherwise(F.lit(float(self.n_docs))) if expr is not None else F.lit(float(self.n_docs))

    def avg_len_col(self, field_col: str = "field") -> Column:
        expr = None
        for f, v in self.avg_len.items():
            cond = F.col(field_col) == F.lit(f)
            expr = F.when(cond, F.lit(float(v or 0.0))) if expr is None else expr.when(cond, F.lit(float(v or 0.0)))
        return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(0.0)


def token_fields(
    docs: DataFrame,
    id_col: str,
    fields: Mapping[str, Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """One row per (document, field) with the field's token array, dealt by document.

    ``fields`` maps a field name to a text column (tokenised here) or to an
    ``array<string>`` column that already holds tokens.
    """
    parts = []
    for name, expr in fields.items():
        col = F.col(expr) if isinstance(expr, str) else expr
        parts.append(F.struct(F.lit(name).alias("field"), col.alias("toks")))
    stacked = docs.repartition(id_col).select(F.col(id_col).alias("doc_id"), *keys, F.explode(F.array(*parts)).alias("f"))
    return stacked.select("doc_id", *keys, F.col("f.field").alias("field"), F.col("f.toks").alias("toks"))


def text_fields(docs: DataFrame, id_col: str, fields: Mapping[str, str | Column], keys: Sequence[str] = ()) -> DataFrame:
    """Like :func:`token_fields`, tokenising each text column first."""
    toks = {}
    for name, expr in fields.items():
        col = F.col(expr) if isinstance(expr, str) else expr
        toks[name] = tokens(col)
    return token_fields(docs, id_col, toks, keys)


# Marker term appended to every (document, field) token list. Real tokens are
# never empty, so the marker's posting carries the field's length and lets the
# collection statistics come from the same pass as the postings.
_MARK = ""

#: Bytes of shuffled text whose terms one task counts in memory, and into how many parts texts are dealt at first.
PART_BYTES = 4 << 20
FIRST_PARTS = 1000

#: Parquet options that store whole numbers as differences to the one before.
DELTA_CODED = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


def build_index(field_tokens: DataFrame, keys: Sequence[str] = (), vocabulary: DataFrame | None = None, positions: bool = False,
                part_bytes: int = PART_BYTES) -> TextIndex:
    """Build postings and statistics from the output of :func:`token_fields`.

    Text is tokenised once: the postings are counted where :func:`token_fields`
    has dealt their document, written as a table below the session's
    checkpoint folder and read back. Term statistics, collection statistics
    (one number per field, brought to the driver as scalars so scoring needs
    no cross join) and every later join start from that table, which also
    cuts the lineage for recovery after an executor loss.

    With ``vocabulary`` (a DataFrame with a ``term`` column, such as the terms
    of a query table) postings and term statistics are kept for those terms
    only: a semi-join before the postings aggregate. The terms are stored first,
    so that Spark knows their size and sends them to the tokens, not the tokens
    to them. Document lengths and counts still cover
    every token, so BM25 scores are unchanged. Scores that need whole document
    vectors (TF-IDF cosine norms) must not restrict the vocabulary.

    With ``positions`` the postings also keep every place of the term. The table
    is then written delta-coded, so that close places take few bits.
    ``part_bytes`` is smaller where a text gives many more terms than it has.
    """
    spark = field_tokens.sparkSession
    with_len = field_tokens.withColumn("doc_len", F.size("toks"))
    exploded = with_len.select(
        "field", "doc_id", *keys, "doc_len",
        F.posexplode(F.concat("toks", F.array(F.lit(_MARK)))).alias("pos", "term"),
    )
    if vocabulary is not None:
        vocab = vocabulary.select("term").unionByName(spark.range(1).select(F.lit(_MARK).alias("term"))).distinct()
        vocab = persist_parquet(vocab, new_run_dir(spark, "vocabulary"))
        exploded = exploded.join(vocab, "term", "left_semi")
    grouped = exploded.groupBy("field", "term", "doc_id", *keys).agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.min("pos").cast("int").alias("first_pos"),
        F.max("doc_len").cast("int").alias("doc_len"),
        F.sum(F.when(F.col("term") == _MARK, F.col("doc_len"))).alias("len_sum"),
        *([F.sort_array(F.collect_list("pos")).alias("positions")] if positions else []),
    )
    with (setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", part_bytes),
          setting(spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", FIRST_PARTS)):
        grouped = persist_parquet(grouped, f"{new_run_dir(spark, 'text_index')}/postings", options=DELTA_CODED if positions else None)
    postings = grouped.filter(F.col("term") != _MARK).drop("len_sum")
    terms = postings.groupBy("field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf")
    )
    stats = grouped.filter(F.col("term") == _MARK).groupBy("field").agg(
        F.sum("tf").alias("n"), (F.sum("len_sum") / F.sum("tf")).alias("avg_len")
    ).collect()
    n_docs = max((r["n"] for r in stats), default=0)
    avg = {r["field"]: float(r["avg_len"] or 0.0) for r in stats}
    n_by = {r["field"]: int(r["n"]) for r in stats}
    return TextIndex(postings, terms, int(n_docs), avg, tuple(keys), n_by)


def store_index(index: TextIndex, path: str) -> None:
    """Write an index and its norms, if it has them, to the folder ``path``."""
    for name in ("postings", "terms", "norms"):
        table = getattr(index, name)
        if table is not None:
            table.write.parquet(f"{path}/{name}")
    known = {name: getattr(index, name) for name in ("n_docs", "avg_len", "keys", "n_by_field")}
    write_text(index.postings.sparkSession, f"{path}/statistics.json", json.dumps(known))


def open_index(spark: SparkSession, path: str) -> TextIndex:
    """Open the index that ``store_index`` wrote to ``path``."""
    known = json.loads(read_text(spark, f"{path}/statistics.json"))
    norms = spark.read.parquet(f"{path}/norms") if path_exists(spark, f"{path}/norms") else None
    return TextIndex(spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/terms"), known["n_docs"], known["avg_len"],
                     tuple(known["keys"]), known["n_by_field"], norms)


def index_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", field: str = "text",
    vocabulary: DataFrame | None = None, positions: bool = False,
) -> TextIndex:
    """Single-field index of a document table, optionally for a vocabulary only and with all positions."""
    return build_index(text_fields(docs, id_col, {field: text_col}), vocabulary=vocabulary, positions=positions)


def postings_table(index: TextIndex) -> DataFrame:
    """Postings in the published layout: term, doc_id, tf, first_pos, doc_len."""
    return index.postings.select("term", "doc_id", "tf", "first_pos", "doc_len")


def term_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per term: document frequency, total frequency, and the collection size and mean length."""
    idx = index_documents(docs, id_col, text_col)
    avg = idx.avg_len.get("text", 0.0)
    return idx.terms.select(
        "term",
        F.col("df").cast("long").alias("df"),
        F.col("cf").cast("long").alias("cf"),
        F.lit(idx.n_docs).cast("long").alias("n_docs"),
        F.lit(avg).cast("double").alias("avg_len"),
    )
