"""From raw documents to token ids: the corpus pipeline.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns the documents it kept, with their columns as they came; the last
returns token ids. ``run`` applies them to the documents of a table folder and
writes each step's result, from which the next one reads.

Rows that repeat an id and its text end with the exact copies; the other stages
keep them. Every stage treats null texts as empty, and ignores extra columns
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import default_rank_file, encode, read_ranks
from quarry.llm.exact_dedup import exact_duplicates, normalised
from quarry.llm.language import UNKNOWN, fit_language_model, identify_language
from quarry.llm.mixing import mix_sources
from quarry.llm.simhash import near_duplicates
from quarry.session import new_run_dir, persist_parquet, read_table, remove_dir


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is among the ``doc_id`` of ``kept``."""
    ids = kept.select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go, and guesses."""
    lang, sure = unused(docs, "lang_pred"), unused(docs, "lang_score")
    found = identify_language(docs, fit_language_model(docs), lang_name=lang, score_name=sure)
    return found.where((F.col(lang) != UNKNOWN) & (F.col(sure) >= 0.5)).drop(lang, sure)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts, with the group's first id.

    Rows are told apart by id and text, so an id with two texts may keep one and
    lose the other. Only rows that repeat both are brought together to keep one.
    """
    digest = unused(docs, "digest")
    won = exact_duplicates(docs).where("kept").groupBy(F.col("doc_id").alias("won_id"), F.col("text_sha256").alias("won_text")).agg(
        F.count(F.lit(1)).alias("won_rows"))
    won = persist_parquet(won, new_run_dir(spark, "without_copies"))
    marked = docs.withColumn(digest, F.sha2(normalised(F.col("text")), 256))

    def rows(won: DataFrame) -> DataFrame:
        return marked.join(won, marked["doc_id"].eqNullSafe(won["won_id"]) & (marked[digest] == won["won_text"]), "left_semi")

    return rows(won.where("won_rows = 1")).unionByName(rows(won.where("won_rows > 1")).dropDuplicates(["doc_id", digest])).drop(digest)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return only(docs, near_duplicates(docs, shingle=4, distance=4).where("doc_id <=> component_id"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mix = mix_sources(docs, weights=(3.0, 1.0, 2.0), share=1.5, max_epochs=2.0).where("copies > 0").groupBy("doc_id").agg(
        F.max("copies").alias("copies"))
    takes = mix.select(F.col("doc_id").alias("mix_id"), F.explode(F.sequence(F.lit(1), "copies")).alias("take"))
    return docs.join(takes, docs["doc_id"].eqNullSafe(takes["mix_id"])).select(*[docs[f"`{c}`"] for c in docs.columns])


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    ranks = read_ranks(spark, default_rank_file())
    return encode(docs, ranks, decoded_name="decoded").select(
        "doc_id", "n_tokens", "ids", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("identify languages", known_language),
    ("drop exact copies", without_copies),
    ("drop near copies", without_near_copies),
    ("mix sources", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``. A stage's result is removed once the next one's is written."""
    docs, path = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = persist_parquet(stage(spark, docs, data_dir), f"{path}/{k}")
        if k:
            remove_dir(spark, f"{path}/{k - 1}")
    return docs
