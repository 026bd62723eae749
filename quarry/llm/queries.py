"""The corpus operators applied to whole table folders.

Each function takes a session and a folder with Parquet tables and returns a
summary of the operator's result per row: digests instead of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import default_rank_file, encode, read_ranks
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.language import fit_language_model, identify_language
from quarry.llm.mixing import mix_sources
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.quality import score_quality
from quarry.llm.resampling import resample_towards
from quarry.llm.secrets import ACCESS, ASSIGN, HEX, find_secrets, listed
from quarry.llm.simhash import near_duplicates
from quarry.llm.suffix_dedup import remove_repeats
from quarry.llm.text import crc_fold
from quarry.llm.url_filter import judge_urls
from quarry.session import read_table

#: Written URL rules; hosts cover their subdomains, and the longest rule that fits wins.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(3.0, 1.0, 2.0), share=1.5, max_epochs=2.0).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with fingerprints of 4-word shingles at most 4 bits apart."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, distance=4)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two of three folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encode_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks(spark, rank_file or default_rank_file())
    return encode(read_table(spark, data_dir, "documents"), ranks, decoded_name="decoded").select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four of five folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc_fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    return score_quality(docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, data_dir, "documents"), length=200).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def draw_benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    drawn = resample_towards(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), length=1, buckets=10_000, percent=10)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by written pattern, and the places of all."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, (ASSIGN, ACCESS, HEX)), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
