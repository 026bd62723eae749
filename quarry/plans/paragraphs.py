"""Jobs over the paragraphs of word-processor files, told apart by their styles.

``paragraphs`` holds one row per paragraph: id, file, pos (its place in the
file), style and text. Texts lose byte-order marks and outer white space;
null and empty ones are skipped. Styles count in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_bom_and_space
from quarry.operators.carry import carry_forward
from quarry.session import new_run_dir, persist_parquet, read_table


def clean_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Paragraphs with cleaned, non-empty text and lower-case style (empty for none)."""
    style = F.lower(F.coalesce("style", F.lit("")))
    return paragraphs.select("id", "file", "pos", style.alias("style"), strip_bom_and_space("text").alias("text")).where("text != ''")


def joined_texts() -> Column:
    """The texts of a group in file order, one per line."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "id", "text"))), lambda p: p["text"]), "\n")


def faq_records(paragraphs: DataFrame, section_style: str = "heading 1", question_style: str = "heading 2") -> DataFrame:
    """Section, question and answer records: file, id (of the question's paragraph), section, question, answer.

    A section heading closes the question before it, so text between it and
    the next question belongs to no record. Questions without an answer or
    before the first section are left out.
    """
    is_section, is_question = F.col("style") == section_style, F.col("style") == question_style
    heading = F.struct(
        F.when(is_question, F.col("id")).alias("id"), F.when(is_question, F.col("text")).alias("question"))
    rows = carry_forward(clean_paragraphs(paragraphs), "file", "pos", "id", F.when(is_section, F.col("text")), "section")
    rows = carry_forward(rows, "file", "pos", "id", F.when(is_section | is_question, heading), "opened")
    answers = rows.where(~is_section & ~is_question & F.col("section").isNotNull() & F.col("opened.id").isNotNull())
    return answers.groupBy("file", F.col("opened.id").alias("id")).agg(
        F.first("section").alias("section"), F.first("opened.question").alias("question"), joined_texts().alias("answer"))


def parse_styled_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """FAQ records of all files, from their heading styles."""
    return faq_records(read_table(spark, data_dir, "paragraphs"))


def chunk_by_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks along the author's own boundaries: whole sections, and single paragraphs.

    A section runs from a heading of any level to the file's next heading; text
    before the first heading forms one without heading. Both kinds of chunk
    carry the id of their first body paragraph and their section's heading.
    """
    is_heading = F.col("style").rlike(r"^heading [1-9]\z")
    rows = carry_forward(clean_paragraphs(read_table(spark, data_dir, "paragraphs")), "file", "pos", "id",
                         F.when(is_heading, F.struct("id", "text")), "section")
    body = persist_parquet(rows.where(~is_heading), f"{new_run_dir(spark, 'chunk_by_structure')}/body")
    sections = body.groupBy("file", "section.id").agg(
        F.min_by(body["id"], F.struct("pos", body["id"])).alias("first_id"), F.first("section.text").alias("heading"), joined_texts().alias("content"))
    return sections.select(F.lit("section").alias("kind"), F.col("first_id").alias("id"), "file", "heading", "content").unionByName(
        body.select(F.lit("paragraph").alias("kind"), "id", "file", F.col("section.text").alias("heading"), F.col("text").alias("content")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables as views, stating what the jobs above return.

_CLEAN = r"""
p AS (SELECT id, file, pos, lower(coalesce(style, '')) AS style,
  regexp_replace(replace(text, chr(65279), ''), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS text FROM paragraphs)"""

PARSE_STYLED_PARAGRAPHS_SQL = "WITH" + _CLEAN + """,
h AS (
  SELECT *, last_value(CASE WHEN style = 'heading 1' THEN text END IGNORE NULLS) OVER w AS section,
    sum(CASE WHEN style IN ('heading 1', 'heading 2') THEN 1 ELSE 0 END) OVER w AS part
  FROM p WHERE text <> '' WINDOW w AS (PARTITION BY file ORDER BY pos, id ROWS UNBOUNDED PRECEDING)
),
q AS (SELECT file, part, id, section, text AS question FROM h WHERE style = 'heading 2' AND section IS NOT NULL)
SELECT q.file, q.id, q.section, q.question, string_agg(h.text, chr(10) ORDER BY h.pos, h.id) AS answer
FROM q JOIN h ON h.file = q.file AND h.part = q.part AND h.style <> 'heading 2' GROUP BY ALL
"""

CHUNK_BY_STRUCTURE_SQL = "WITH" + _CLEAN + """,
h AS (
  SELECT *, regexp_full_match(style, 'heading [1-9]') AS is_heading,
    last_value(CASE WHEN regexp_full_match(style, 'heading [1-9]') THEN text END IGNORE NULLS) OVER w AS heading,
    sum(CASE WHEN regexp_full_match(style, 'heading [1-9]') THEN 1 ELSE 0 END) OVER w AS part
  FROM p WHERE text <> '' WINDOW w AS (PARTITION BY file ORDER BY pos, id ROWS UNBOUNDED PRECEDING)
)
SELECT 'section' AS kind, first(id ORDER BY pos, id) AS id, file, heading, string_agg(text, chr(10) ORDER BY pos, id) AS content
FROM h WHERE NOT is_heading GROUP BY file, part, heading
UNION ALL SELECT 'paragraph', id, file, heading, text FROM h WHERE NOT is_heading
"""
