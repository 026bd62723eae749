"""Readers for landed files: JSON parts listed by a manifest, folders of text
files, markdown trees with front matter, and CSV with quoted multi-line cells.

Each reader returns a DataFrame and reads through Spark's file sources, so
files are split across tasks; only a manifest (a list of file names) is
brought to the driver, to check that every listed part exists before reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import path_exists, setting

# Front matter: a first line '---', key: value lines, a closing '---' line.
FRONT_MATTER = r"(?s)^---\r?\n(.*?)\r?\n---\r?\n?"

# Problem tables as published: an id, the problem text and its accepted answer.
PROBLEM_SCHEMA = "problem_id bigint, problem_text string, answer string"

CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _join(root: str, name: str) -> str:
    if "://" in name or name.startswith("/"):
        return name
    return f"{root.rstrip('/')}/{name}"


def read_manifest_json(spark: SparkSession, manifest_path: str, path_field: str = "path", multi_line: bool = False) -> DataFrame:
    """Read every JSON part listed in a manifest and concatenate them.

    The manifest is JSON lines with one ``path`` per part, absolute or
    relative to the folder that holds the manifest (a manifest file, or a
    folder of manifest parts as Spark writes it). A missing part fails the read with the list
    of missing paths, before any data is read. Parts hold one document, or one
    array of documents, per line; with ``multi_line`` each part is one document
    or array over many lines. A malformed part fails the read.
    """
    base = manifest_path.rsplit("/", 1)[0]
    listed = [r[0] for r in spark.read.json(manifest_path).select(path_field).distinct().collect()]
    paths = sorted(_join(base, p) for p in listed if p)
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"manifest lists {len(missing)} missing part(s): {missing[:10]}")
    if not paths:
        raise FileNotFoundError(f"manifest {manifest_path} lists no parts")
    return spark.read.json(paths, multiLine=multi_line, mode="FAILFAST")


def flatten_documents(nested: DataFrame, parent: str = "course", children: str = "documents") -> DataFrame:
    """One row per child record with the parent key copied (``inline`` of an array of structs)."""
    return nested.select(parent, F.inline(children))


def _relative(col: str, root: str):
    prefix = root.rstrip("/") + "/"
    # File paths arrive percent-encoded; a plus sign in them stands for itself.
    path = F.regexp_replace(F.url_decode(F.replace(F.col(col), F.lit("+"), F.lit("%2B"))), r"^file:(//)?", "")
    plain = prefix.replace("file://", "").replace("file:", "")
    return F.when(F.startswith(path, F.lit(plain)), F.substring(path, len(plain) + 1, 1 << 30)).otherwise(path)


def read_text_folder(spark: SparkSession, root: str, suffix: str = ".txt") -> DataFrame:
    """Whole text files below ``root`` whose names end in ``suffix``.

    Returns path (relative to ``root``), source (the first folder below
    ``root``, null for files directly in it; a folder named ``key=value``
    counts as its value) and content. Empty files give no row. Options go to ``text()`` as
    arguments: its own defaults would override ``option()`` calls.
    """
    # Spark lists many folders by a task each, which takes longer than the listing.
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism):
        files = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
    raw = files.select(F.col("value").alias("content"), F.col("_metadata.file_path").alias("file_path"))
    rel = _relative("file_path", root)
    parts = F.split(rel, "/")
    return raw.select(
        rel.alias("path"),
        F.when(F.size(parts) > 1, F.regexp_replace(F.element_at(parts, 1), r"^[^=]*=", "")).alias("source"),
        "content",
    )


def split_front_matter(content) -> tuple:
    """(meta map, body) columns from text that may open with a front-matter block.

    Meta holds ``key: value`` lines, both sides trimmed; when a key repeats,
    its last value wins.
    """
    c = F.col(content) if isinstance(content, str) else content
    has = F.regexp_like(c, F.lit(FRONT_MATTER))
    block = F.regexp_extract(c, FRONT_MATTER, 1)
    lines = F.filter(F.split(block, r"\r?\n"), lambda x: F.instr(x, ":") > 0)
    entries = F.transform(
        lines,
        lambda x: F.struct(
            F.trim(F.substring_index(x, ":", 1)).alias("key"),
            F.trim(F.regexp_extract(x, r"^[^:]*:(.*)$", 1)).alias("value"),
        ),
    )
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda o: o["key"] == e["key"]),
    )
    empty = F.create_map().cast("map<string,string>")
    meta = F.when(has, F.map_from_entries(last)).otherwise(empty)
    body = F.when(has, F.regexp_replace(c, FRONT_MATTER, "")).otherwise(c)
    return meta, body


def read_markdown_tree(spark: SparkSession, root: str, suffix: str = ".md") -> DataFrame:
    """Markdown files below ``root``: path, meta (front-matter keys) and content (the body)."""
    files = read_text_folder(spark, root, suffix)
    meta, body = split_front_matter("content")
    return files.select("path", meta.alias("meta"), body.alias("content"))


def read_problem_csv(spark: SparkSession, path: str, schema: str = PROBLEM_SCHEMA) -> DataFrame:
    """CSV files with a header and quoted cells that may span lines, read with a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
