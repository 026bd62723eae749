"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, and runs of anything else, as Java regular expressions.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; null counts as empty."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def crc_fold(doc_id: Column, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, of a document: CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def decoded(column: pa.Array) -> Iterator[str]:
    """The texts of a binary column; null is empty, broken UTF-8 is replaced."""
    for value in column:
        raw = value.as_buffer()
        yield str(raw, "utf-8", "replace") if raw is not None else ""
