"""Text column expressions. All of them run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search tokens: maximal runs of Unicode letters, digits and underscore, at
# least two characters long, taken after lower-casing.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# ROUGE tokens: lower-case runs of letters and digits (no underscore, any length).
ALNUM_PATTERN = r"[\p{L}\p{N}]+"

# Words for word-window chunking: maximal runs of non-white-space characters.
WORD_PATTERN = r"(?U)\S+"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(col) -> Column:
    """Search tokens of a text column as ``array<string>``; null text gives ``[]``."""
    return F.coalesce(F.regexp_extract_all(F.lower(_c(col)), F.lit(TOKEN_PATTERN), 0), _empty())


def alnum_tokens(col) -> Column:
    """Lower-case runs of letters and digits, as used by ROUGE."""
    return F.coalesce(F.regexp_extract_all(F.lower(_c(col)), F.lit(ALNUM_PATTERN), 0), _empty())


def words(col) -> Column:
    """White-space separated words of a text column; null text gives ``[]``."""
    return F.coalesce(F.regexp_extract_all(_c(col), F.lit(WORD_PATTERN), 0), _empty())


def strip_bom_and_space(col) -> Column:
    """Remove every byte-order mark (U+FEFF), then outer Unicode white space."""
    no_bom = F.regexp_replace(_c(col), "\ufeff", "")
    return F.regexp_replace(no_bom, r"(?U)^\s+|\s+\z", "")


def first_line(col) -> Column:
    """Text before the first newline (the whole text when there is none)."""
    return F.substring_index(_c(col), "\n", 1)


def after_first_line(col) -> Column:
    """Text after the first newline; empty when there is none."""
    c = _c(col)
    pos = F.instr(c, "\n")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c))).when(c.isNotNull(), F.lit(""))


def content_id(course, question, answer, width: int = 8) -> Column:
    """Short content id: leading hex digits of MD5 over ``course-question-answer[:10]``.

    Stable across engines. Eight digits keep ids readable but collide at scale;
    use a wider ``width`` (up to 32) where the id is a join key.
    """
    ans10 = F.coalesce(F.substring(_c(answer), 1, 10), F.lit(""))
    payload = F.concat(_c(course), F.lit("-"), _c(question), F.lit("-"), ans10)
    return F.substring(F.md5(F.encode(payload, "UTF-8")), 1, width)


def preview(col, n: int = 100) -> Column:
    """The first ``n`` characters (code points) of a text column."""
    return F.substring(_c(col), 1, n)
