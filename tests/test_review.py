"""Review jobs and paragraph jobs against DuckDB statements; sentences, prices and exports on small rows."""

import pytest

from quarry.plans import monitoring, paragraphs


def test_section_heading_closes_the_question(spark):
    # A made-up file: text after a section heading belongs to no question.
    rows = [(1, "Title", "FAQ"), (2, "HEADING 1", "One"), (3, "Heading 2", "Why?"), (5000, None, "﻿ Because. "), (5001, "Normal", "So."),
            (5002, "Heading 1", "Two"), (5003, "Normal", "loose"), (9000, "Heading 2", "How?"), (9001, "Heading 2", "Who?"), (9002, "Normal", "Me")]
    table = spark.createDataFrame([(pos + 10, "f", pos, style, text) for pos, style, text in rows], "id long, file string, pos long, style string, text string")
    got = {tuple(r)[1:] for r in paragraphs.faq_records(table).collect()}
    assert got == {(13, "One", "Why?", "Because.\nSo."), (9011, "Two", "Who?", "Me")}


def sentences(text):
    """Brute force: walk over the text and close a sentence at each maximal run of end marks."""
    found, start, i = [], 0, 0
    while i < len(text):
        if text[i] in ".!?。！？":
            end = i
            while end < len(text) and text[end] in ".!?。！？":
                end += 1
            if end == len(text) or text[end].isspace() or set(text[i:end]) & set("。！？"):
                found.append(text[start:end])
                start = end
            i = end
        else:
            i += 1
    return found + [text[start:]] * bool(text[start:].strip())


def test_long_price_lists_and_longest_names(spark):
    prices = spark.range(10_001).selectExpr("concat('m', id) AS model", "CAST(id AS decimal(10,4)) AS input_per_million", "1.0 AS output_per_million")
    models = spark.createDataFrame([("acme/m123-x",), ("m12",), ("M1",), ("",), (None,)], "model string")
    got = {r["model"]: r["price_model"] for r in monitoring.priced_calls(models, prices).collect()}
    assert got == {"acme/m123-x": "m123", "m12": "m12", "M1": None, "": None, None: None}
