"""Small tables for the corpus operators, with rows that real data holds too."""

import pytest
from pyspark import cloudpickle

import quarry

# Tasks get the package's functions as they are in this process, so a test can change a block size for them.
cloudpickle.register_pickle_by_value(quarry)

#: Made up for the tests: null, empty, blank, repeated, accented and very long texts.
ODD_TEXTS = [None, "", " \t\n", "one", "One  two\tthree", "One two three", "One two three\n", "déjà vu, ça va ?", "日本語のテキスト",
             "12 345", "a" * 3000, "word " * 5000, "tail with spaces  \n\n", "it's we'll ##!! x1y2", "one"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, a repeated row, a null source, and columns named like results."""
    rows = [(k, t, None if k % 5 == 0 else "en", None if k % 4 == 0 else f"s{k % 3}", k, "mine") for k, t in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, lang string, source string, size long, score string"
    return spark.createDataFrame(rows + [rows[4]], schema)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")
