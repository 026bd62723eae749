"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = (
    "faq_docs faq_nested doc_vectors ground_truth llm_calls call_feedback price_list rag_answers "
    "answer_verdicts agent_runs math_problems math_responses documents embeddings conversations "
    "pages benchmark labels paragraphs"
).split()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    """Path of a table folder below the data root; the test is skipped when it is absent."""

    def path(name: str) -> str:
        p = f"{data_root}/{name}"
        if not os.path.isdir(p):
            pytest.skip(f"no table folder {name}")
        return p

    return path


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    def one(x):
        if isinstance(x, float):
            return (x is None, round(x, 6))
        if isinstance(x, (int, bool)):
            return (False, x)
        return (x is None, repr(x))
    return tuple(one(x) for x in row)


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_rows(df, sql: str, data_dir: str, tol: float = 1e-6, round_cols: dict | None = None) -> None:
    """Compare a Spark result with DuckDB ``sql`` as multisets of rows."""
    con = duck(data_dir)
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    assert df.columns == want_cols, (df.columns, want_cols)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"row differs:\n got  {g}\n want {w}"


@pytest.fixture(scope="session")
def same_rows():
    return assert_same_rows
