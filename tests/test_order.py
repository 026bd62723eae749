"""Global places, runs of equal values and exact percentiles, against plain Python."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.order import with_places, with_runs
from quarry.operators.percentiles import exact_percentiles


@pytest.fixture(scope="module")
def rows():
    """Made up: one group holds most rows; values repeat, and some are null."""
    rng = random.Random(2)
    return [(rng.choice("aaaaaaab") if k % 50 else None, k, rng.choice([None, 1.5, 2.0, 2.0, 7.25, float(k % 9)])) for k in range(3000)]


@pytest.fixture(scope="module", params=[True, False], ids=["merged", "ranges"])
def table(request, spark, rows):
    """With ranges merged for their small size, and with every range kept."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(request.param).lower())
    yield spark.createDataFrame(rows, "group string, at int, value double").repartition(6)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_places(rows, table):
    found = with_places(table, F.desc_nulls_last("value"), F.col("at")).collect()
    want = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
    assert [tuple(r)[:3] for r in sorted(found, key=lambda r: r["place"])] == want
    assert sorted(r["place"] for r in found) == list(range(1, len(rows) + 1))


def test_runs(rows, table):
    want, groups = {}, defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    for members in groups.values():
        for number, (_, run) in enumerate(groupby(members, key=lambda r: r[2])):
            want |= {r[1]: number for r in run}
    assert {r["at"]: r["run"] for r in with_runs(table, "group", "value", F.col("at")).collect()} == want


def test_percentiles(rows, table):
    points = {"low": 0.0, "p10": 0.1, "median": 0.5, "p99": 0.99, "top": 1.0}
    found = {r["group"]: r for r in exact_percentiles(table, ["group"], "value", points).collect()}
    assert set(found) == {"a", "b", None}
    for group, r in found.items():
        values = [v for g, _, v in rows if g == group and v is not None]
        assert [r[name] for name in points] == pytest.approx([np.quantile(values, p) for p in points.values()])
    (whole,) = exact_percentiles(table, [], "value", {"median": 0.5}).collect()
    assert whole["median"] == np.median([v for _, _, v in rows if v is not None])
    assert exact_percentiles(table.limit(0), ["group"], "value", points).count() == 0
