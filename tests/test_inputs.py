"""Whole inputs in every storage form, UTC calendars, and strict JSON."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarry.functions.time import utc_bucket, utc_day
from quarry.sources.landed import read_manifest_json
from quarry.streaming.jobs import read_stream


def test_manifest_parts_of_many_lines(spark, tmp_path):
    for part in range(3):
        (tmp_path / f"p{part}.json").write_text("".join(json.dumps({"n": 10 * part + k}) + "\n" for k in range(10)))
    (tmp_path / "whole.json").write_text(json.dumps([{"n": 100}, {"n": 101}], indent=1))
    (tmp_path / "parts.json").write_text("".join(json.dumps({"path": f"p{k}.json"}) + "\n" for k in range(3)))
    (tmp_path / "one.json").write_text(json.dumps({"path": "whole.json"}))
    assert sorted(r["n"] for r in read_manifest_json(spark, f"{tmp_path}/parts.json").collect()) == list(range(30))
    assert read_manifest_json(spark, f"{tmp_path}/one.json", multi_line=True).count() == 2


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_reads_every_part_file(spark, tmp_path, parts):
    spark.range(100).repartition(parts).write.parquet(f"{tmp_path}/t.parquet")
    query = read_stream(spark, str(tmp_path), "t").writeStream.format("memory").queryName(f"parts_{parts}").option(
        "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(f"parts_{parts}").count() == 100


def test_calendar_is_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = spark.range(1).select(F.timestamp_seconds(F.lit(1738627200 - 60)).alias("t")).select(
            utc_day("t").alias("day"), F.unix_seconds(utc_bucket("t", "hour")).alias("hour")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["day"] == dt.date(2025, 2, 3) and row["hour"] == 1738627200 - 3600
