"""Carrying the latest value forward through ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(rows: DataFrame, group: str, position: str, tie: str, value: Column, name: str, width: int = 4096) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row of its group.

    Rows are ordered by ``position`` (a number), then ``tie``. One window over
    a whole group would order it in one task, so each stretch of ``width``
    positions is ordered by itself, and only one row per stretch is ordered
    over the group to find what earlier stretches hand on.
    """
    cut = rows.withColumn("_stretch", F.floor(F.col(position) / width)).withColumn("_value", value)
    inside = Window.partitionBy(group, "_stretch").orderBy(position, tie).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    when = F.when(F.col("_value").isNotNull(), F.struct(position, tie))
    ends = cut.groupBy(group, "_stretch").agg(F.max_by("_value", when).alias("_end"))
    handed = ends.select(group, "_stretch", F.last("_end", ignorenulls=True).over(earlier).alias("_handed"))
    near = cut.withColumn("_near", F.last("_value", ignorenulls=True).over(inside))
    return near.join(handed, [group, "_stretch"]).withColumn(name, F.coalesce("_near", "_handed")).drop(
        "_stretch", "_value", "_near", "_handed")
