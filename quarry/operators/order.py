"""Places and runs in ordered rows, without ordering a whole table or group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir, persist_parquet


def sorted_ranges(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows sorted and stored, with the number of their range and ``_row``, which counts up through all ranges."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    return persist_parquet(ranged, new_run_dir(rows.sparkSession, "sorted_ranges")).withColumn("_range", F.shiftright("_row", 33))


def with_places(rows: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """Add ``name``: the place of each row, from 1, when all rows are ordered by ``order``.

    The rows are sorted by ranges, each range in its own task, and written with
    their number inside the range; the sizes of the ranges before give the rest.
    ``rows`` is read twice, so pass a stored table if it is costly to compute.
    Rows that are equal in all of ``order`` are numbered in any order.
    """
    stored = sorted_ranges(rows, *order)
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    inside = F.col("_row") - F.shiftleft("_range", 33)
    return stored.join(before, "_range").withColumn(name, F.col("_before") + inside + 1).drop("_range", "_row", "_before")


def with_runs(rows: DataFrame, group: str, value: str, *order: Column, name: str = "run") -> DataFrame:
    """Number the runs of equal ``value`` in each group from 0, and add ``_row``, which follows the order.

    Null equals null. Every range counts the runs that start inside it, and hands
    its last value and its count on to the group's next range.
    """
    stored = sorted_ranges(rows, F.col(group), *order)
    inside = Window.partitionBy(group, "_range").orderBy("_row")
    across = Window.partitionBy(group).orderBy("_range")
    starts = F.when((F.row_number().over(inside) == 1) | F.lag(value).over(inside).eqNullSafe(F.col(value)), 0).otherwise(1)
    marked = stored.withColumn("_starts", starts)
    edges = marked.groupBy(group, "_range").agg(
        F.sum("_starts").alias("_inner"), F.min_by(value, "_row").alias("_first"), F.max_by(value, "_row").alias("_last"))
    opens = F.when((F.row_number().over(across) == 1) | F.lag("_last").over(across).eqNullSafe(F.col("_first")), 0).otherwise(1)
    before = edges.withColumn("_opens", opens).select(
        F.col(group).alias("_group"), F.col("_range").alias("_at"), (F.sum(F.col("_opens") + F.col("_inner")).over(across) - F.col("_inner")).alias("_before"))
    number = F.col("_before") + F.sum("_starts").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return marked.join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at"))).withColumn(name, number).drop(
        "_group", "_at", "_before", "_starts", "_range")
