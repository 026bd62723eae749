"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir, persist_parquet


def exact_percentiles(rows: DataFrame, group: Sequence[str], value: str, points: Mapping[str, float]) -> DataFrame:
    """``group`` and one column per entry of ``points``: that share's percentile of ``value``, linearly interpolated.

    Equal values are counted first, and the counts are sorted by ranges over all
    tasks. Running sizes of the ranges tell which of them hold the values wanted,
    and only those are looked at again, so no task holds the values of a group.
    Null values do not count; a group without others has no row.
    """
    key = F.struct(*group) if group else F.struct(F.lit(0).alias("all"))
    counts = rows.where(F.col(value).isNotNull()).groupBy(key.alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = persist_parquet(counts.repartitionByRange("_group", "_value").withColumn("_range", F.spark_partition_id()),
                             new_run_dir(rows.sparkSession, "exact_percentiles"))
    whole = Window.partitionBy("_group")
    sizes = ranged.groupBy("_group", "_range").agg(F.sum("_n").alias("_size")).select(
        "_group", "_range", "_size", (F.sum("_size").over(whole.orderBy("_range")) - F.col("_size")).alias("_before"), F.sum("_size").over(whole).alias("_all"))

    def places(share: float, size: Column) -> tuple[Column, Column, Column]:
        """The place of a percentile, from 0, and the whole places on either side."""
        at = (size - 1) * F.lit(float(share))
        return at, F.floor(at), F.ceil(at)

    wanted = F.lit(False)
    for share in points.values():
        for place in places(share, F.col("_all"))[1:]:
            wanted |= (place >= F.col("_before")) & (place < F.col("_before") + F.col("_size"))
    inside = Window.partitionBy("_group", "_range").orderBy("_value")
    end = F.col("_before") + F.sum("_n").over(inside)
    found = ranged.join(sizes.where(wanted), ["_group", "_range"]).select("_group", "_value", "_n", "_all", end.alias("_end"))

    def at_place(place: Column) -> Column:
        return F.max(F.when((place < F.col("_end")) & (place >= F.col("_end") - F.col("_n")), F.col("_value")))

    sides = []
    for k, share in enumerate(points.values()):
        _, low, high = places(share, F.col("_all"))
        sides += [at_place(low).alias(f"_low{k}"), at_place(high).alias(f"_high{k}")]
    both = found.groupBy("_group").agg(F.max("_all").alias("_all"), *sides)
    out = []
    for k, (name, share) in enumerate(points.items()):
        at, low, _ = places(share, F.col("_all"))
        out.append((F.col(f"_low{k}") + (at - low) * (F.col(f"_high{k}") - F.col(f"_low{k}"))).cast("double").alias(name))
    return both.select(*[F.col("_group")[c].alias(c) for c in group], *out)
