"""Running totals over all rows in a given order, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cerrado.llm.stored import stored


def running_totals(rows: DataFrame, order: Sequence[str], values: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Add for each value ``<value>_before``, its sum over earlier rows of the group, and ``<value>_total``.

    Rows are range-partitioned by group and order. Each partition's totals (one
    row per partition and group) are summed up to the partitions before, and
    rows inside a partition add what precedes them there. A group that holds
    most rows spreads over many partitions. Rows that tie in ``order`` must be
    alike in every column, else their order is arbitrary. Nulls sort first and
    form a group of their own; null values count as 0.
    """
    ranged = stored(rows.repartitionByRange(*group, *order).withColumn("part_no", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*group).orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    parts = ranged.groupBy(*group, "part_no").agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(f"{v}_part") for v in values])
    parts = parts.select(
        F.col("part_no").alias("part_key"), *[F.col(g).alias(f"{g}_key") for g in group],
        *[F.coalesce(F.sum(f"{v}_part").over(earlier), F.lit(0)).alias(f"{v}_offset") for v in values],
        *[F.sum(f"{v}_part").over(whole).alias(f"{v}_total") for v in values])
    inside = Window.partitionBy("part_no", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("part_no") == F.col("part_key")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"{g}_key"))
    out = ranged.join(parts, same)
    out = out.withColumns({f"{v}_before": F.col(f"{v}_offset") + F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values})
    return out.drop("part_no", "part_key", *[f"{g}_key" for g in group], *[f"{v}_offset" for v in values])
