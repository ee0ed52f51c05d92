"""Dense surrogate keys in a global order without a single-task window.

``row_number()`` over an unpartitioned window would pull every row into one
task. Instead rows are range-partitioned on the order columns (Spark samples
the keys, so partitions are balanced even when many rows share a prefix),
numbered inside each partition, and shifted by the row counts of all earlier
partitions. Only the per-partition counts (one row per partition) travel to a
single place, and they are broadcast back: their size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cerrado.session import shared_folder

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def assign_keys(df: DataFrame, order: Sequence[str | Column], key: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``key`` = ``start``, ``start + 1``, ... following ``order``.

    ``order`` must be a total order (add a unique column to break ties) so the
    numbering is deterministic and survives task retries.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = (ranged.withColumn("__mid", mid)
              .withColumn("__pid", F.shiftright(F.col("__mid"), _LOCAL_BITS))
              .withColumn("__local", F.col("__mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    # The numbered rows are read twice (counts and offsets); a reliable checkpoint in the shared
    # checkpoint folder fixes the numbering once, so both reads and any retried task see the same ids.
    shared_folder(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = tagged.join(F.broadcast(offsets), "__pid")
    return (out.withColumn(key, (F.col("__off") + F.col("__local") + F.lit(start)).cast("bigint"))
            .drop("__mid", "__pid", "__local", "__off"))
