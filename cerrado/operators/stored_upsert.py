"""Upserts into a stored table that rewrite only the parts they touch.

Rows lie in buckets by a hash of some key columns, one folder each. An update
reads and replaces the buckets of its own keys, so its cost follows the update
and not the table. The number of buckets is part of the folder names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerrado.session import work_path

PARTS = ["buckets", "bucket"]


def _placed(rows: DataFrame, by: Sequence[str], buckets: int) -> DataFrame:
    return rows.withColumns({"buckets": F.lit(buckets), "bucket": F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int")})


def write_buckets(rows: DataFrame, path: str, by: Sequence[str], buckets: int = 64) -> None:
    """Store ``rows`` anew, in buckets by the columns ``by``."""
    _placed(rows, by, buckets).repartition(*PARTS).write.mode("errorifexists").partitionBy(*PARTS).parquet(path)


def upsert_buckets(path: str, updates: DataFrame, keys: Sequence[str], by: Sequence[str],
                   merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` and return the keys of new and changed rows.

    ``merge(stored, updates)`` gives the new rows of the touched buckets; it
    must not drop keys. Everything is computed before a bucket is replaced, so
    a merge that fails leaves the table as it was, and one that is repeated
    gives the same table. Updates without rows change nothing.
    """
    spark = updates.sparkSession
    table = spark.read.parquet(path)
    buckets = table.agg(F.max("buckets")).first()[0]
    # There are no more of these than buckets.
    touched = [r.bucket for r in _placed(updates, by, buckets).select("bucket").distinct().collect()]
    stored = table.where(F.col("bucket").isin(touched)).drop(*PARTS)
    ready = work_path(spark, "upsert")
    _placed(merge(stored, updates).select(*stored.columns), by, buckets).write.parquet(f"{ready}/rows")
    rows = spark.read.schema(table.schema).parquet(f"{ready}/rows")
    rows.drop(*PARTS).exceptAll(stored).select(*keys).distinct().write.parquet(f"{ready}/changed")
    rows.repartition(*PARTS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTS).parquet(path)
    return spark.read.parquet(f"{ready}/changed")
