"""Publishing results: views, fully rebuilt tables, appends and replacements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def materialize(df: DataFrame, name: str, kind: str = "table", path: str | None = None,
                partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> None:
    """Publish ``df`` as a temporary view or as a fully rebuilt Parquet table at ``path``.

    Tasks take ranges of the partition and cluster columns, so that a large
    partition value is written by several tasks and files are clustered for
    min/max skipping.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return
    order = [*partition_by, *cluster_by]
    out = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def full_reload(df: DataFrame, path: str) -> None:
    """Replace a table's contents (a summary refresh or a re-extraction)."""
    df.write.mode("overwrite").parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append rows; existing files are not rewritten."""
    df.write.mode("append").parquet(path)
