"""Cursor-based incremental replication into an append-only target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_since_cursor(source: DataFrame, target: DataFrame, cursor: str) -> DataFrame:
    """Source rows whose ``cursor`` is greater than the target's greatest one.

    The cursor is a scalar subquery (one small aggregate, evaluated once); an
    empty target copies everything.
    """
    high = target.select(F.max(cursor)).scalar()
    return source.where(high.isNull() | (F.col(cursor) > high))


def replicate_incremental(source: DataFrame, target: DataFrame, cursor: str) -> DataFrame:
    """Target rows plus newer source rows, appended unchanged; nothing de-duplicated."""
    return target.unionByName(new_since_cursor(source, target, cursor).select(*target.columns))


def append_increment(source: DataFrame, target_path: str, cursor: str, reader) -> None:
    """Append the newer source rows to the Parquet target at ``target_path``.

    Existing target files are never rewritten; ``reader`` reads the current target.
    """
    target = reader(target_path)
    new_since_cursor(source, target, cursor).select(*target.columns).write.mode("append").parquet(target_path)
