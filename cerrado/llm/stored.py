"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cerrado.session import work_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to the shared folder and read them back.

    What follows reads the stored rows, so values that depend on how rows were
    dealt to tasks are fixed, and a lost executor costs no recomputation.
    """
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
