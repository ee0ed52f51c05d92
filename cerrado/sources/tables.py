"""Readers for the Parquet tables the jobs consume.

Every table is read lazily; Catalyst prunes columns and pushes filters into the
Parquet scan, so callers select and filter after reading.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder or a ``.parquet`` path)."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``root`` by name."""
    return spark.read.parquet(table_path(root, name))


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table written by an earlier load, or None if there was none; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_seed_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Load a typed seed table from a CSV file with a header row."""
    return spark.read.schema(schema).option("header", True).csv(path)

