"""Joining rows to what was worked out once for each of their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000        # a value that more than one in so many rows hold is joined apart


def join_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Add to each row the columns of its value in ``values`` (``of_<key>``, how many ``copies`` rows hold, and more).

    Both should be stored tables. A value may stand in a large part of all
    rows. At most ``FREQUENT`` values can be more frequent than one in
    ``FREQUENT`` rows; they go to every task, so no task gets all rows of one.
    Rows whose value is null or not in ``values`` are left out.
    """
    same = F.col(key) == F.col(f"of_{key}")
    limit = rows.count() / FREQUENT
    frequent = F.broadcast(values.where(F.col("copies") > limit))
    apart = rows.join(frequent, same)
    rest = rows.join(frequent.select(f"of_{key}"), same, "left_anti").join(values.where(F.col("copies") <= limit), same)
    return apart.unionByName(rest).drop(f"of_{key}", "copies")
