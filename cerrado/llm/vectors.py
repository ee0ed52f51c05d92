"""Embedding columns as integer matrices, from Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

LENGTH_LIMIT = 2.0**20


def is_usable(vector: str) -> Column:
    """Whether a vector has entries, none of them null, NaN or infinite, and a length below 2^20.

    Squared distances between longer vectors would not fit in a long once they
    are scaled to integers.
    """
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    # A null entry makes the sum null, NaN sorts above every number.
    return F.coalesce((F.size(vector) > 0) & (square < LENGTH_LIMIT**2), F.lit(False))


def scaled(column: pa.Array, factor: int) -> np.ndarray:
    """``floor(factor * entry)`` of vectors of one length, a row each; entries count as doubles."""
    entries = pc.cast(pc.list_flatten(column), pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(factor * entries).astype(np.int64).reshape(len(column), -1)


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of a long matrix as bytes."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def unpacked(column: pa.Array) -> np.ndarray:
    """The matrix that ``packed`` made the column from."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)
