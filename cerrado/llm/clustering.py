"""Clusters of embeddings around centroids, in exact integer arithmetic.

Entries are scaled to integers, so sums, centroids and distances do not depend
on the order in which tasks finish. A vector's nearest centroid is the winner of
a tournament: for two centroids, one linear form in the vector tells which is
nearer, and k - 1 of its signs leave one of k. The forms' normals and thresholds
are computed once for each set of centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerrado.llm.stored import stored
from cerrado.llm.vectors import is_usable, packed, scaled, unpacked


@dataclass
class Bisectors:
    """The hyperplanes halfway between every two of some integer centroids."""

    centroids: np.ndarray

    def __post_init__(self) -> None:
        c = self.centroids
        squares = (c * c).sum(1)
        self.normals = 2 * (c[None, :, :] - c[:, None, :])           # [held, challenger]
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's nearest centroid, the smaller one on ties, and the squared distance.

        A form's value is the difference of two squared distances. Long
        arithmetic wraps around, so it is exact whenever the distances
        themselves fit in a long, however large the products on the way.
        """
        held = np.zeros(len(x), np.int64)
        for challenger in range(1, len(self.centroids)):
            form = np.einsum("nd,nd->n", x, self.normals[held, challenger]) - self.thresholds[held, challenger]
            held[form > 0] = challenger
        gap = x - self.centroids[held]
        return held, (gap * gap).sum(1)


def _integer_vectors(rows: DataFrame, dims: int, factor: int) -> DataFrame:
    """``vec_id, x`` of the vectors with ``dims`` usable entries."""
    kind = dict(rows.dtypes)["vec_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["vec_id"], packed(scaled(batch["embedding"], factor))], ["vec_id", "x"])

    kept = rows.where((F.size("embedding") == dims) & is_usable("embedding"))
    return stored(kept.select("vec_id", "embedding").mapInArrow(pack, f"vec_id {kind}, x binary"), "integer-vectors")


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without vectors stays."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = Bisectors(centroids)
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x = unpacked(batch["x"])
            cluster, _ = bisectors.nearest(x)
            np.add.at(sums, cluster, x)
            counts += np.bincount(cluster, minlength=k)
        yield pa.record_batch([pa.array(np.repeat(np.arange(k), dims)), pa.array(np.tile(np.arange(dims), k)),
                               pa.array(sums.ravel()), pa.array(np.repeat(counts, dims))], ["cluster", "place", "total", "n"])

    parts = vectors.select("x").mapInArrow(add, "cluster bigint, place bigint, total bigint, n bigint")
    # One row for each entry of each centroid comes back, however many vectors there are.
    out = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        out[row.cluster, row.place] = row.total // row.n
    return out


def cluster_vectors(rows: DataFrame, k: int = 8, dims: int = 64, factor: int = 1024, rounds: int = 10,
                    order: Column | None = None) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids that move ``rounds`` times to the mean of their vectors.

    Takes ``vec_id, embedding``; other columns are ignored. Vectors that are
    null, have other than ``dims`` entries, hold null, NaN or infinite ones, or
    are 2^20 or longer are left out. Entries x become ``floor(factor * x)``.
    The first vectors by ``order`` (by default the SHA-256 of ``vec_id``) are
    the first centroids; fewer vectors than ``k`` make fewer centroids. Returns
    one row per vector, repeated ones too: ``vec_id, cluster, distance``
    (squared), ``cluster_inertia, inertia`` (distances summed over the cluster
    and over all) and ``centroid``, the integers of the final centroid joined
    by commas. An empty table gives an empty result.
    """
    vectors = _integer_vectors(rows, dims, factor)
    order = F.sha2(F.col("vec_id").cast("string"), 256) if order is None else order
    first = vectors.orderBy(order.asc_nulls_last(), "x").limit(k).select("x").collect()
    centroids = np.array([np.frombuffer(r.x, np.int64) for r in first], np.int64).reshape(len(first), dims)
    for _ in range(rounds if len(first) else 0):
        moved = _means(vectors, centroids)
        if (moved == centroids).all():
            break                      # every further round would repeat this one
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = Bisectors(centroids)
        for batch in batches:
            cluster, distance = bisectors.nearest(unpacked(batch["x"]))
            yield pa.record_batch([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = dict(rows.dtypes)["vec_id"]
    assigned = stored(vectors.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint"), "assigned")
    # One row per cluster.
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(i, sums.get(i), sum(sums.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    clusters = rows.sparkSession.createDataFrame(about, "of_cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return assigned.join(F.broadcast(clusters), F.col("cluster") == F.col("of_cluster")).drop("of_cluster")
