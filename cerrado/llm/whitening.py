"""Whitening of embeddings: uncorrelated components of variance one.

Equal vectors are grouped first. Mean and covariance come from the distinct
ones, each with its count or with one as weight, and each distinct vector is
whitened once; the rows then take the result of their vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerrado.llm.copies_join import join_values
from cerrado.llm.stored import stored
from cerrado.llm.vectors import is_usable, packed, scaled, unpacked

@dataclass
class Whitening:
    """The linear map onto the first components, learned from distinct vectors."""

    n: int
    sums: list[int]            # exact, per dimension
    axes: np.ndarray           # one column per component, unit eigenvectors by falling variance
    variances: np.ndarray      # their eigenvalues
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less the mean; whole parts are subtracted as integers, so nothing is lost in large entries."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return (x - whole) - rest

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """The components of each vector; one without variance is 0."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        return self.centred(x) @ self.axes / scale

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact sum over dimensions of (n * entry - sum)^2; null where it doesn't fit in a long."""
        # Long arithmetic wraps around; the result is exact where it fits.
        sums = np.array([(s + 2**63) % 2**64 - 2**63 for s in self.sums], np.int64)
        gap = x * np.int64(self.n) - sums
        fits = ((self.n * self.centred(x)) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
        return pa.array((gap * gap).sum(1), mask=~fits)


def _summed(parts: DataFrame, value: str) -> dict[int, list[float]]:
    """Arrays added up by ``place``: the outcome has a row per dimension, whatever the number of tasks."""
    def add(table: pa.Table) -> pa.Table:
        return pa.table({"place": table["place"][:1], value: pa.array([np.stack(table[value].to_pylist()).sum(0)], pa.list_(pa.float64()))})

    return {r.place: r[value] for r in parts.groupBy("place").applyInArrow(add, f"place bigint, {value} array<double>").collect()}


def _covariance(vectors: DataFrame, read, dims: int, n: int) -> np.ndarray:
    """The weighted mean of outer products of centred rows, from one matrix product per batch."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = read(batch)
            total += rows.T @ (rows * batch["weight"].to_numpy()[:, None])
        yield pa.record_batch([pa.array(np.arange(dims)), pa.array(list(total), pa.list_(pa.float64()))], ["place", "products"])

    rows = _summed(vectors.mapInArrow(multiply, "place bigint, products array<double>"), "products")
    found = np.array([rows[i] for i in range(dims)]) / n if rows else np.zeros((dims, dims))
    return (found + found.T) / 2


def _exact_sums(vectors: DataFrame, dims: int) -> tuple[int, list[int]]:
    """The summed weights, and the weighted sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch["weight"].to_numpy()
            sums = (unpacked(batch["x"]) * weight[:, None]).sum(0)
            yield pa.record_batch([pa.array(np.arange(dims + 1)), pa.array(np.append(sums, weight.sum()))], ["place", "total"])

    found = vectors.select("x", "weight").mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    sums = {r.place: int(r.total) for r in found}
    return sums[dims], [sums[i] for i in range(dims)]


def fit_whitening(vectors: DataFrame, dims: int, components: int) -> Whitening:
    """Learn the map from distinct vectors (``x`` as packed longs, ``weight``)."""
    n, sums = _exact_sums(vectors, dims)
    mean = Whitening(n, sums, np.eye(dims), np.ones(dims), 1.0)
    covariance = _covariance(vectors.select("x", "weight"), lambda batch: mean.centred(unpacked(batch["x"])), dims, n)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    values = np.where(values > values[0] * dims * np.finfo(float).eps, values, 0.0)
    return Whitening(n, sums, axes[:, :components], values[:components], float(np.trace(covariance)))


def whiten_vectors(rows: DataFrame, components: int = 16, factor: int = 64, shift: int = 1_000_000, by_count: bool = False) -> DataFrame:
    """The first ``components`` whitened components of every vector.

    Takes ``vec_id, embedding``; other columns are ignored. Vectors that are
    null or empty, hold null, NaN or infinite entries, are 2^20 or longer or
    have another number of entries than most are left out. Entries c become
    ``floor(factor * c) + shift``. Equal vectors enter the fit once, or with
    ``by_count`` as often as they occur.

    Returns one row per vector and component, repeated rows too: ``vec_id,
    component`` (from 1, by falling variance), ``n`` (summed weights),
    ``deviation`` (exact sum over dimensions of (n * x - S)^2 with S the sum of
    the fit; null beyond a long), ``whitened, explained`` (the component's
    share of the variance) and ``identity_error``, the largest difference
    between the covariance of the whitened fit and the identity. Components
    without variance are 0 and don't count in that error. Signs of components
    are arbitrary, but the same for all rows. An empty table gives an empty result.
    """
    kind = dict(rows.dtypes)["vec_id"]
    usable = rows.where(is_usable("embedding")).select("vec_id", "embedding")
    common = usable.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return rows.sparkSession.createDataFrame([], f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, "
                                                     "explained double, identity_error double")
    dims, components = common.dims, min(components, common.dims)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["vec_id"], packed(scaled(batch["embedding"], factor) + shift)], ["vec_id", "x"])

    vectors = stored(usable.where(F.size("embedding") == dims).mapInArrow(pack, f"vec_id {kind}, x binary"), "vectors")
    weight = F.col("copies") if by_count else F.lit(1).cast("bigint")
    distinct = stored(vectors.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", weight), "distinct-vectors")
    model = fit_whitening(distinct, dims, components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unpacked(batch["x"])
            yield pa.record_batch([batch["x"], batch["copies"], batch["weight"], model.deviations(x), pa.array(list(model.whiten(x)), pa.list_(pa.float64()))],
                                  ["of_x", "copies", "weight", "deviation", "components"])

    whitened = stored(distinct.mapInArrow(whiten, "of_x binary, copies bigint, weight bigint, deviation bigint, components array<double>"), "whitened")
    covariance = _covariance(whitened.select("components", "weight"), lambda batch: np.stack(batch["components"].to_pylist()), components, model.n)
    varied = np.flatnonzero(model.variances)
    error = float(np.abs(covariance - np.eye(components))[np.ix_(varied, varied)].max(initial=0))

    joined = join_values(vectors, whitened.drop("weight"), "x")
    shares = F.array(*[F.lit(float(v / model.total_variance) if model.total_variance else 0.0) for v in model.variances])
    return joined.select("vec_id", "deviation", F.posexplode("components").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"))
