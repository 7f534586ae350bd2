"""Whitening of embeddings: uncorrelated components of unit variance.

Many rows share a vector (copies of a text have one embedding), so equal vectors are grouped
first, fitted with one or their number as weight, whitened once and joined back to their rows.
The mean comes from exact integer sums; the covariance is a sum of small matrix products of
centred vectors, one per task; only that matrix and its eigenvectors pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.spread import join_back, slot, slots_used
from quayside.llm.workers import map_batches
from quayside.session import cut_lineage
from quayside.sources.tables import read_table

SCHEMA = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def whitened(vectors: DataFrame, components: int = 4, steps: int = 256, weigh_by_count: bool = False) -> DataFrame:
    """(vec_id, embedding) -> one row per vector and principal component, numbered by falling variance.

    Entries are rounded down to multiples of ``1 / steps`` and counted in these steps, so equal
    vectors are equal exactly. ``n`` is the weight of all vectors in the fit: each distinct one
    counts once, or with ``weigh_by_count`` as often as it occurs. ``deviation`` is the exact
    squared distance from the mean times ``n`` squared (NULL beyond 38 digits), ``explained`` the
    component's share of the variance, and ``identity_error`` how far the covariance of all
    whitened vectors is from the identity.

    Rows whose vector is NULL or empty or holds a NULL or non-finite entry are left out. Vectors of
    different lengths belong to different spaces, each with a fit of its own. A component without
    variance has NULL in ``whitened``. An empty table gives no rows.
    """
    rows = _packed(vectors, steps)
    distinct = cut_lineage(rows.groupBy("size", "x").agg(F.count(F.lit(1)).alias("copies"), slots_used().alias("slots"))
                           .withColumn("weight", F.col("copies") if weigh_by_count else F.lit(1).cast("long")))
    sizes = [r[0] for r in distinct.select("size").distinct().orderBy("size").collect()]
    spaces = [_whitened_space(rows.filter(F.col("size") == s), distinct.filter(F.col("size") == s), s,
                              min(s, components)) for s in sizes]
    return reduce(DataFrame.unionByName, spaces) if spaces else vectors.sparkSession.createDataFrame([], SCHEMA)


def _packed(vectors: DataFrame, steps: int) -> DataFrame:
    """(vec_id, size, x, slot): whole steps as 16-bit numbers where they all fit, else 64-bit."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            lengths = column.value_lengths().fill_null(0).to_numpy()
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(lengths)
            for size in np.unique(lengths[lengths > 0]).tolist():
                own = np.flatnonzero(lengths == size)
                matrix = values[(ends[own] - size)[:, None] + np.arange(size)]
                usable = np.isfinite(matrix).all(axis=1)
                own, x = own[usable], np.floor(matrix[usable] * steps).clip(-2.0**62, 2.0**62).astype("<i8")
                short = (np.abs(x) < 1 << 15).all(axis=1)
                for part, kind in ((short, "<i2"), (~short, "<i8")):
                    if part.any():
                        packed = [v.tobytes() for v in x[part].astype(kind)]
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(own[part])), pa.array([size] * len(packed), pa.int32()),
                            pa.array(packed, pa.binary())], ["vec_id", "size", "x"])

    numbers = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return map_batches(numbers, rows, "vec_id long, size int, x binary").withColumn("slot", slot("vec_id"))


def _matrix(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, vectors) of packed vectors, as 64-bit integers."""
    packed = column.to_pylist()
    parts = [([k for k, p in enumerate(packed) if len(p) == size * width], f"<i{width}") for width in (2, 8)]
    return (np.concatenate([np.array(own, int) for own, _ in parts]),
            np.concatenate([np.frombuffer(b"".join(packed[k] for k in own), kind).reshape(-1, size).astype(np.int64)
                            for own, kind in parts]))


def _whitened_space(rows: DataFrame, distinct: DataFrame, size: int, components: int) -> DataFrame:
    n, sums = _exact_sums(distinct, size)
    mean = np.array([s / n for s in sums])
    variance, axes = np.linalg.eigh(_covariance(distinct, size, mean, n))
    variance, axes = variance[::-1], axes[:, ::-1]
    total = float(variance.clip(0).sum())
    usable = [v > total * size * np.finfo(float).eps for v in variance[:components].tolist()]
    scaled = axes[:, :components] / np.sqrt(np.where(usable, variance[:components], np.inf))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, x = _matrix(batch.column(0), size)
            values = pa.array(((x - mean) @ scaled).ravel())
            offsets = pa.array(np.arange(len(own) + 1) * components, pa.int32())
            yield pa.RecordBatch.from_arrays([
                *(c.take(pa.array(own)) for c in batch.columns), _squared_distances(x, n, sums),
                pa.ListArray.from_arrays(offsets, values)], ["x", "weight", "slots", "deviation", "w"])

    fitted = cut_lineage(map_batches(distinct.select("x", "weight", "slots"), whiten,
                                     "x binary, weight long, slots long, deviation decimal(38,0), w array<double>"))
    error = _identity_error(fitted, [k for k in range(components) if usable[k]])
    parts = F.array(*(F.struct(F.lit(k + 1).alias("component"),
                               (F.col("w")[k] if usable[k] else F.lit(None).cast("double")).alias("whitened"),
                               F.lit(max(0.0, float(variance[k])) / total if total else 0.0).alias("explained"))
                      for k in range(components)))
    return join_back(rows.drop("size"), fitted.drop("weight"), ["x"]).select("vec_id", "deviation", F.inline(parts)).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"))


def _exact_sums(distinct: DataFrame, size: int) -> tuple[int, list[int]]:
    """The weight of all vectors and their weighted sum, without rounding or overflow."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, x = _matrix(batch.column(0), size)
            weight = batch.column(1).to_numpy()[own]
            # In halves of 32 bits, so that no partial sum passes 64 bits.
            halves = [[str(int(s)) for s in (weight[:, None] * half).sum(0)] for half in (x >> 32, x & 0xFFFFFFFF)]
            yield pa.RecordBatch.from_arrays([pa.array([int(weight.sum())]), *(pa.array([h]) for h in halves)],
                                             ["n", "high", "low"])

    parts = map_batches(distinct.select("x", "weight"), rows, "n long, high array<string>, low array<string>")
    at = parts.select("n", F.posexplode(F.arrays_zip("high", "low")).alias("at", "s")).groupBy("at").agg(
        F.sum("n").alias("n"), *(F.sum(F.col(f"s.{h}").cast("decimal(20,0)")).alias(h) for h in ("high", "low")))
    found = sorted(tuple(r) for r in at.collect())
    return int(found[0][1]), [(int(high) << 32) + int(low) for _, _, high, low in found]


def _covariance(distinct: DataFrame, size: int, mean: np.ndarray, n: int) -> np.ndarray:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            own, x = _matrix(batch.column(0), size)
            centred = x - mean
            products += centred.T @ (centred * batch.column(1).to_numpy()[own][:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(products.ravel())], ["at", "v"])

    found = map_batches(distinct.select("x", "weight"), rows, "at long, v double").groupBy("at").agg(F.sum("v").alias("v"))
    table = found.toArrow()
    out = np.zeros(size * size)
    out[table["at"].to_numpy()] = table["v"].to_numpy()
    return out.reshape(size, size) / n


def _squared_distances(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """``sum((n * x - sums) ** 2)`` for each vector."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if largest ** 2 * len(sums) < 1 << 63:
        exact = ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1)
        return pa.array(exact).cast(pa.decimal128(38, 0))
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return pa.array([v if v < 10 ** 38 else None for v in exact.tolist()], pa.decimal128(38, 0))


def _identity_error(fitted: DataFrame, components: list[int]) -> float | None:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on all of them."""
    if not components:
        return None
    weight = F.sum("weight")
    mean = fitted.agg(*(F.sum(F.col("w")[k] * F.col("weight")) / weight for k in components)).first()
    centred = [F.col("w")[k] - F.lit(m) for k, m in zip(components, mean)]
    entries = {(i, j): F.sum(centred[i] * centred[j] * F.col("weight")) / weight
               for i in range(len(centred)) for j in range(i + 1)}
    found = fitted.agg(*entries.values()).first()
    return max(abs(v - (i == j)) for (i, j), v in zip(entries, found))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every usable embedding."""
    return whitened(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
