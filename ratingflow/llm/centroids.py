"""Centroid clustering of integer vectors, with rotated coordinates that rule most centroids out.

A rotation to the principal axes of all vectors gathers their differences in the leading coordinates. Each vector is
stored with those and with the length of the rest of it. For a vector and a centroid, the squared distance of their
leading coordinates plus the squared difference of their rest lengths is never above their squared distance. A centroid
whose bound exceeds the best distance found so far is left out; the others are compared in whole numbers. So the bounds
save work and never alter a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_state_path

#: Coordinates that are stored after the rotation.
LEADING = 16
#: Larger components would make squared distances that a 64-bit number can't hold.
LARGEST = 1 << 26


class Rotation(NamedTuple):
    """The mean of all vectors and their leading principal axes, as columns."""

    middle: np.ndarray
    axes: np.ndarray

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading coordinates of each row of ``x``, and the length of the rest of it."""
        centred = x - self.middle
        leading = centred @ self.axes
        return leading, np.sqrt(np.maximum((centred ** 2).sum(axis=1) - (leading ** 2).sum(axis=1), 0))


def assign(x: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
           rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row of ``x`` and its squared distance; ties go to the smaller number."""
    c_leading, c_rest = rotation.apply(centroids)
    lengths, c_lengths = (leading ** 2).sum(axis=1) + rest ** 2, (c_leading ** 2).sum(axis=1) + c_rest ** 2
    bounds = lengths[:, None] + c_lengths - 2 * (leading @ c_leading.T + np.outer(rest, c_rest))
    bounds -= 1 + 1e-5 * (lengths[:, None] + c_lengths)  # for what floating-point numbers lose
    cluster = bounds.argmin(axis=1)
    distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
    first = cluster.copy()
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (first != number))
        exact = ((x[rows] - centroid) ** 2).sum(axis=1)
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (number < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = number, exact[better]
    return cluster, distance


def _rows(column: pa.Array, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind, copy=False)


def _rotation(points: DataFrame, size: int) -> Rotation:
    """From the sums of all components and of their products, of which each task hands on one row for each."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                x = np.hstack([_rows(batch.column(0), np.float64), np.ones((len(batch), 1))])
                total += x.T @ x
        yield pa.record_batch({"place": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

    found = points.select("vector").mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value"))
    total = np.zeros((size + 1) ** 2)
    for place, value in found.collect():
        total[place] = value
    total = total.reshape(size + 1, size + 1) / max(total[-1], 1)
    middle = total[-1, :-1]
    _, axes = np.linalg.eigh(total[:-1, :-1] - np.outer(middle, middle))
    return Rotation(middle, axes[:, ::-1][:, :LEADING])


def cluster_vectors(vectors: DataFrame, first_order: Column, clusters: int = 16, rounds: int = 3, size: int = 64,
                    scale: int = 64, id_column: str = "vec_id",
                    vector: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """(id, cluster, distance) of every vector after ``rounds`` rounds of k-means, and the centroids.

    Components are taken as floor(scale * x). The first centroids are the vectors that come first by ``first_order``
    (ties: by their components; nulls last). A round assigns every vector to its nearest centroid and then puts each
    centroid at the mean of its vectors, rounded down; a centroid without vectors stays. At the end all are assigned
    once more.

    Only vectors with exactly ``size`` components, none of them null or not finite, take part. Repeated rows count
    each time. With fewer vectors than clusters every vector is a centroid. A component of 2**26 or more after
    scaling is an error.
    """
    spark = vectors.sparkSession
    folder = fresh_state_path(spark, "clusters")
    x = F.col(vector).cast("array<double>")
    usable = vectors.select(F.col(id_column).alias("id"), first_order.alias("first"), x.alias("x")).where(
        (F.size("x") == size) & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    whole = F.transform("x", lambda v: F.when(F.abs(v) * scale < LARGEST, F.floor(v * scale)).otherwise(
        F.raise_error(F.lit(f"a component is too large to cluster: {scale} times it is {LARGEST} or more"))))
    usable = usable.select("id", "first", whole.cast("array<int>").alias("vector"))
    centroids = np.array([r.vector for r in usable.orderBy(F.asc_nulls_last("first"), "vector").limit(clusters)
                          .select("vector").collect()], dtype=np.int64).reshape(-1, size)
    rotation = _rotation(usable, size)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotation.apply(_rows(batch.column(1), np.float64))
            limits = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * rotation.axes.shape[1])
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.ListArray.from_arrays(limits, pa.array(leading.ravel().astype(np.float32))),
                pa.array(rest.astype(np.float32))], ["id", "vector", "leading", "rest"])

    kind = usable.schema["id"].dataType.simpleString()
    usable.select("id", "vector").mapInArrow(
        rotate, f"id {kind}, vector array<int>, leading array<float>, rest float").write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _rows(batch.column(1), np.int64)
        return x, *assign(x, _rows(batch.column(2), np.float64), batch.column(3).to_numpy().astype(np.float64),
                          centroids, rotation)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), dtype=np.int64)  # the last column counts
        for batch in batches:
            if len(batch):
                x, cluster, _ = assigned(batch)
                for number in np.unique(cluster):
                    mine = x[cluster == number]
                    sums[number, :-1] += mine.sum(axis=0)
                    sums[number, -1] += len(mine)
        yield pa.record_batch({"place": pa.array(np.arange(sums.size)), "value": pa.array(sums.ravel())})

    for _ in range(rounds if len(centroids) else 0):
        found = points.mapInArrow(add_up, "place long, value long").groupBy("place").agg(F.sum("value")).collect()
        sums = dict(found)
        new = centroids.copy()
        for number in range(len(centroids)):
            at = number * (size + 1)
            if count := sums[at + size]:
                new[number] = [sums[at + i] // count for i in range(size)]
        centroids = new

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = assigned(batch)
                yield pa.record_batch([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                      ["id", "cluster", "distance"])

    points.mapInArrow(label, f"id {kind}, cluster int, distance long").write.parquet(f"{folder}/assigned")
    return spark.read.parquet(f"{folder}/assigned").withColumnRenamed("id", id_column), centroids.tolist()
