"""Clustering of 64-component vectors in whole numbers, on their bit planes.

Each component becomes a whole number. Bit i of all 64 components is packed into one unsigned 64-bit number, the vector's
plane i; the highest plane holds the signs and counts negatively. The dot product of two vectors is then the sum, over all
pairs of their planes, of the planes' weights times the number of ones in both: a bitwise AND and a count of ones. With
each vector's squared length that gives exact squared distances, and the ones of a plane in each component add up to exact
sums for new centroids. Nothing is rounded, so any number of tasks finds the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.components import store

#: Components of a vector, and planes with which a squared distance surely fits 64 bits.
WIDTH, MOST_PLANES = 64, 28
_ROWS = 4096


def _weights(planes: int) -> np.ndarray:
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of each row of whole numbers, one unsigned 64-bit number each."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def _bits(planes: np.ndarray) -> np.ndarray:
    return np.unpackbits(planes[:, :, None].view(np.uint8), axis=2, bitorder="little")


def unpack(planes: np.ndarray) -> np.ndarray:
    return np.einsum("p,npc->nc", _weights(planes.shape[1]), _bits(planes), dtype=np.int64)


def dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``left`` with all rows of ``right``, both as planes."""
    weights = _weights(left.shape[1])
    result = np.zeros((len(left), len(right)), np.int64)
    for plane, weight in enumerate(weights):
        ones = np.bitwise_count(left[:, plane, None] & right.ravel()).astype(float)
        result += weight * (ones.reshape(-1, len(weights)) @ weights.astype(float)).astype(np.int64).reshape(result.shape)
    return result


@dataclass
class Centroids:
    """Centroids as planes, with their squared lengths."""

    planes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, planes: int) -> Centroids:
        return cls(pack(values, planes), (values * values).sum(axis=1))

    def nearest(self, planes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, ties to the smaller number, and its squared distance."""
        distance = lengths[:, None] - 2 * dots(planes, self.planes) + self.lengths
        cluster = distance.argmin(axis=1)
        return cluster, distance[np.arange(len(cluster)), cluster]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for rows in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
            planes = np.frombuffer(b"".join(rows.column("planes").to_pylist()), "<u8").reshape(rows.num_rows, -1)
            yield rows, planes, rows.column("length").to_numpy()


def _packed(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """The usable vectors as planes with their squared lengths, and the number of planes that all of them need."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == WIDTH) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(usable & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("values"))
    low, high = rows.agg(F.min(F.array_min("values")), F.max(F.array_max("values"))).first()
    planes = 1 if low is None else max(int(high).bit_length(), int(-low - 1).bit_length() if low < 0 else 0) + 1
    if planes > MOST_PLANES:
        raise ValueError(f"components need {planes} bits; squared distances fit 64 bits up to {MOST_PLANES}")

    def to_planes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                values = part.column("values").flatten().to_numpy().reshape(-1, WIDTH)
                packed = pa.array([row.tobytes() for row in pack(values, planes)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), packed, pa.array((values * values).sum(axis=1))], names=["vec_id", "planes", "length"])

    return store(rows.mapInArrow(to_planes, "vec_id long, planes binary, length long"), "bit-planes"), planes


def _moved(packed: DataFrame, centroids: Centroids, values: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean, or where they were if their cluster is empty.
    A task sends one sum for each cluster and component, however many vectors it reads."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(len(values), np.int64), np.zeros(values.shape, np.int64)
        for _, planes, lengths in _read(batches):
            cluster, _ = centroids.nearest(planes, lengths)
            count += np.bincount(cluster, minlength=len(count))
            bits = _bits(planes)
            for number in np.unique(cluster):
                sums[number] += _weights(planes.shape[1]) @ bits[cluster == number].sum(axis=0, dtype=np.int64)
        places = np.arange(sums.size)
        columns = [places // WIDTH, places % WIDTH, np.repeat(count, WIDTH), sums.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "component", "count", "sum"])

    partial = packed.select("planes", "length").mapInArrow(add_up, "cluster long, component long, count long, sum long")
    totals = partial.groupBy("cluster", "component").agg(F.sum("count").alias("count"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
    moved = values.copy()
    for row in totals.where("count > 0").collect():
        moved[row.cluster, row.component] = int(row["sum"]) // row["count"]
    return moved


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int = 8, rounds: int = 10, scale: int = 1024) -> DataFrame:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means in whole numbers.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components x become ``floor(scale * x)``. Vectors without exactly 64
    components, or with a NULL, NaN or infinite one, take no part, as rows without an id don't. The centroids start as the
    vectors with the smallest values of ``first``, an expression over ``vec_id``; with fewer vectors there are fewer
    centroids. Repeated rows count each time. Components may take up to 28 bits, or a ValueError says so.

    Returns ``vec_id``, ``cluster``, the squared ``distance``, ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all), and ``centroid_sha256`` of the centroid's components as decimal numbers joined by commas.
    """
    packed, planes = _packed(vectors, scale)
    start = packed.orderBy(first, "vec_id").limit(clusters).collect()
    values = unpack(np.frombuffer(b"".join(r.planes for r in start), "<u8").reshape(-1, planes)) if start else np.zeros((0, WIDTH), np.int64)
    for _ in range(rounds if start else 0):
        moved = _moved(packed, Centroids.of(values, planes), values)
        if (moved == values).all():
            break  # every further round would repeat this one
        values = moved
    centroids = Centroids.of(values, planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bits, lengths in _read(batches):
            cluster, distance = centroids.nearest(bits, lengths)
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = store(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    named = [(i, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(values.tolist())]
    described = vectors.sparkSession.createDataFrame(named, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = inertia.join(described, "cluster").withColumn("inertia", F.lit(inertia.agg(F.sum("cluster_inertia")).first()[0]).cast("long"))
    return assigned.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
