import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlake.llm.bit_planes import cluster_vectors, dots, pack, unpack
from wardlake.llm.queries import vector_clusters

SCHEMA = "vec_id long, embedding array<float>"


def by_hand(rows, clusters=8, rounds=10):
    """K-means with Python's whole numbers, one vector at a time."""
    rows = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    first = sorted(rows, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [rows[i] for i in first]
    squares = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((squares(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in rows.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: nearest(v) for i, v in rows.items()}
    for i, (distance, number) in found.items():
        inside = sum(d for d, n in found.values() if n == number)
        name = hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest()
        yield i, number, distance, inside, sum(d for d, _ in found.values()), name


def test_planes_hold_signed_numbers():
    values = np.random.default_rng(0).integers(-512, 512, (50, 64))
    planes = pack(values, 10)
    assert (unpack(planes) == values).all()
    assert (dots(planes, planes[:7]) == values @ values[:7].T).all()


@pytest.mark.parametrize("size", [0.2, 900.0])
def test_clusters_equal_brute_force(spark, tmp_path, size):
    rng = np.random.default_rng(1)
    rows = [(i, (size * rng.normal(size=64) + (i % 3) * size).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 360)]  # one vector many times
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, vector_clusters(spark, str(tmp_path)).collect())) == sorted(by_hand(rows))


def test_vectors_that_take_no_part(spark):
    good, first = [0.5] * 64, F.col("vec_id")
    odd = [(2, None), (3, good[:63]), (4, good + [1.0]), (5, good[1:] + [None]), (6, good[1:] + [float("nan")]), (7, good[1:] + [-float("inf")]), (None, good)]
    table = spark.createDataFrame([(0, good), (1, good), *odd], SCHEMA).withColumn("planes", F.lit(1)).withColumn("cluster", F.lit(7))
    assert [tuple(r)[:5] for r in cluster_vectors(table, first).orderBy("vec_id").collect()] == [(0, 0, 0, 0, 0), (1, 0, 0, 0, 0)]
    assert cluster_vectors(table.where("vec_id > 1"), first).count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(0, [1e9] * 64)], SCHEMA), first)
