import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlake.llm import vector_search
from wardlake.llm.queries import vector_neighbours
from wardlake.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"
every_tenth = lambda: F.col("vec_id") % 10 == 0


def by_hand(rows, k=5, every=10):
    """Compares each query with every other row."""
    ids, full = [r[0] for r in rows], np.array([r[1] for r in rows], np.float32).astype(float)
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    for i, query in enumerate(ids):
        if query % every == 0:
            score = full @ full[i]
            order = [j for j in sorted(range(len(ids)), key=lambda j: (-round(score[j], 12), ids[j])) if j != i]
            yield query, [(ids[j], score[j]) for j in order[:k]]


def answers(found):
    result = {}
    for r in found.orderBy("query_id", "rank").collect():
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(result[r.query_id])
    return result


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_finds_nearly_all_neighbours(spark, tmp_path, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "BIN", 300)  # several bins, and lists that need more than one
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(6, 64))
    rows = [(i, (centre[i % 6] + spread * rng.normal(size=64)).astype(np.float32).tolist(), 0) for i in range(3000)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found, expected = answers(vector_neighbours(spark, str(tmp_path))), dict(by_hand(rows, every=50))
    assert found.keys() == expected.keys() and all(len(hits) == 5 for hits in found.values())
    exact = {(q, v): s for q, hits in expected.items() for v, s in hits}
    hits = [(q, v, s) for q, found_hits in found.items() for v, s in found_hits]
    assert sum((q, v) in exact for q, v, _ in hits) >= 0.95 * len(exact)
    assert all(s == pytest.approx(exact[q, v], abs=1e-14) for q, v, s in hits if (q, v) in exact)


def test_copies_ties_and_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 0.5], 0) for i in range(40)] + [(i, [1.0, float(i), 0.0], 0) for i in range(40, 55)]
    odd = [(100, None, 0), (110, [], 0), (120, [0.0, 0.0, 0.0], 0), (130, [1.0, None, 2.0], 0), (140, [nan, 1.0, 1.0], 0), (150, [inf, 1.0, 1.0], 0), (None, [1.0, 2.0, 0.5], 0)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3).withColumn("ids", F.lit(1)).withColumn("score", F.lit(2))
    found = answers(nearest_vectors(table, every_tenth()))
    expected = dict(by_hand(rows))
    assert {q: [v for v, _ in hits] for q, hits in found.items()} == {q: [v for v, _ in hits] for q, hits in expected.items()}


def test_short_vectors_and_few_candidates(spark):
    table = spark.createDataFrame([(0, [1.0], 0), (1, [2.0, 2.0], 0), (2, [3e38, 0.0], 0)], SCHEMA)
    assert answers(nearest_vectors(table, every_tenth())) == {0: [(2, 1.0), (1, pytest.approx(0.5**0.5))]}
    assert nearest_vectors(table.where("vec_id = 0"), every_tenth()).count() == 0
    assert nearest_vectors(table.limit(0), every_tenth()).count() == 0
