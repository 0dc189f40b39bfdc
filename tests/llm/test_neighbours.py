"""The vector index against exact search."""

import os

import numpy as np
import pytest

from roadwatch.llm import neighbours
from roadwatch.llm.common import table

VECTORS = "vec_id long, embedding array<float>, ids string, file string"  # the last two clash with inner names


def exact(vectors, query_ids, k=20):
    """The true nearest, as ``{query: [(vec_id, score), ...]}``."""
    ids = np.array([i for i, _ in vectors])
    rows = np.array([v for _, v in vectors], np.float32).astype(float)
    out = {}
    for q in query_ids:
        scores = rows @ rows[np.flatnonzero(ids == q)[0]]
        out[q] = [(int(i), float(s)) for s, i in sorted(zip(-scores, ids)) if i != q][:k]
    return {q: [(i, -s) for i, s in hits] for q, hits in out.items()}


def searched(spark, vectors, query_ids, **options):
    frame = spark.createDataFrame([(i, v, "x", "x") for i, v in vectors], VECTORS)
    out = {}
    for r in neighbours.nearest_vectors(frame, frame.where(frame.vec_id.isin(list(query_ids))), **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def alike(found, expected):
    return found.keys() == expected.keys() and all(
        [i for i, _ in found[q]] == [i for i, _ in expected[q]] and np.allclose([s for _, s in found[q]], [s for _, s in expected[q]]) for q in found
    )


def test_small_tables_are_searched_whole(spark):
    r = np.random.default_rng(1)
    vectors = [(i, (r.normal(size=8) * r.uniform(0.5, 3)).tolist()) for i in range(300)]  # of unequal length
    vectors += [(1000 + i, vectors[0][1]) for i in range(60)]  # more copies than a result holds
    asked = [0, 20, 40, 1000, 1059]
    assert alike(searched(spark, vectors, asked), exact(vectors, asked))
    assert alike(searched(spark, vectors[:5], [0]), exact(vectors[:5], [0]))


def test_odd_vectors_take_no_part(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    good = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])]
    rows = good + [(10 + i, v) for i, v in enumerate(odd)] + [good[1], (None, [1.0, 1.0])]
    assert searched(spark, rows, [0, 10, 12]) == {0: [(1, 0.5), (2, -1.0)]}
    assert searched(spark, rows[3:10], [10]) == {} and searched(spark, good[:1], [0]) == {}


def test_blocks_change_nothing(spark, monkeypatch):
    r = np.random.default_rng(2)
    vectors = [(i, r.normal(size=8).tolist()) for i in range(400)]
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 8 * 5)
    assert alike(searched(spark, vectors, range(0, 400, 20)), exact(vectors, range(0, 400, 20)))


def test_recall_on_the_test_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = [(r.vec_id, r.embedding) for r in table(spark, folder, "embeddings").select("vec_id", "embedding").collect()]
    true = exact(vectors, [i for i, _ in vectors if i % 20 == 0])
    found = {}
    for r in neighbours.nearest_vectors_job(spark, folder).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
        assert r.score == pytest.approx(dict(true[r.query_id]).get(r.vec_id, r.score))
    assert found.keys() == true.keys() and all(len(f) == 20 for f in found.values())
    assert sum(len(found[q] & {i for i, _ in true[q]}) for q in true) >= 0.9 * 20 * len(true)
