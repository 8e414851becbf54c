import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm import centroids
from lakeshore.llm.centroids import (cluster_vectors, decode_page, embedding_clusters, encode_page,
                                     nearest)
from tests.conftest import sf_dir
from tests.llm.helpers import sample


def plain_clusters(rows, k, rounds, dimension, scale):
    """Rows of the result, vector by vector with Python integers."""
    kept = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == dimension
            and all(x is not None and math.isfinite(x) for x in v)]
    seeds = sorted((sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:k]
    centers = [v for _, v in seeds]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers))

    for _ in range(rounds):
        homes = [place(v)[1] for _, v in kept]
        for n in range(len(centers)):
            own = [v for (_, v), home in zip(kept, homes) if home == n]
            if own:
                centers[n] = [sum(column) // len(own) for column in zip(*own)]
    placed = [(i, *place(v)) for i, v in kept]
    inertia = [sum(d for _, d, n in placed if n == c) for c in range(len(centers))]
    return sorted(((i, n, d, inertia[n], sum(inertia),
                    sha256(",".join(map(str, centers[n])).encode()).hexdigest())
                   for i, d, n in placed), key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_embeddings_match_plain_version(spark, name):
    rows = [(r.vec_id, r.embedding) for r in sample(spark, "embeddings", name).collect()]
    assert found(embedding_clusters(spark, sf_dir(name))) == plain_clusters(rows, 16, 3, 64, 64)


@settings(max_examples=50, deadline=None)
@given(st.integers(1, 5), st.integers(0, 2**32))
def test_pages_are_lossless_and_distances_exact(dimension, seed):
    rng = np.random.default_rng(seed)
    grid = rng.integers(-3, 4, (40, dimension))
    codes, pairs = decode_page(len(grid), **encode_page(grid))
    assert (np.hstack(list(pairs[codes]))[:, :dimension] == grid).all()
    centers = rng.integers(-3, 4, (4, dimension))
    exact = ((grid[:, None] - centers) ** 2).sum(axis=2)
    best, distance = nearest(codes, pairs, centers)
    assert (best == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_odd_rows_over_small_pages(spark, monkeypatch):
    monkeypatch.setattr(centroids, "PAGE_ROWS", 3)
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [1.0, 2.0]), (4, [1.0, None, 2.0]), (5, [nan, 0.0, 0.0]),
            (6, [0.0, -inf, 0.0]), (7, [0.5, -0.5, 0.25]), (7, [0.5, -0.5, 0.25]), (7, [9.0, 9.0, 9.0]),
            (None, [0.1, 0.2, 0.3]), (2**60 + 1, [0.0, 0.0, 0.0]), (9, [-0.1, -0.2, -0.3])]
    rows += [(i, [i % 7 / 3, i % 5 / 3, -i % 3 / 3]) for i in range(20, 60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr(
        "*", "'x' AS cluster", "'y' AS vector")
    for k in (1, 5, 100):
        got = cluster_vectors(vectors, clusters=k, dimension=3, scale=8)
        assert found(got) == plain_clusters(rows, k, 3, 3, 8)
    assert cluster_vectors(vectors.limit(0), dimension=3).count() == 0


def test_large_components_stop_the_job(spark):
    vectors = spark.createDataFrame([(1, [1e9, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="components"):
        cluster_vectors(vectors, dimension=2)
