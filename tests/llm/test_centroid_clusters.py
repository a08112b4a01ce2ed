"""Clusters against measuring every vector from every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tarmac.llm import centroid_clusters, queries


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around twelve places; some repeat, some can't be used, and two components are far out."""
    draw = random.Random(4)
    places = [[draw.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    good = [[x + draw.gauss(0, 0.3) for x in draw.choice(places)] for _ in range(300)]
    good += [good[0], good[1], [900.0, *good[2][1:]], [-2000.5, *good[3][1:]], [0.0] * 64]
    bad = [None, [], [1.0] * 63, [1.0] * 65, [None, *[1.0] * 63], [math.nan, *[1.0] * 63], [math.inf, *[1.0] * 63]]
    return list(enumerate([*good, *bad]))


def clusters_by_hand(rows, k):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in first]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), number) for number, c in enumerate(centroids))

    for _ in range(5):
        groups = {}
        for vector in vectors.values():
            groups.setdefault(nearest(vector)[1], []).append(vector)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i], strict=True)] if i in groups else c for i, c in enumerate(centroids)]
    found = {i: nearest(vector) for i, vector in vectors.items()}
    own = [sum(d for d, c in found.values() if c == number) for number in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, c, d, own[c], sum(own), digests[c]) for i, (d, c) in found.items()}


@pytest.mark.parametrize("few", [False, True])
def test_clusters_match_brute_force(spark, scratch, rows, few):
    rows = rows[-20:] if few else rows
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    found = [tuple(row) for row in queries.vector_clusters(spark, scratch).collect()]
    assert len(found) == len(set(found)) and set(found) == clusters_by_hand(rows, 40)


def test_no_vectors_no_clusters(spark, scratch):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert queries.vector_clusters(spark, scratch).isEmpty()


def test_few_full_vectors_are_measured(rows, monkeypatch):
    """The bounds decide for most vectors of clear groups."""
    vectors = np.array([[math.floor(256 * x) for x in v] for _, v in rows[:300]])
    cells = centroid_clusters.Cells.place(vectors, int(vectors.min()), int(vectors.max()))
    centroids = vectors[:12]
    table = cells.bounds(centroids)
    bounds = sum(pair[column] for pair, column in zip(table, cells.pack(vectors).T, strict=True))
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (bounds[:, :12] <= exact).all() and (exact <= bounds[:, 12:]).all()
    assert (bounds[:, :12] <= bounds[:, 12:].min(axis=1, keepdims=True)).sum() < 0.5 * exact.size
