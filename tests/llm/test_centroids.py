"""Clusters against a comparison of every vector with every centroid."""

from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest

from cinelake.llm import centroids


def plain(rows, size, count, rounds):
    """Clusters by comparing everything, in Python integers; rows are (vec_id, components)."""
    kept = [(i, [floor(64 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:count]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centres, strict=True)]
    return sorted(((i, *nearest(v)[::-1]) for i, v in kept), key=str), centres


def made_up(seed, size):
    """Groups of vectors, many equal ones and odd ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (7, size))
    rows = [(i, (centres[i % 7] + rng.normal(0, 0.2, size)).tolist()) for i in range(400)]
    rows += [(1000 + i, centres[0].tolist()) for i in range(200)] + [(3, [0.0] * size), (3, [0.5] * size), (None, [0.25] * size)]
    return [*rows, (2000, None), (2001, []), (2002, [1.0]), (2003, [None] * size), (2004, [float("nan")] * size), (2005, [float("-inf")] + [0.0] * (size - 1))]


@pytest.mark.parametrize("size", [3, 20])
def test_made_up_vectors(spark, monkeypatch, size):
    monkeypatch.setattr(centroids, "BLOCK", 50)
    rows = made_up(size, size)
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found = centroids.cluster(df, size, 5, 3)
    members, centres = plain(rows, size, 5, 3)
    assert sorted((tuple(r) for r in found.members.collect()), key=str) == members
    assert found.centroids.tolist() == centres


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    vectors = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")
    found = centroids.cluster(vectors, 64, 16, 3)
    members, centres = plain([(r.vec_id, r.embedding) for r in vectors.collect()], 64, 16, 3)
    assert sorted((tuple(r) for r in found.members.collect()), key=str) == members
    assert found.centroids.tolist() == centres


def test_few_and_huge_vectors(spark):
    df = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster(df, 2, 3, 2)
    assert sorted(r.distance for r in found.members.collect()) == [0, 0] and len(found.centroids) == 2
    assert centroids.cluster(df.limit(0), 2, 3, 2).members.count() == 0
