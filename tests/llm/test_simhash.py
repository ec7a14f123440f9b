"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinelake.llm import jobs, simhash
from cinelake.llm.components import connected_components


def plain_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()
        prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
        ids = sorted(prints)
        linked = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 3]
        expected = plain_groups(ids, linked)
        found = jobs.near_duplicate_groups(spark, f"{data_root}/{folder}").collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {d: (f"{prints[d]:016x}", expected[d]) for d in ids}


def test_tree_finds_every_link(monkeypatch):
    """Made-up fingerprints in chains and dense clusters, split down to tiny leaves."""
    rng = np.random.default_rng(2)
    points = rng.integers(0, 1 << 63, 1_500, dtype=np.uint64)
    flips = lambda n: np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (len(points), n), dtype=np.uint64), axis=1)
    points = np.unique(np.concatenate([points, points ^ flips(2), points ^ flips(3), points[:1] ^ flips(2), points ^ flips(5)]))
    near = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points) <= 3, 1))
    expected = plain_groups(points.tolist(), points[near].tolist())
    monkeypatch.setattr(simhash, "LEAF_POINTS", 40)
    tree = simhash.grow(points[::3], 100, 3)
    shards = [*simhash.deal(points, tree, 3)]
    assert len(shards) > 4
    found = [(int(a), int(b)) for _, p in shards for x, y in simhash.links(p, 3) for a, b in zip(x, y, strict=True)]
    assert plain_groups(points.tolist(), found) == expected


def test_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, 7), (-5, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert found == plain_groups(nodes, edges) or found == {n: c for n, c in plain_groups(nodes | {7}, edges).items() if n in nodes}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", 1), (3, "A b c d", 2), (9, "other words here now", 3), (None, "", 4), (None, None, 5), (8, "only one", 6), (8, "only one", 6), (None, "lone text of no id", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = simhash.keep_one(df, simhash.near_duplicates(df.select("doc_id", "text")))
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect() if r.doc_id) == [(3, 2), (8, 6), (9, 3)]
    assert {r.text or "" for r in kept.collect() if r.doc_id is None} == {"", "lone text of no id"}
    assert kept.columns == df.columns and kept.count() == 5
    assert simhash.near_duplicates(df.limit(0)).isEmpty()
