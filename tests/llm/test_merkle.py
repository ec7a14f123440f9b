"""Digest trees and proofs against plain recursion."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cinelake.llm import merkle

H = lambda text: sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of digests, and for each the digests beside its way up."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for k, place in enumerate(at):
            run = runs[place // 16]
            paths[k] += "".join(run[: place % 16] + run[place % 16 + 1 :])
        nodes, at = [H("".join(r)) for r in runs], [p // 16 for p in at]
    return nodes[0], paths


def plain(rows):
    """(id, digest) → (subroot, root, proof) for rows (id, group, digest)."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted(((i is not None, i or 0, d) for i, h, d in rows if h == g)) for g in groups}
    trees = {g: plain_tree([d for *_, d in members[g]]) for g in groups}
    root, across = plain_tree([trees[g][0] for g in groups])
    return {
        ((i if known else None), d): (trees[g][0], root, trees[g][1][k] + across[n])
        for n, g in enumerate(groups) for k, (known, i, d) in enumerate(members[g])
    }


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17}, {"a": 300, "é": 1, "Z": 40, "": 5, None: 2} | {f"g{k}": 1 for k in range(20)}])
def test_made_up_rows(spark, sizes):
    rows = [(n * 1000 + (k * 7) % size, group, f"text {n} {k}") for n, (group, size) in enumerate(sizes.items()) for k in range(size)]
    rows += [(None, "a", "no id"), (0, "a", "same id"), (5, "a", None)] if len(sizes) > 2 else []
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, tree string, n long").repartition(5)
    df = df.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    expected = plain([(i, g, H(field(i) + field(t))) for i, g, t in rows])
    manifest = merkle.build(df, "leaf", "source", "doc_id")
    proofs = manifest.prove()
    found = proofs.select("*", merkle.proof_text(F.col("path")).alias("proof"), merkle.folded(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, r.proof) == expected[r.doc_id, r.leaf]
        assert r.folded == r.root and r.digest == r.leaf and r.tree == "x"
    some = manifest.prove(manifest.leaves.where("request.doc_id % 3 = 0")).select("leaf", "path").collect()
    assert {r.leaf: r.path for r in some} == {r.leaf: r.path for r in found if r.doc_id is not None and r.doc_id % 3 == 0}


def test_repeated_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", "x")] * 40, "doc_id long, source string, text string").withColumn("leaf", merkle.row_digest(F.col("text")))
    proofs = merkle.build(df, "leaf", "source", "doc_id").prove()
    assert {r.ok for r in proofs.select((merkle.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("ok")).collect()} == {True}
    assert proofs.count() == 40
    assert merkle.build(df.limit(0), "leaf", "source", "doc_id").prove().count() == 0
