"""Source mixing: targets by hand, closeness to them, limits and repeatability."""

import pytest
from pyspark.sql import functions as F

from cinelake.llm import jobs
from cinelake.llm.mixing import mix

SCHEMA = "doc_id long, text string, source string, size string"


def rows(spark, sizes):
    """Made-up documents: (source, words) pairs."""
    return spark.createDataFrame([(i, " ".join("w" * n) if n is not None else None, s, "clash") for i, (s, n) in enumerate(sizes)], SCHEMA)


def by_source(out):
    taken = F.sum(F.col("size") * F.col("copies")).alias("taken")
    return {r.source: r for r in out.groupBy("source", "source_size", "target").agg(taken, F.max("copies").alias("most")).collect()}


def test_targets_and_rounding(spark):
    sizes = [("a", 1 + i % 40) for i in range(400)] + [("b", 7)] * 300 + [(None, 1 + i % 9) for i in range(200)] + [("c", 3), ("c", None), ("c", 0)]
    documents = rows(spark, sizes)
    found = by_source(mix(documents))
    total = 1.5 * sum(n or 0 for _, n in sizes)
    size = {s: sum(n or 0 for t, n in sizes if t == s) for s in ("a", "b", "c", None)}
    # weights a 5, b 2, c 1, null 5: c and null stop at 2 times their size, then b does; a takes the rest
    expected = {s: 2 * size[s] for s in (None, "b", "c")}
    expected["a"] = total - sum(expected.values())
    for source, row in found.items():
        assert row.source_size == size[source]
        assert row.target == pytest.approx(expected[source])
        assert abs(row.taken - row.target) <= 4 and row.most <= 2
    again = mix(documents.repartition(5))
    assert again.exceptAll(mix(documents)).isEmpty()


def test_empty_and_wordless(spark):
    assert mix(rows(spark, [])).isEmpty()
    out = mix(rows(spark, [("a", 0), (None, None)])).collect()
    assert [(r.size, r.copies, r.target) for r in out] == [(0, 1, 0.0)] * 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, folder):
    out = jobs.source_mix(spark, f"{data_root}/{folder}")
    n = out.count()
    assert n == spark.read.parquet(f"{data_root}/{folder}/documents.parquet").count()
    assert out.where("taken > 2 * size").isEmpty()
