"""The quality classifier: held-out accuracy, flat trees against a plain walk, odd input."""

import numpy as np
from pyspark.sql import functions as F

from cinelake.llm import jobs, quality


def test_held_out_accuracy(spark, data_root):
    scores = jobs.quality_scores(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    right = np.mean([r.predicted == r.quality for r in rows])
    print("held-out accuracy", right)
    assert right > 0.95


def test_flat_trees_equal_plain_walk():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    trees = quality.train(x, y, trees=20, depth=3)
    for row, found in zip(x, trees.score(x), strict=True):
        total = trees.base
        for t in range(20):
            k = 0
            while k < 7:
                k = 2 * k + 1 + int(row[trees.feature[t, k]] > trees.threshold[t, k])
            total += trees.value[t, k - 7]
        assert abs(found - 1 / (1 + np.exp(-total))) < 1e-9
    assert np.mean((trees.score(x) > 0.5) == y) > 0.95


def test_odd_texts_and_no_labels(spark):
    texts = [None, "", " ", "\n\n", "x" * 50_000, "🙂", "a\x00b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    trees = quality.fit(df, none)
    assert {r.s for r in df.select(quality.score(F.col("text"), trees).alias("s")).collect()} == {0.5}
    one = spark.createDataFrame([(0, 1), (0, 1), (99, 0), (None, 1), (2, None)], "doc_id long, quality int")
    assert all(0 <= r.s <= 1 for r in df.select(quality.score(F.col("text"), quality.fit(df, one)).alias("s")).collect())
    assert df.limit(0).select(quality.score(F.col("text"), trees)).isEmpty()
