"""Sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from cinelake.llm import fingerprints as fp


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_short_texts_are_exact(spark):
    pairs = [("a b c d e f", "a b c d e g"), ("A  b\nc d e f", "a b c d e f"), (None, ""), ("x", "x"), ("x", None), ("a b", "a b c"), (" ", "y")]
    df = spark.createDataFrame(pairs, "a string, b string").select("*", fp.sketch(F.col("a")).alias("x"), fp.sketch(F.col("b")).alias("y"))
    for r in df.select("*", fp.resemblance(F.col("x"), F.col("y")).alias("r"), fp.containment(F.col("x"), F.col("y")).alias("c")).collect():
        x, y = shingles(r.a), shingles(r.b)
        assert len(r.x) == len(x)
        assert r.r == pytest.approx(len(x & y) / len(x | y) if x | y else 1)
        assert r.c == pytest.approx(len(x & y) / len(x) if x else 1)


def test_long_texts_are_close(spark):
    rng = random.Random(1)  # made-up words
    words = [f"w{rng.randrange(10**6)}" for _ in range(9_000)]
    a, b = " ".join(words[:6_000]), " ".join(words[2_000:])
    df = spark.createDataFrame([(a, b)], "a string, b string").select("*", fp.sketch(F.col("a")).alias("x"), fp.sketch(F.col("b")).alias("y"))
    r = df.select(fp.resemblance(F.col("x"), F.col("y")), fp.containment(F.col("x"), F.col("y")), fp.distinct_shingles(F.col("x"))).first()
    x, y = shingles(a), shingles(b)
    assert r[0] == pytest.approx(len(x & y) / len(x | y), abs=0.15)
    assert r[1] == pytest.approx(len(x & y) / len(x), abs=0.2)
    assert r[2] == pytest.approx(len(x), rel=0.3)


def test_groups_merge(spark):
    texts = [("g", "a b c d e f g h"), ("g", "e f g h i j k"), ("h", "x y"), ("h", None)]
    df = spark.createDataFrame(texts, "g string, t string").select("g", fp.sketch(F.col("t"), 4).alias("s"))
    found = {r.g: r.s for r in fp.merge_groups(df, ["g"], "s", 4).collect()}
    rows = {}
    for r in df.collect():
        rows.setdefault(r.g, set()).update(r.s)
    assert found == {g: sorted(s)[:4] for g, s in rows.items()}
