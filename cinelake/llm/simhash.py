"""Near duplicates by SimHash, found with vantage-point trees.

A tree parts fingerprints by their Hamming distance to a vantage point: those
within a radius go inside, the others outside.  By the triangle inequality two
linked fingerprints can only be parted if one lies within the link distance
outside the radius; such points also go inside as guests, so every pair meets in
some leaf.  The upper levels are grown on a bounded sample and deal all
fingerprints out to shards; each shard goes on splitting by itself and compares
all points only within small leaves.  A leaf answers with one link per point to
the group's smallest point there, never with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.frames import bounded_sample, free_name, materialise

SHINGLE_WORDS, MOST_BITS = 3, 3
#: Distinct fingerprints that the upper tree is grown on, and about how many points a shard gets.
SAMPLE_POINTS, SHARD_POINTS = 50_000, 32_768
LEAF_POINTS = 1_024


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of all shingles, repeats included, of a text in small ASCII letters; 0 without words."""
    from xxhash import xxh64_intdigest

    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    end = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    begin, end = (end - [len(p) + 1 for p in parts]).tolist(), (end - 1).tolist()
    spans = zip(begin, end[words - 1 :], strict=False) if len(parts) >= words else [(0, len(joined))]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.dtype("<u8"))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        votes += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` as a signed 64-bit integer with the same bits."""

    @F.pandas_udf("long")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return apply(text)


def best_split(points: np.ndarray, bits: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius under which the two sides, guests included, stay smallest; None if none helps."""
    rng = np.random.default_rng(len(points))
    seen = points if len(points) <= 2_048 else rng.choice(points, 2_048, replace=False)
    best, out = 0.9 * len(seen) ** 2, None
    for vantage in rng.choice(seen, 12):
        within = np.bincount(np.bitwise_count(seen ^ vantage), minlength=65 + bits).cumsum()
        inside, outside = within[bits : 65 + bits], len(seen) - within[:65]
        cost = inside.astype(float) ** 2 + outside.astype(float) ** 2
        if cost.min() < best:
            best, out = cost.min(), (vantage, int(cost.argmin()))
    return out


def sides(points: np.ndarray, split: tuple[np.uint64, int], bits: int) -> tuple[np.ndarray, np.ndarray]:
    distance = np.bitwise_count(points ^ split[0])
    return distance <= split[1] + bits, distance > split[1]


def grow(sample: np.ndarray, leaf: int, bits: int):
    """Nested (split, inside, outside), None for a leaf."""
    split = best_split(sample, bits) if len(sample) > leaf else None
    if split is None:
        return None
    inside, outside = sides(sample, split, bits)
    return split, grow(sample[inside], leaf, bits), grow(sample[outside], leaf, bits)


def deal(points: np.ndarray, tree, bits: int, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The shards of a tree, by number, with the points that go there."""
    if not len(points):
        return
    if tree is None:
        yield name, points
        return
    inside, outside = sides(points, tree[0], bits)
    yield from deal(points[inside], tree[1], bits, 2 * name)
    yield from deal(points[outside], tree[2], bits, 2 * name + 1)


def groups(points: np.ndarray, bits: int) -> np.ndarray:
    """For each distinct point the smallest point that links lead to."""
    order = np.argsort(points)
    points, label = points[order], np.arange(len(points))
    while True:
        new = label.copy()
        for at in range(0, len(points), 256):
            near = np.bitwise_count(points[at : at + 256, None] ^ points[None, :]) <= bits
            new[at : at + 256] = np.where(near, label[None, :], len(points)).min(axis=1)
        new = new[new]
        if (new == label).all():
            out = np.empty_like(points)
            out[order] = points[label]
            return out
        label = new


def links(points: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all pairs of distinct points within ``bits``, found in the leaves of a tree of their own."""
    split = best_split(points, bits) if len(points) > LEAF_POINTS else None
    if split is not None:
        for side in sides(points, split, bits):
            yield from links(points[side], bits)
        return
    root = groups(points, bits)
    if (root != points).any():
        yield points[root != points], root[root != points]


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """Groups of documents (doc_id, text) that links of at most ``bits`` differing bits join.

    Returns doc_id, ``digest`` (hash of the text, which tells rows of one id apart),
    fingerprint and component_id, the smallest doc_id of the group (null only if
    all its ids are null).  Null and wordless texts have fingerprint 0 and are
    linked like any other.  Other columns are ignored.
    """
    marked = materialise(
        documents.select("doc_id", F.xxhash64("text").alias("digest"), fingerprint_column(F.col("text"), words).alias("fingerprint")), "simhash"
    )
    points = materialise(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-points")
    count = points.count()
    sample = bounded_sample(points.select("fingerprint"), SAMPLE_POINTS, count, "fingerprint").toPandas()["fingerprint"]
    sample = np.array(sample, np.int64).view(np.uint64)
    tree = grow(sample, max(32, SHARD_POINTS * len(sample) // max(1, count)), bits)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, members in deal(batch["fingerprint"].to_numpy(np.int64).view(np.uint64), tree, bits):
                yield pd.DataFrame({"shard": shard, "point": members.view(np.int64)})

    def within_shard(batch: pd.DataFrame) -> pd.DataFrame:
        found = [*links(batch["point"].to_numpy(np.int64).view(np.uint64), bits)]
        a, b = (np.concatenate([np.zeros(0, np.uint64), *(f[k] for f in found)]).view(np.int64) for k in (0, 1))
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    shards = points.select("fingerprint").mapInPandas(to_shards, "shard long, point long")
    joined = connected_components(shards.groupBy("shard").applyInPandas(within_shard, "a long, b long"))
    roots = points.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_point"), "first", F.coalesce("component", "fingerprint").alias("_root")
    )
    smallest = roots.groupBy("_root").agg(F.min("first").alias("component_id"))
    named = roots.join(smallest, "_root").select("_point", "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("_point")).select("doc_id", "digest", "fingerprint", "component_id")


def keep_one(documents: DataFrame, found: DataFrame) -> DataFrame:
    """All columns of one document per group of :func:`near_duplicates`: that of the smallest doc_id, then digest.

    Of rows repeated with id and text, one stays.
    """
    group = F.struct(F.col("component_id").isNull(), F.coalesce("component_id", "fingerprint"))
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), "digest")
    kept = found.groupBy(group).agg(F.min(place).alias("kept")).select("kept.doc_id", "kept.digest").toDF("_doc", "_digest")
    digest, number = free_name(documents, "digest"), free_name(documents, "number")
    same = Window.partitionBy("doc_id", digest).orderBy(F.lit(0))
    rows = documents.withColumn(digest, F.xxhash64("text"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col(digest) == F.col("_digest")), "left_semi")
    return rows.withColumn(number, F.row_number().over(same)).where(F.col(number) == 1).drop(digest, number)
