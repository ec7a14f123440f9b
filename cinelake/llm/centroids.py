"""Clusters of vectors around centroids, in exact integers, with most distances ruled out cheaply.

Vectors are stored once as integers, with their coordinates along the directions of
greatest variance and the length of what these leave out.  The distance between two vectors'
coordinates, with the difference of their remaining lengths as one more, is at most
their true distance.  So only centroids whose bound is no greater than a distance already found
have to be compared in all components.  Every comparison that decides is made in
integers, so results do not depend on partitions, order or rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.frames import materialise

#: Stored coordinates per vector, and vectors compared at once.
DIRECTIONS, BLOCK = 12, 8_192
#: Components are held within this bound, so that squared distances fit 64 bits.
MOST = 1 << 27


@dataclass
class Clusters:
    """``members``: vec_id, cluster and squared distance, one row per vector; ``centroids``: integer components by cluster number."""

    members: DataFrame
    centroids: np.ndarray

    def digests(self) -> list[str]:
        """SHA-256 of each centroid's components, written as decimal numbers with commas between."""
        return [sha256(",".join(map(str, c)).encode()).hexdigest() for c in self.centroids.tolist()]


def usable(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Vectors (vec_id, embedding) of ``size`` components, none null or not finite, as ``floor(scale * x)``."""
    whole = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(whole, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is greater than any number
    bound = lambda x: F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), F.floor(x * scale).cast("double")))
    rows = vectors.where((F.size("embedding") == size) & finite)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(whole, lambda x: bound(x).cast("int")).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of arrays of equal length as rows of numbers."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def principal_directions(vectors: DataFrame, size: int) -> np.ndarray:
    """Directions of greatest variance, as columns, from the products of all components over all vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                x = matrix(batch.column(0).slice(at, BLOCK)).astype(float)
                x = np.hstack([x, np.ones((len(x), 1))])
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1)), pa.array(total.tolist())], ["row", "products"])

    parts = vectors.select("x").mapInArrow(products, "row long, products array<double>").select("row", F.posexplode("products").alias("column", "value"))
    total = np.zeros((size + 1, size + 1))
    for r in parts.groupBy("row", "column").agg(F.sum("value").alias("value")).collect():  # one number per pair of components
        total[r["row"], r["column"]] = r["value"]
    count, sums = max(1.0, total[-1, -1]), total[-1, :-1]
    return np.linalg.eigh(total[:-1, :-1] - np.outer(sums, sums) / count)[1][:, ::-1][:, :DIRECTIONS]


def outline(x: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Coordinates along the directions, and the length of the rest."""
    x = x.astype(float)
    leading = x @ directions
    rest = np.sqrt(np.maximum((x**2).sum(axis=1) - (leading**2).sum(axis=1), 0))
    return np.hstack([leading, rest[:, None]])


def with_outlines(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            found = outline(matrix(batch.column("x")), directions)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))], ["vec_id", "x", "outline"])

    return vectors.mapInArrow(run, "vec_id long, x array<int>, outline array<double>")


def nearest(x: np.ndarray, outlines: np.ndarray, centroids: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one of equals, and its squared distance."""
    distance = lambda rows, number: ((x[rows] - centroids[number]) ** 2).sum(axis=1)
    of_centroids = outline(centroids, directions)
    # |a - b|**2 = |a|**2 - 2ab + |b|**2; what rounding can add is taken off, so the bound never exceeds the distance.
    squares, others = (outlines**2).sum(axis=1)[:, None], (of_centroids**2).sum(axis=1)
    bound = squares - 2 * outlines @ of_centroids.T + others - 1e-9 * (squares + others) - 1e-6
    every = np.arange(len(x))
    number = bound.argmin(axis=1)
    least = distance(every, number)
    bound[every, number] = np.inf
    rows, others = np.nonzero(bound <= least[:, None])
    found = distance(rows, others)
    # Later entries win, so the best candidate of a vector stands last.
    order = np.lexsort((-others, -found, rows))
    rows, others, found = rows[order], others[order], found[order]
    last = np.append(rows[1:] != rows[:-1], True)[: len(rows)]
    rows, others, found = rows[last], others[last], found[last]
    better = (found < least[rows]) | ((found == least[rows]) & (others < number[rows]))
    number[rows[better]], least[rows[better]] = others[better], found[better]
    return number, least


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, directions: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            x = matrix(part.column("x")).astype(np.int64)
            yield part.column("vec_id"), x, *nearest(x, matrix(part.column("outline")), centroids, directions)


def moved(vectors: DataFrame, centroids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Each centroid at the componentwise floor of its vectors' mean; those without vectors stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, x, number, _ in assigned(batches, centroids, directions):
            np.add.at(total, number, x)
            count += np.bincount(number, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(sums, "cluster long, n long, sums array<long>").where("n > 0")
    exact = F.sum(F.col("value").cast("decimal(20,0)")).alias("value")
    places = parts.select("cluster", "n", F.posexplode("sums").alias("place", "value")).groupBy("cluster", "place")
    out = centroids.copy()
    for r in places.agg(F.sum("n").alias("n"), exact).collect():  # one number per centroid and component
        out[r["cluster"], r["place"]] = int(r["value"]) // r["n"]
    return out


def cluster(vectors: DataFrame, size: int, count: int, rounds: int, scale: int = 64) -> Clusters:
    """Cluster ``vectors`` (vec_id, embedding) of ``size`` components around ``count`` centroids.

    Components become ``floor(scale * x)``, within 2**27 either way.  Vectors that are null, of another
    size or have a component that is null or not finite are left out.  The first centroids are the vectors
    with the smallest SHA-256 of ``1:<vec_id>`` (a null id is empty text, rows of one id stand by their
    components), in that order; with fewer vectors there are fewer centroids.  In each round all
    vectors go to the nearest centroid, the smaller number among equals, and each centroid moves
    to the floor of their mean.  ``members`` comes from a last assignment.
    """
    rows = materialise(usable(vectors, size, scale), "vectors")
    place = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r.x for r in rows.orderBy(place, "x").limit(count).collect()]
    centroids = np.array(first, np.int64).reshape(-1, size)
    directions = principal_directions(rows, size)
    rows = materialise(with_outlines(rows, directions), "vector-outlines")
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(rows, centroids, directions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, distance in assigned(batches, centroids, directions):
            yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return Clusters(materialise(rows.mapInArrow(run, "vec_id long, cluster int, distance long"), "vector-clusters"), centroids)
