"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.sources.lake import materialise

__all__ = ["WHITE_SPACE", "bounded_sample", "free_name", "let", "materialise", "slices"]

#: The white space that separates words, as a regular expression class.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few long texts are Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def bounded_sample(df: DataFrame, rows: int, count: int, *key: str) -> DataFrame:
    """At most ``rows`` of the ``count`` rows of ``df``, those of the smallest hash of ``key``; reruns agree.

    A threshold on the hash first leaves about twice as many as asked for, so what
    tasks send on is bounded for the whole table, not for each task.
    """
    place, span = F.xxhash64(*key), 1 << 30
    most = span if count <= 2 * rows else 2 * rows * span // count
    return df.where(F.pmod(place, F.lit(span)) < most).orderBy(place, *key).limit(rows)
