"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the ascending array of the ``k`` smallest distinct hashes of a text's
shingles (runs of words, small letters).  Sketches of parts merge into the sketch of the
whole, and two sketches estimate resemblance and containment of their texts.
With fewer than ``k`` distinct shingles all figures are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.frames import WHITE_SPACE, let
from cinelake.operators.ranking import top_k_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """Sketch of a text.  Fewer words than a shingle has are one shingle; null and wordless texts have an empty sketch."""
    bare = F.btrim(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(" \t\n\x0b\x0c\r"))
    hashes = let(
        F.split(bare, WHITE_SPACE + "+"),
        lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, F.lit(words)))
        ),
    )
    return F.when(bare == "", F.array().cast("array<bigint>")).otherwise(F.slice(F.sort_array(F.array_distinct(hashes)), 1, k))


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_groups(sketches: DataFrame, group: list[str], column: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group.  Each task keeps at most ``k`` hashes of a group before they are shuffled."""
    hashes = sketches.select(*group, F.explode(column).alias("_hash")).distinct()
    least = top_k_per_group(hashes, group, [F.col("_hash")], k, "_rank")
    return least.groupBy(*group).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts (0 to 1); 1 if neither has any."""
    both = F.array_intersect(F.array_intersect(a, b), merged(a, b, k))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.size(both) / F.size(merged(a, b, k)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from how densely the ``k`` smallest hashes lie."""
    largest = F.element_at(a, -1).cast("double") / 2.0**64 + 0.5
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has (0 to 1); 1 if ``a`` has none."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The sketch as one string, equal for equal sketches."""
    return F.array_join(a.cast("array<string>"), " ")
