"""Ranking operators: top-k, top-k per group and a distributed dense index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import checkpoint_root


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded per-task heap (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k.

    The ``row_number() <= k`` filter lets Catalyst insert a partial group limit
    before the shuffle, so a group holding a large share of the rows sends at most
    ``k`` rows per map task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_index(values: DataFrame, column: str, index_col: str = "ID") -> DataFrame:
    """Number the distinct values of ``column`` 1..N in ascending code-point order.

    The values are range-partitioned and checkpointed, each partition numbers its
    own rows, and a prefix sum over the per-partition counts (one row per
    partition, so its size is bounded by the partition count) gives the offsets.
    No step gathers all values into one task.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    ranged = (
        values.select(column).distinct()
        .repartitionByRange(column)
        .sortWithinPartitions(column)
        .checkpoint(eager=True)
        .withColumn("_part", F.spark_partition_id())
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(column)))
    return local.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local")).cast("long").alias(index_col), column
    )
