"""Results that a stream writes batch by batch, with snapshots that keep reads short.

Each micro-batch has a folder named by its batch id, so a replay rewrites its own
folder.  A snapshot holds the current rows up to a batch; readers take the newest
snapshot and only the batches behind it.  Old batches stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches between two snapshots.
SNAPSHOT_EVERY = 100


def write_batch(rows: DataFrame, path: str, batch_id: int, current: Callable[[DataFrame], DataFrame],
                every: int = SNAPSHOT_EVERY) -> None:
    """Write one batch, and after every ``every`` batches a snapshot of the rows that ``current`` keeps."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    if (batch_id + 1) % every == 0:
        kept = current(read_batches(rows.sparkSession, path, before=batch_id))
        kept.write.mode("overwrite").parquet(f"{path}.snapshots/through={batch_id}")


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Rows with their ``batch_id``: the newest snapshot (older than ``before``) and the batches behind it."""
    batches = spark.read.parquet(path)
    try:
        snapshots = spark.read.parquet(f"{path}.snapshots")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return batches
    # Only partition values are read to find the newest snapshot.
    complete = snapshots if before is None else snapshots.where(F.col("through") < before)
    newest = complete.agg(F.max("through")).first()[0]
    if newest is None:
        return batches
    return snapshots.where(F.col("through") == newest).drop("through").unionByName(batches.where(F.col("batch_id") > newest))
