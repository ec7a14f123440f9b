"""Continuously maintained cast film ids of each person's latest accepted credits document.

A stateful aggregate keeps, per person, the latest accepted response (by fetch
time, ties to the body that sorts last), so an older response arriving late
never wins.  In update mode each batch emits the persons it touched; their cast
rows are written to a folder named by the batch id (a replay rewrites the same
folder).  A person's current rows are those of the highest batch that holds the
person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions.documents import parse_person_credits
from cinelake.sources.responses import accepted
from cinelake.streaming import batches
from cinelake.streaming.sources import response_stream, trigger_options


def start(
    spark: SparkSession,
    landing_dir: str,
    output_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the person-credits stream; returns the query so callers can wait or stop."""
    stream = response_stream(spark, landing_dir, "person_id", max_files_per_trigger)
    latest = accepted(stream).groupBy("person_id").agg(F.max(F.struct("fetched_at", "body")).alias("latest"))
    out = f"{output_root}/person_cast_rows"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "person_id",
            F.posexplode_outer(parse_person_credits("latest.body").getField("cast")).alias("pos", "c"),
        ).select(
            "person_id",
            F.col("pos").cast("int").alias("cast_position"),
            F.col("c.id").alias("movie_id"),
            F.col("c.character").alias("character"),
        )
        batches.write_batch(rows, out, batch_id, _current)

    return (
        latest.writeStream.outputMode("update")
        .queryName("person_cast_ids")
        .option("checkpointLocation", f"{checkpoint_root}/person_cast_ids")
        .foreachBatch(write_batch)
        .trigger(**trigger_options(available_now))
        .start()
    )


def read_cast_ids(spark: SparkSession, output_root: str) -> DataFrame:
    """Current cast rows: for each person, the rows of the latest batch that emitted the person."""
    rows = _current(batches.read_batches(spark, f"{output_root}/person_cast_rows"))
    return rows.where(F.col("cast_position").isNotNull()).select("person_id", "cast_position", "movie_id", "character")


def _current(rows: DataFrame) -> DataFrame:
    """Each person's rows of the latest batch that holds the person."""
    return rows.join(rows.groupBy("person_id").agg(F.max("batch_id").alias("batch_id")), ["person_id", "batch_id"])
