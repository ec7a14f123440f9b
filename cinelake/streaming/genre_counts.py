"""Running count of distinct released films per API genre as detail responses stream in.

Film-genre pairs are de-duplicated in the state store, so repeated responses and
late rows never count a film twice; the per-genre counts are a stateful
aggregate in update mode.  Each batch writes only the genres whose count changed,
to a folder named by its batch id, so a replayed batch rewrites the same folder;
a genre's current count is its row in the highest batch that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators.refined import genre_pairs
from cinelake.operators.trusted import released_rows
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
    """Start the genre-count stream; returns the query so callers can wait or stop."""
    stream = response_stream(spark, landing_dir, "movie_id", max_files_per_trigger)
    pairs = (
        genre_pairs(released_rows(stream))
        .where(F.col("genero_id").isNotNull())
        .select("genero_id", "imdb_id")
        .dropDuplicates(["genero_id", "imdb_id"])
    )
    counts = pairs.groupBy("genero_id").agg(F.count(F.lit(1)).alias("n_movies"))
    out = f"{output_root}/genre_film_counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(batch, out, batch_id, _current)

    return (
        counts.writeStream.outputMode("update")
        .queryName("genre_film_counts")
        .option("checkpointLocation", f"{checkpoint_root}/genre_film_counts")
        .foreachBatch(write_batch)
        .trigger(**trigger_options(available_now))
        .start()
    )


def read_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Current count per genre: the row of the latest batch that updated it."""
    return _current(batches.read_batches(spark, f"{output_root}/genre_film_counts")).select("genero_id", "n_movies")


def _current(rows: DataFrame) -> DataFrame:
    """Each genre's row of its latest batch."""
    return rows.groupBy("genero_id").agg(
        F.max_by("n_movies", "batch_id").cast("bigint").alias("n_movies"), F.max("batch_id").alias("batch_id")
    )
