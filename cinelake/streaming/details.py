"""Stream landed film-detail responses into trusted API film rows and a rejects table.

Two file-sink queries read the same landing folder: one appends kept films to
``api_movies`` partitioned by ingest date, the other appends rejected requests.
The file sink records committed files in its own log, so a batch replayed after
a restart is written once, and readers of the output folders see only committed
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake import schemas
from cinelake.operators.trusted import api_movies, released_rows
from cinelake.sources.responses import rejected
from cinelake.streaming.sources import response_stream, trigger_options


def start(
    spark: SparkSession,
    landing_dir: str,
    output_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the trusted and rejects queries; returns them so callers can wait or stop."""
    stream = response_stream(spark, landing_dir, "movie_id", max_files_per_trigger)
    trusted = api_movies(released_rows(stream))
    rejects = rejected(stream, "movie_id", "details")
    trigger = trigger_options(available_now)
    q_trusted = (
        trusted.writeStream.format("parquet")
        .queryName("trusted_api_movies")
        .option("path", f"{output_root}/trusted/api_movies")
        .option("checkpointLocation", f"{checkpoint_root}/trusted_api_movies")
        .partitionBy("ingest_date")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    q_rejects = (
        rejects.writeStream.format("parquet")
        .queryName("detail_rejects")
        .option("path", f"{output_root}/raw/detail_rejects")
        .option("checkpointLocation", f"{checkpoint_root}/detail_rejects")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    return [q_trusted, q_rejects]


def read_trusted(spark: SparkSession, output_root: str) -> DataFrame:
    """Committed trusted rows written by the stream."""
    df = spark.read.parquet(f"{output_root}/trusted/api_movies")
    return df.select(*schemas.API_MOVIE_COLUMNS, F.col("ingest_date").cast("date").alias("ingest_date"))


def read_rejects(spark: SparkSession, output_root: str) -> DataFrame:
    """Committed rejected requests written by the stream."""
    return spark.read.parquet(f"{output_root}/raw/detail_rejects")
