"""Reading the input tables of a lake drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake import schemas


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One Parquet table of the input folder, e.g. ``film_credits_csv``."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def film_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """The film credit export, all fields text, columns selected by name."""
    return read_table(spark, input_dir, "film_credits_csv").select(*schemas.FILM_EXPORT_COLUMNS)


def series_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """The series credit export, all fields text, columns selected by name."""
    return read_table(spark, input_dir, "series_credits_csv").select(*schemas.SERIES_EXPORT_COLUMNS)


def detail_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recorded film-detail requests: movie_id, status, body, error, fetch time, landing date."""
    return read_table(spark, input_dir, "movie_detail_responses")


def person_credit_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recorded person-credits requests, keyed by person_id."""
    return read_table(spark, input_dir, "person_credit_responses")


def top_rated_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recorded top-rated listing pages, keyed by page."""
    return read_table(spark, input_dir, "top_rated_responses")
