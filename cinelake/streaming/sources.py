"""Streaming reads of landed response tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def response_schema(key: str) -> T.StructType:
    """Schema of a recorded response table keyed by ``key``."""
    return T.StructType([
        T.StructField(key, T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ingest_date", T.DateType()),
    ])


def response_stream(spark: SparkSession, path: str, key: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Response rows from Parquet files landing under ``path``, oldest files first."""
    reader = spark.readStream.schema(response_schema(key)).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def trigger_options(available_now: bool, interval: str = "1 minute") -> dict:
    """``availableNow`` drains what has landed and stops; otherwise run every ``interval``."""
    return {"availableNow": True} if available_now else {"processingTime": interval}
