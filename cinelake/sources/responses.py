"""Recorded API responses: accepted versus rejected, and the latest accepted document per key.

A response is *accepted* when its HTTP status is 200 and its body parses as one
JSON object.  Everything else is rejected with a reason; nothing is retried and a
later success never changes an earlier row's outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.documents import is_json_object


def reason_col(status: str = "http_status", body: str = "body") -> Column:
    """'ok', 'no_response', 'http_<status>' or 'bad_json'."""
    s = F.col(status)
    return (
        F.when(s.isNull(), F.lit("no_response"))
        .when(s != 200, F.concat(F.lit("http_"), s.cast("string")))
        .when(~is_json_object(body), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )


def classify(responses: DataFrame) -> DataFrame:
    """Adds ``reason`` and ``accepted`` to every response row."""
    return responses.withColumn("reason", reason_col()).withColumn("accepted", F.col("reason") == "ok")


def accepted(responses: DataFrame) -> DataFrame:
    """Only the accepted rows, repeats kept; the status filter reaches the scan."""
    return classify(responses.where(F.col("http_status") == 200)).where(F.col("accepted")).drop("reason", "accepted")


def split_fetch_failures(responses: DataFrame, key: str = "movie_id") -> DataFrame:
    """Per request row: key, status, fetch time, landing date, accepted flag and reason."""
    return classify(responses).select(key, "http_status", "fetched_at", "ingest_date", "accepted", "reason")


def rejected(responses: DataFrame, key: str, source: str) -> DataFrame:
    """Rejected requests for a rejects table; the body, which may echo a request URL, is not kept."""
    return (
        classify(responses)
        .where(~F.col("accepted"))
        .select(
            F.lit(source).alias("source"),
            F.col(key).alias("key"),
            "http_status",
            "error",
            "reason",
            "fetched_at",
            "ingest_date",
        )
    )


def latest_accepted(responses: DataFrame, key: str) -> DataFrame:
    """Newest accepted response per key: latest ``fetched_at``, ties to the body that sorts last.

    A max over a struct is a hash-partitioned aggregate with a map-side partial
    step, so a key with very many responses is reduced before the shuffle.
    """
    return (
        accepted(responses)
        .groupBy(key)
        .agg(
            F.max(F.struct("fetched_at", "body", "ingest_date")).alias("latest"),
            F.count(F.lit(1)).alias("n_accepted"),
        )
        .select(key, "latest.fetched_at", "latest.body", "latest.ingest_date", "n_accepted")
    )
