"""Fetching API documents for a column of ids, as a distributed step.

Each distinct id is requested once per attempt on the executors (``mapInPandas``);
concurrency is bounded by the number of partitions.  Every attempt becomes one
row shaped like the recorded response tables: key, ``http_status`` (null when the
request raised), ``body``, ``error`` (the exception type only, so no URL or
credential reaches a row) and ``fetched_at``.  Transient answers (429, 5xx, no
response) are retried with exponential backoff up to ``retries`` times.

A plan that contains a fetch repeats the requests whenever it is executed, so
:func:`fetch_and_land` writes the responses once and returns them read back.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.casts import utc_date

Transport = Callable[[str, dict], tuple[int, str]]

TRANSIENT = {429, 500, 502, 503, 504}


class HttpTransport:
    """GET ``base_url + path`` with query parameters; returns (status, body text)."""

    def __init__(self, base_url: str, fixed_params: dict | None = None, timeout_s: float = 10.0):
        self.base_url = base_url.rstrip("/")
        self.fixed_params = dict(fixed_params or {})
        self.timeout_s = timeout_s

    def __call__(self, path: str, params: dict) -> tuple[int, str]:
        query = urllib.parse.urlencode({**self.fixed_params, **params})
        url = f"{self.base_url}/{path.lstrip('/')}" + (f"?{query}" if query else "")
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def response_schema(key: str) -> str:
    """Schema of fetched rows: key, attempt, status, body, error, fetch time."""
    return f"{key} bigint, attempt int, http_status int, body string, error string, fetched_at timestamp"


def fetch(
    ids: DataFrame,
    key: str,
    path_template: str,
    transport: Transport,
    params: dict | None = None,
    partitions: int = 32,
    retries: int = 2,
    backoff_s: float = 0.5,
) -> DataFrame:
    """One row per request attempt for every distinct id in ``ids[key]``."""
    query = dict(params or {})
    distinct = ids.select(F.col(key).cast("bigint").alias(key)).where(F.col(key).isNotNull()).distinct()
    # An explicit number keeps adaptive execution from merging a short id list into one task.
    distinct = distinct.repartition(partitions, key)

    def request_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch[key].tolist():
                for attempt in range(retries + 1):
                    status, body, error = None, None, None
                    try:
                        status, body = transport(path_template.format(id=int(value)), query)
                    except Exception as exc:  # the request raised: no response to record
                        error = type(exc).__name__
                    rows.append((int(value), attempt, status, body, error, dt.datetime.now(dt.timezone.utc)))
                    if status is not None and status not in TRANSIENT:
                        break
                    if attempt < retries:
                        time.sleep(backoff_s * (2 ** attempt))
            out = pd.DataFrame(rows, columns=[key, "attempt", "http_status", "body", "error", "fetched_at"])
            out["fetched_at"] = pd.to_datetime(out["fetched_at"], utc=True)
            yield out.astype({"attempt": "int32", "http_status": "Int32"})

    return distinct.mapInPandas(request_all, response_schema(key))


def fetch_and_land(responses: DataFrame, path: str, ingest_date: dt.date | None = None, batch: str | None = None) -> DataFrame:
    """Write fetched responses once, by landing date and batch, and return all that has landed at ``path``.

    Each call is a batch of its own, so several landings on one day add up.  A caller
    that may repeat a landing names its ``batch``; the repeat then replaces it.
    """
    day = F.lit(ingest_date) if ingest_date else utc_date("fetched_at")
    responses.withColumn("ingest_date", day).withColumn("batch", F.lit(f"b-{batch or uuid.uuid4().hex}")).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date", "batch").parquet(path)
    spark = responses.sparkSession
    return spark.read.parquet(path).drop("batch").withColumn("ingest_date", F.col("ingest_date").cast("date"))
