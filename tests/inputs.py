"""Small input folders built by the tests (all names, titles and bodies are made up)."""

from __future__ import annotations

import datetime as dt
import json
import os

from cinelake import schemas

RESPONSE_COLUMNS = "http_status int, body string, error string, fetched_at timestamp, ingest_date date"


def export_row(**fields) -> tuple:
    return tuple(fields.get(c) for c in schemas.FILM_EXPORT_COLUMNS)


def write_input(spark, folder: str, films=(), details=(), persons=(), pages=(), series=()) -> str:
    os.makedirs(folder, exist_ok=True)
    film_schema = ", ".join(f"{c} string" for c in schemas.FILM_EXPORT_COLUMNS)
    series_schema = ", ".join(f"{c} string" for c in schemas.SERIES_EXPORT_COLUMNS)
    spark.createDataFrame(list(films), film_schema).write.mode("overwrite").parquet(f"{folder}/film_credits_csv.parquet")
    spark.createDataFrame(list(series), series_schema).write.mode("overwrite").parquet(f"{folder}/series_credits_csv.parquet")
    for name, key, rows in [
        ("movie_detail_responses", "movie_id", details),
        ("person_credit_responses", "person_id", persons),
        ("top_rated_responses", "page", pages),
    ]:
        spark.createDataFrame(list(rows), f"{key} bigint, {RESPONSE_COLUMNS}").write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def response(key: int, body, status: int | None = 200, at: str = "2023-11-02 10:00:00", day: str | None = None,
             error: str | None = None) -> tuple:
    fetched = dt.datetime.fromisoformat(at)
    ingest = dt.date.fromisoformat(day) if day else fetched.date()
    text = body if isinstance(body, str) or body is None else json.dumps(body, ensure_ascii=False)
    return (key, status, text, error, fetched, ingest)
