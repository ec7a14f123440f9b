"""Quality reports on the export and audits of the recorded API responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cinelake import schemas
from cinelake.operators import fetch_audit, quality
from cinelake.operators.credits import cast_ids
from cinelake.plans.trusted_zone import latest_detail_per_movie
from cinelake.sources import tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _response_sources(spark: SparkSession, input_dir: str) -> list[tuple[str, str, DataFrame]]:
    return [
        (source, key, tables.read_table(spark, input_dir, table))
        for source, (table, key) in schemas.RESPONSE_SOURCES.items()
    ]


def csv_validation_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per checked numeric column of the export: null, unknown, valid, truncated and bad values."""
    return quality.validation_report(tables.film_export(spark, input_dir))


def csv_duplicate_credits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export rows occurring more than once, with their number of copies."""
    return quality.duplicate_rows(tables.film_export(spark, input_dir), schemas.FILM_EXPORT_COLUMNS)


def artist_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Names spelled several ways that differ only in case, outer white space or Unicode form."""
    return quality.name_variants(tables.film_export(spark, input_dir))


def late_arrivals_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per response source and landing date, responses that landed after their fetch day."""
    return _union([fetch_audit.late_arrivals(df, source) for source, _, df in _response_sources(spark, input_dir)])


def fetch_retry_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per source and first failure reason: keys later recovered and keys still failing."""
    return _union([fetch_audit.retry_outcomes(df, key, source) for source, key, df in _response_sources(spark, input_dir)])


def refetch_value_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Films fetched more than once: popularity and vote changes between first and latest document."""
    return fetch_audit.value_drift(tables.detail_responses(spark, input_dir))


def unresolved_cast_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Credited film ids whose details were never fetched successfully."""
    cast = cast_ids(tables.person_credit_responses(spark, input_dir))
    return fetch_audit.unresolved_cast_ids(cast, tables.detail_responses(spark, input_dir))


def person_popularity_all(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per person with accepted credits: popularity of their credited, released films."""
    cast = cast_ids(tables.person_credit_responses(spark, input_dir))
    return fetch_audit.person_popularity(cast, latest_detail_per_movie(spark, input_dir))


def genre_name_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """API genre ids carrying more than one name across accepted documents."""
    return fetch_audit.genre_name_conflicts(tables.detail_responses(spark, input_dir))


def refetch_plan(spark: SparkSession, input_dir: str, max_age_days: int = 30) -> DataFrame:
    """Film ids due for a detail request: never requested, never accepted, or stale."""
    cast = cast_ids(tables.person_credit_responses(spark, input_dir))
    return fetch_audit.refetch_plan(cast, tables.detail_responses(spark, input_dir), max_age_days)
