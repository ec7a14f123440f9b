"""Audits of the recorded API responses: late landings, retries, value drift and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.casts import utc_date
from cinelake.functions.documents import parse_detail
from cinelake.sources.responses import accepted, classify


def late_arrivals(responses: DataFrame, source: str) -> DataFrame:
    """Per landing date: rows, rows landed after their UTC fetch day, and the largest delay in days."""
    delay = F.datediff("ingest_date", utc_date("fetched_at"))
    return (
        responses.select("ingest_date", delay.alias("delay"))
        .groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay") > 0).alias("n_late"),
            F.coalesce(F.max(F.when(F.col("delay") > 0, F.col("delay"))), F.lit(0)).cast("int").alias("max_delay_days"),
        )
        .select(F.lit(source).alias("source"), "ingest_date", "n_rows", "n_late", "max_delay_days")
    )


def _earliest_reason_and_recovery(responses: DataFrame, key: str) -> DataFrame:
    """Per key: the reason of its earliest row (ties to the reason sorting last) and whether any row was accepted."""
    return (
        classify(responses)
        .groupBy(key)
        .agg(
            F.max(F.struct(-F.unix_micros("fetched_at"), F.col("reason"))).getField("reason").alias("first_reason"),
            F.max(F.col("accepted").cast("int")).alias("any_accepted"),
        )
    )


def retry_outcomes(responses: DataFrame, key: str, source: str) -> DataFrame:
    """Keys whose first request failed, by first reason: recovered later or still failing."""
    per_key = _earliest_reason_and_recovery(responses, key).where(F.col("first_reason") != "ok")
    return per_key.groupBy("first_reason").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("any_accepted").cast("bigint").alias("n_recovered"),
        F.count_if(F.col("any_accepted") == 0).alias("n_unrecovered"),
    ).select(F.lit(source).alias("source"), "first_reason", "n_keys", "n_recovered", "n_unrecovered")


def value_drift(detail_responses: DataFrame) -> DataFrame:
    """Films fetched at two or more distinct times: change of popularity and votes, first to latest.

    Rows are ordered by fetch time; among rows fetched at the same instant the body
    that sorts last is taken, for the first document as for the latest.
    """
    rows = accepted(detail_responses).withColumn("doc", parse_detail("body")).select(
        "movie_id", "fetched_at", "body", "doc.popularity", "doc.vote_count"
    )
    per_film = rows.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_accepted"),
        F.max(F.struct(-F.unix_micros("fetched_at"), "body", "fetched_at", "popularity", "vote_count")).alias("first"),
        F.max(F.struct("fetched_at", "body", "popularity", "vote_count")).alias("last"),
    )
    return per_film.where(F.col("first.fetched_at") != F.col("last.fetched_at")).select(
        "movie_id",
        "n_accepted",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        (F.col("last.popularity") - F.col("first.popularity")).alias("popularity_change"),
        (F.col("last.vote_count") - F.col("first.vote_count")).alias("vote_count_change"),
    )


def detail_request_stats(detail_responses: DataFrame) -> DataFrame:
    """Per requested film id: requests, whether any was accepted, and the reason of the latest row."""
    return (
        classify(detail_responses)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.max(F.col("accepted").cast("int")).alias("any_accepted"),
            F.max(F.struct("fetched_at", "reason")).getField("reason").alias("last_reason"),
        )
    )


def unresolved_cast_ids(cast: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Credited film ids without any accepted detail response, with how they were last answered."""
    credited = cast.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count_distinct("person_id").alias("n_persons")
    )
    stats = detail_request_stats(detail_responses)
    return (
        credited.join(stats, "movie_id", "left")
        .where(F.coalesce(F.col("any_accepted"), F.lit(0)) == 0)
        .select(
            "movie_id",
            "n_persons",
            F.coalesce(F.col("n_requests"), F.lit(0)).cast("bigint").alias("n_requests"),
            "last_reason",
        )
    )


def person_popularity(cast: DataFrame, latest_details: DataFrame) -> DataFrame:
    """Per person: distinct cast ids, ids with a document, released ones, and their popularity summary."""
    ids = cast.where(F.col("movie_id").isNotNull()).select("person_id", "movie_id").distinct()
    docs = latest_details.select(
        "movie_id", F.lit(True).alias("_found"), (F.col("status") == "Released").alias("_released"), "popularity"
    )
    joined = ids.join(docs, "movie_id", "left")
    released_pop = F.when(F.col("_released"), F.col("popularity"))
    return joined.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_cast"),
        F.count_if(F.col("_found")).alias("n_found"),
        F.count_if(F.col("_released")).alias("n_released"),
        F.sum(released_pop).cast("double").alias("total_popularity"),
        F.avg(released_pop).alias("avg_popularity"),
        F.max(released_pop).cast("double").alias("max_popularity"),
    )


def genre_name_conflicts(detail_responses: DataFrame) -> DataFrame:
    """Genre ids seen with two or more names in accepted documents (any status).

    Per name the distinct films are counted first; only the short list of names
    of one id is then gathered, sorted, with the film counts aligned to it.
    """
    doc = parse_detail("body")
    elements = accepted(detail_responses).select(
        doc.getField("imdb_id").alias("imdb_id"), F.explode(doc.getField("genres")).alias("g")
    ).where(F.col("g.id").isNotNull() & F.col("g.name").isNotNull())
    per_name = elements.groupBy(F.col("g.id").alias("genero_id"), F.col("g.name").alias("name")).agg(
        F.count_distinct("imdb_id").alias("n_films")
    )
    per_id = per_name.groupBy("genero_id").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.sort_array(F.collect_list(F.struct("name", "n_films"))).alias("entries"),
    )
    return per_id.where(F.col("n_names") >= 2).select(
        "genero_id",
        "n_names",
        F.transform("entries", lambda e: e.getField("name")).alias("names"),
        F.transform("entries", lambda e: e.getField("n_films")).alias("n_films_per_name"),
    )


def refetch_plan(cast: DataFrame, detail_responses: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Film ids whose details should be requested (again), with the reason.

    Candidates are every credited film id and every requested film id.  An id is
    due when it was never requested, never accepted, or its latest accepted
    document was fetched more than ``max_age_days`` before the newest fetch in the
    table.  That reference time comes from the data (one scalar), so reruns agree.
    """
    as_of = detail_responses.agg(F.max("fetched_at")).first()[0]
    stats = classify(detail_responses).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.max(F.when(F.col("accepted"), F.col("fetched_at"))).alias("last_accepted_at"),
    )
    ids = cast.select("movie_id").union(detail_responses.select("movie_id")).where(F.col("movie_id").isNotNull()).distinct()
    reason = F.when(F.col("n_requests").isNull(), F.lit("never_requested")).when(
        F.col("last_accepted_at").isNull(), F.lit("never_accepted")
    )
    if as_of is not None:
        cutoff = F.lit(as_of) - F.make_dt_interval(days=F.lit(max_age_days))
        reason = reason.when(F.col("last_accepted_at") < cutoff, F.lit("stale"))
    return (
        ids.join(stats, "movie_id", "left")
        .select(
            "movie_id",
            reason.alias("reason"),
            F.coalesce(F.col("n_requests"), F.lit(0)).cast("bigint").alias("n_requests"),
            "last_accepted_at",
        )
        .where(F.col("reason").isNotNull())
    )
