"""Fetching whole filmographies: the credits of persons, then the details of every film they list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.documents import parse_person_credits
from cinelake.session import scratch_folder
from cinelake.sources import requests, tables
from cinelake.sources.lake import Lake


def fetch_films(lake: Lake, persons: DataFrame, ask_credits: requests.Ask, ask_details: requests.Ask, batch_keys: int = requests.BATCH_KEYS) -> DataFrame:
    """Request the credits of ``persons`` (person_id) and the details of all credited films, as far as ``lake`` lacks them.

    Returns one row per credited film: movie_id, n_credits (cast entries with it, repeats counted), n_requests
    (answers received), accepted and the accepted body.  A run that stopped goes on with the open requests.
    """
    credits = requests.request(lake, "person_credits", persons, ask_credits, batch_keys).where("reason = 'ok'")
    cast = credits.select(F.explode(parse_person_credits("body").getField("cast").getField("id")).alias("movie_id"))
    films = cast.where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_credits"))
    details = requests.request(lake, "details", films, ask_details, batch_keys)
    accepted = F.col("reason") == "ok"
    outcome = details.groupBy(F.col("key").alias("movie_id")).agg(
        F.count("reason").alias("n_requests"), F.coalesce(F.bool_or(accepted), F.lit(False)).alias("accepted"), F.max(F.when(accepted, F.col("body"))).alias("body")
    )
    return films.join(outcome, "movie_id").select("movie_id", "n_credits", "n_requests", "accepted", "body")


def fetch_filmographies(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Whole fetch run over recorded responses, which answer in place of the API.

    Answers are kept in a lake at ``root`` (default: a new one), accepted bodies and rejected requests with their reason.
    """
    persons, details = tables.person_credit_responses(spark, input_dir), tables.detail_responses(spark, input_dir)
    lake = Lake(spark, root or scratch_folder(spark, "filmographies"))
    return fetch_films(lake, persons.select("person_id"), requests.from_recorded(persons, "person_id"), requests.from_recorded(details, "movie_id"))
