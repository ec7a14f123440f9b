"""Jobs that explain and fill gaps in the film catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.casts import csv_double, csv_int, release_date
from cinelake.functions.documents import parse_detail, parse_top_rated
from cinelake.operators.credits import cast_ids
from cinelake.operators.quality import UNKNOWN
from cinelake.operators.regression import estimate_without_own
from cinelake.operators.trusted import api_documents, title_column
from cinelake.plans import upsert
from cinelake.plans.selection import catalogue_selection
from cinelake.sources import responses, tables
from cinelake.sources.lake import materialise

RECORD_COLUMNS = {
    "original_title": "string", "release_year": "int", "runtime": "bigint", "vote_average": "double",
    "vote_count": "bigint", "budget": "bigint", "revenue": "bigint",
}


def _known_text(text: Column) -> Column:
    return F.when((text != "") & (text != UNKNOWN), text)


def _from_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per film key and column, the newest known value of its released documents, and whether an older one gave it."""
    money = lambda c: F.when(F.col(f"doc.{c}") != 0, F.col(f"doc.{c}")).alias(c)
    documents = api_documents(tables.detail_responses(spark, input_dir)).where(
        (F.col("doc.status") == "Released") & (F.col("doc.imdb_id") != "")
    ).select(
        "doc.imdb_id", "fetched_at", "body", _known_text(F.col("doc.original_title")).alias("original_title"),
        F.year(release_date("doc.release_date")).alias("release_year"), "doc.runtime", "doc.vote_average", "doc.vote_count",
        money("budget"), money("revenue"),
    )
    # Bodies only order documents of one instant; their rank there stands in for them from here on.
    tie = F.rank().over(Window.partitionBy("imdb_id", "fetched_at").orderBy("body"))
    dated = documents.withColumn("at", F.struct("fetched_at", tie.alias("tie"))).drop("body", "fetched_at")
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("at", F.col(c).alias("value")))).alias(c) for c in RECORD_COLUMNS]
    films = dated.groupBy("imdb_id").agg(F.max("at").alias("first"), *newest)
    return films.select(
        "imdb_id", *(F.struct(F.col(f"{c}.value").alias("value"), (F.col(f"{c}.at") != F.col("first")).alias("older")).alias(c) for c in RECORD_COLUMNS)
    )


def _from_export(export: DataFrame) -> DataFrame:
    """Per film key and column, the known value on most export rows; ties take the smallest."""
    values = {
        "original_title": _known_text(F.col(title_column(export))), "release_year": csv_int("anoLancamento"),
        "runtime": csv_int("tempoMinutos"), "vote_average": csv_double("notaMedia"), "vote_count": csv_int("numeroVotos"),
    }
    typed = export.where(F.col("id") != "").select(F.col("id").alias("imdb_id"), *(v.alias(c) for c, v in values.items()))
    return typed.groupBy("imdb_id").agg(*(F.mode(c, True).alias(f"export_{c}") for c in values))


def complete_film_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every film of the catalogue with its gaps filled, and which columns were filled from where.

    A column takes the newest known value among the film's released documents, else the
    export's.  Null, empty text, ``\\N`` and money of 0 are unknown.  ``from_older`` and ``from_export``
    name the columns whose value is not from the newest document.
    """
    export = _from_export(tables.film_export(spark, input_dir))
    films = _from_documents(spark, input_dir).join(export, "imdb_id", "full")
    spare = {c: F.col(f"export_{c}") if f"export_{c}" in export.columns else F.lit(None) for c in RECORD_COLUMNS}
    named = lambda cases: F.array_sort(F.array_compact(F.array(*(F.when(case, F.lit(c)) for c, case in cases.items()))))
    return films.select(
        "imdb_id",
        *(F.coalesce(F.col(f"{c}.value"), spare[c]).cast(kind).alias(c) for c, kind in RECORD_COLUMNS.items()),
        named({c: F.col(f"{c}.older") for c in RECORD_COLUMNS}).alias("from_older"),
        named({c: F.col(f"{c}.value").isNull() & spare[c].isNotNull() for c in RECORD_COLUMNS}).alias("from_export"),
    )


def explain_missing_films(spark: SparkSession, input_dir: str) -> DataFrame:
    """How far every film id known from credits, listings or requests got towards the refined catalogue.

    ``outcome`` is the first step that no response of the film passed: never_requested,
    never_accepted, not_released or no_imdb_id; else refined.  ``in_catalogue`` can also be true
    for an unreleased film, where the export has its key.
    """
    details = responses.classify(tables.detail_responses(spark, input_dir)).select(
        "movie_id", "accepted", F.when(F.col("accepted"), parse_detail("body")).alias("doc")
    )
    requests = materialise(
        details.select("movie_id", "accepted", (F.col("doc.status") == "Released").alias("released"), "doc.imdb_id").distinct(), "requests"
    )
    keyed = requests.where(F.col("imdb_id") != "")
    keys = keyed.where("released").select("imdb_id").union(tables.film_export(spark, input_dir).select("id")).distinct()
    pages = responses.accepted(tables.top_rated_responses(spark, input_dir))
    listed = pages.select(F.explode(parse_top_rated("body").getField("results")).alias("film")).select(F.col("film.id").alias("movie_id"))
    persons = cast_ids(tables.person_credit_responses(spark, input_dir)).select("movie_id", "person_id").distinct()
    # Every source adds rows that say one thing about an id, and a single aggregate gathers them.
    facts = [
        requests.select("movie_id", F.lit(True).alias("requested"), "accepted", "released",
                        (F.col("released") & (F.col("imdb_id") != "")).alias("refined")),
        keyed.join(keys, "imdb_id", "left_semi").select("movie_id", F.lit(True).alias("in_catalogue")),
        listed.select("movie_id", F.lit(True).alias("listed")),
        persons.groupBy("movie_id").agg(F.count("person_id").alias("n_persons")),
    ]
    rows = facts[0]
    for more in facts[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    flags = ["requested", "accepted", "released", "refined", "listed", "in_catalogue"]
    films = rows.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.coalesce(F.sum("n_persons"), F.lit(0)).alias("n_persons"), *(F.coalesce(F.max(c), F.lit(False)).alias(c) for c in flags)
    )
    outcome = (
        F.when(~F.col("requested"), "never_requested").when(~F.col("accepted"), "never_accepted")
        .when(~F.col("released"), "not_released").when(~F.col("refined"), "no_imdb_id").otherwise("refined")
    )
    return films.select("movie_id", outcome.alias("outcome"), "n_persons", "listed", "in_catalogue")


def estimate_revenue(films: DataFrame) -> DataFrame:
    """Known and estimated revenue per film; a film's own revenue takes no part in its estimate.

    The logarithm of revenue is estimated from those of budget, votes and popularity.  These columns
    come before revenue in the order that chooses a film's row, so revenue cannot change them.
    """
    log = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)).cast("double"), F.lit(0.0)))
    rows = materialise(
        films.select(
            "imdb_id", F.when(F.col("revenue") > 0, F.col("revenue")).alias("known_revenue"), log("budget").alias("budget"),
            (log("budget") == 0).cast("double").alias("no_budget"), log("vote_count").alias("votes"), log("popularity").alias("popularity"),
        ).withColumn("log_revenue", F.log("known_revenue")),
        "revenue-features",
    )
    estimate = estimate_without_own(rows, "log_revenue", ["budget", "no_budget", "votes", "popularity"])
    return rows.select("imdb_id", "known_revenue", F.exp(estimate).alias("estimated_revenue"))


def estimate_unknown_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """An estimate of every API film's revenue, for use where the API reports none."""
    return estimate_revenue(upsert.latest_films(catalogue_selection(spark, input_dir).released))
