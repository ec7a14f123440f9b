"""Jobs that complete the film catalogue: missing genres, missing keys and the history of each film."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.casts import csv_int, release_date
from cinelake.functions.documents import parse_detail
from cinelake.functions.genres import genre_tokens
from cinelake.operators.quality import UNKNOWN
from cinelake.operators.refined import keep_one_per_film
from cinelake.operators.trusted import api_documents
from cinelake.plans.catalogue import catalogue_lake
from cinelake.plans.selection import catalogue_selection
from cinelake.plans.trusted_zone import zones_lake
from cinelake.session import scratch_folder
from cinelake.sources import tables
from cinelake.sources.lake import Lake, materialise
from cinelake.sources.responses import latest_accepted


def map_genres(export_pairs: DataFrame, api_pairs: DataFrame, least_overlap: float = 0.5) -> DataFrame:
    """Export genre names matched to API genre ids by the films they share: token, genero_id, overlap.

    Over the films that have both kinds of genre, the overlap of a name and an id is
    the share of films with both among those with either.  A name takes the id of
    highest overlap (the smaller one in a tie) if that exceeds ``least_overlap``.
    """
    tokens = export_pairs.join(api_pairs.select("imdb_id"), "imdb_id", "left_semi")
    ids = api_pairs.join(export_pairs.select("imdb_id"), "imdb_id", "left_semi")
    both = tokens.join(ids, "imdb_id").groupBy("token", "genero_id").agg(F.count(F.lit(1)).alias("n_both"))
    overlap = F.col("n_both") / (F.col("n_token") + F.col("n_id") - F.col("n_both"))
    return (
        both.join(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n_token")), "token")
        .join(ids.groupBy("genero_id").agg(F.count(F.lit(1)).alias("n_id")), "genero_id")
        .select("token", "genero_id", overlap.alias("overlap"))
        .where(F.col("overlap") > least_overlap)
        .groupBy("token")
        .agg(F.min(F.struct(-F.col("overlap"), "genero_id")).getField("genero_id").alias("genero_id"), F.max("overlap").alias("overlap"))
    )


def unified_movie_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    """Film-genre pairs of the whole catalogue: the API's, or those its export genre names stand for.

    Writes the mapping as refined ``genre_names`` and the pairs as refined
    ``unified_movie_genres``.
    """
    lake = catalogue_lake(spark, input_dir)
    export_pairs = materialise(
        tables.film_export(spark, input_dir).where(F.col("id") != "")
        .select(F.col("id").alias("imdb_id"), "genero").distinct()
        .select("imdb_id", F.explode(genre_tokens("genero")).alias("token"))
        .select("imdb_id", F.trim("token").alias("token"))
        .where((F.col("token") != "") & (F.col("token") != UNKNOWN))
        .distinct(),
        "export-genres",
    )
    api_pairs = materialise(catalogue_selection(spark, input_dir).movie_genres, "api-genres")
    mapping = lake.write(map_genres(export_pairs, api_pairs), "refined", "genre_names")
    from_export = (
        export_pairs.join(api_pairs.select("imdb_id"), "imdb_id", "left_anti")
        .join(mapping, "token")
        .select("imdb_id", "genero_id").distinct()
    )
    pairs = api_pairs.withColumn("source", F.lit("api")).unionByName(from_export.withColumn("source", F.lit("export")))
    return lake.write(pairs, "refined", "unified_movie_genres")


def recover_missing_imdb_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Released films whose latest document lacks an imdb_id, with the id found elsewhere.

    Candidates come from the film's other accepted documents; only where these hold
    none, from export rows of the same original title and release year.  Films with
    exactly one candidate are written as trusted ``recovered_api_movies``.
    """
    responses = tables.detail_responses(spark, input_dir)
    latest = latest_accepted(responses, "movie_id").withColumn("doc", parse_detail("body"))
    fields = [F.col(f"doc.{c}").alias(c) for c in schemas.API_MOVIE_COLUMNS if c != "imdb_id"]
    films = materialise(
        latest.where((F.col("doc.status") == "Released") & (F.coalesce("doc.imdb_id", F.lit("")) == ""))
        .select("movie_id", *fields, "ingest_date"),
        "films-without-key",
    )

    def candidates(pairs: DataFrame, source: str) -> DataFrame:
        return pairs.distinct().groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("n_candidates"), F.min("imdb_id").alias("imdb_id")
        ).withColumn("found_in", F.lit(source))

    documents = api_documents(responses).select("movie_id", F.col("doc.imdb_id").alias("imdb_id")).where(F.col("imdb_id") != "")
    in_documents = materialise(candidates(documents.join(films, "movie_id", "left_semi"), "documents"), "keys-in-documents")
    export = tables.film_export(spark, input_dir).where(F.col("id") != "").select(
        F.col("tituloOriginal").alias("original_title"), csv_int("anoLancamento").alias("year"), F.col("id").alias("imdb_id")
    ).distinct()
    others = films.join(in_documents, "movie_id", "left_anti").withColumn("year", F.year(release_date("release_date")))
    in_export = candidates(others.join(export, ["original_title", "year"]).select("movie_id", "imdb_id"), "export")
    found = materialise(
        films.join(in_documents.unionByName(in_export), "movie_id", "left")
        .withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0)))
        .withColumn("imdb_id", F.when(F.col("n_candidates") == 1, F.col("imdb_id"))),
        "found-keys",
    )
    recovered = found.where(F.col("n_candidates") == 1).select(*schemas.API_MOVIE_COLUMNS, "ingest_date")
    zones_lake(spark, input_dir).write(recovered, "trusted", "recovered_api_movies")
    return found.select("movie_id", "original_title", "n_candidates", "imdb_id", "found_in")


VERSION_VALUES = ["original_title", "popularity", "vote_count", "vote_average", "release_date", "budget", "revenue"]


def observations(released: DataFrame) -> DataFrame:
    """Each film's refined values on each landing date, as ``valid_from``."""
    return keep_one_per_film(released, per=["ingest_date"]).withColumn("release_date", release_date("release_date")).select(
        "imdb_id", F.col("ingest_date").alias("valid_from"), *VERSION_VALUES
    )


def versions(observed: DataFrame) -> DataFrame:
    """Versions of each film: an observation that equals the one before it starts none.

    A version is itself an observation, so a history is extended by passing its rows
    together with those of later dates; a date passed again changes nothing.
    """
    by_date = Window.partitionBy("imdb_id").orderBy("valid_from")
    values = F.struct(*VERSION_VALUES)
    starts = observed.distinct().withColumn("before", F.lag(values).over(by_date)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(values)
    )
    valid_to = F.lead("valid_from").over(by_date)
    return starts.withColumn("valid_to", valid_to).select(
        "imdb_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *VERSION_VALUES
    )


def film_version_history(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each API film with the dates it was valid, kept as a table at ``root``.

    A run adds the landing dates that the table lacks; without ``root`` a new table is
    started.  A date older than those already added can split a version, so the
    history is then built again from all dates.
    """
    root = root or scratch_folder(spark, "film-history")
    landed = {r[0] for r in tables.detail_responses(spark, input_dir).select("ingest_date").distinct().collect()}
    lake = Lake(spark, root)
    state = lake.manifest("refined", "film_versions")
    merged = set(map(dt.date.fromisoformat, state.facts["dates"])) if state else set()
    new = sorted(landed - merged)
    if state and not new:
        return lake.read("refined", "film_versions")
    released = catalogue_selection(spark, input_dir).released
    if merged and new[0] > max(merged):
        history = lake.read("refined", "film_versions").select("imdb_id", "valid_from", *VERSION_VALUES)
        observed = history.unionByName(observations(released.where(F.col("ingest_date").isin(new))))
    else:
        observed = observations(released)
    history = versions(observed)
    staged, dates = lake.stage(history, "refined", "film_versions", ["is_current"]), [d.isoformat() for d in sorted(merged | landed)]
    lake.publish(staged, history.schema, ["is_current"], "refined", "film_versions", facts={"dates": dates})
    return lake.read("refined", "film_versions")
