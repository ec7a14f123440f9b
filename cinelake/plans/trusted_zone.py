"""Raw → trusted jobs and the zone catalog.

The shared zones live under ``<lake root>/<input>/zones``: trusted export tables of one
performer name and trusted API tables of every accepted detail document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.documents import parse_detail
from cinelake.operators import quality, trusted
from cinelake.operators.credits import cast_ids
from cinelake.plans import artist as artist_jobs
from cinelake.plans import landing
from cinelake.plans.selection import DEFAULT_ARTIST, DEFAULT_PERSON_ID
from cinelake.session import lake_for
from cinelake.sources import responses, tables
from cinelake.sources.lake import Lake, materialise, row_counts, run_concurrently


def zones_lake(spark: SparkSession, input_dir: str) -> Lake:
    """The lake folder of the shared raw and trusted zones of one input."""
    return Lake(spark, lake_for(spark, input_dir, "zones"))


def split_fetch_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every film-detail request row, accepted or rejected, with the reason."""
    return responses.split_fetch_failures(tables.detail_responses(spark, input_dir), "movie_id")


def person_credits_to_cast_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Film ids listed by each person's latest accepted credits document: the ids to fetch."""
    return cast_ids(tables.person_credit_responses(spark, input_dir))


def latest_detail_per_movie(spark: SparkSession, input_dir: str) -> DataFrame:
    """Newest accepted detail document per requested film id, with the number of accepted rows."""
    latest = responses.latest_accepted(tables.detail_responses(spark, input_dir), "movie_id")
    return latest.withColumn("doc", parse_detail("body")).select(
        "movie_id",
        "doc.imdb_id",
        "doc.status",
        "doc.popularity",
        "doc.vote_count",
        "fetched_at",
        "ingest_date",
        "n_accepted",
    )


def cast_csv_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole export's numeric text typed, one row per input row."""
    return trusted.typed_export(tables.film_export(spark, input_dir))


def csv_genre_dim(spark: SparkSession, input_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The performer's export genre tokens numbered by name."""
    return trusted.csv_genre_dim(trusted.artist_rows(tables.film_export(spark, input_dir), artist))


def csv_genre_bridge(spark: SparkSession, input_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Each of the performer's export rows and genre tokens, mapped to the dimension id."""
    rows = trusted.artist_rows(tables.film_export(spark, input_dir), artist)
    return trusted.csv_genre_bridge(rows, trusted.csv_genre_dim(rows))


def csv_to_trusted(spark: SparkSession, input_dir: str, artist: str = DEFAULT_ARTIST,
                   snapshot_day: dt.date | None = None) -> DataFrame:
    """Trusted export tables of one name: csv_movies, csv_genres and csv_movie_genres.

    The export is read from the input table, or, with ``snapshot_day``, from the
    pipe-delimited raw snapshot landed for that date.  Each rerun replaces the
    three tables.  The dimension is written first and the bridge joins the stored
    dimension, so the numbering is computed once.
    """
    lake = zones_lake(spark, input_dir)
    export = (
        landing.read_film_snapshot(spark, input_dir, snapshot_day) if snapshot_day
        else tables.film_export(spark, input_dir)
    )
    rows = trusted.artist_rows(export, artist)
    lake.write(trusted.csv_movies(rows), "trusted", "csv_movies")
    dim = lake.write(trusted.csv_genre_dim(rows), "trusted", "csv_genres")
    lake.write(trusted.csv_genre_bridge(rows, dim), "trusted", "csv_movie_genres")
    return lake.read("trusted", "csv_movies")


def api_genre_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct (genre id, name) pairs of released films with an imdb_id, over all landing dates."""
    return trusted.api_genre_dim(trusted.released_rows(tables.detail_responses(spark, input_dir)))


def api_genre_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """imdb_id and genre id of every genre element of every kept response (a bag)."""
    return trusted.api_genre_bridge(trusted.released_rows(tables.detail_responses(spark, input_dir)))


def api_details_to_trusted(spark: SparkSession, input_dir: str, from_raw: bool = False) -> DataFrame:
    """Trusted API tables: api_movies and api_movie_genres by ingest date, and api_genres.

    Documents come from the recorded responses (bad JSON bodies are rejected rows,
    never errors) or, with ``from_raw``, from the JSON Lines that
    ``land_api_responses_raw`` landed per date.  Every ingest date in the input is replaced, also
    where none of its films is kept any more; dates that the input lacks stay.
    """
    responses_in = tables.detail_responses(spark, input_dir)
    if from_raw:
        docs = trusted.landed_documents(landing.read_landed_bodies(spark, input_dir, "details"))
        released = trusted.keep_released(docs)
    else:
        released = trusted.released_rows(responses_in)
    days = [r[0] for r in responses_in.select("ingest_date").distinct().collect()]
    return write_api_tables(zones_lake(spark, input_dir), materialise(released.drop("movie_id"), "released"), days)


def write_api_tables(lake: Lake, released: DataFrame, days: list[dt.date]) -> DataFrame:
    """Replace the snapshots of ``days`` in the trusted API tables; returns all API films.

    Genre names are kept by date too, so that ``api_genres`` can follow any replaced date.
    """
    genres = released.select("ingest_date", F.explode("genres").alias("genre"), "imdb_id")
    pairs = genres.select("ingest_date", F.col("genre.id").alias("genero_id"), F.col("genre.name").alias("genero_name")).distinct()
    bridge = genres.select("imdb_id", F.col("genre.id").alias("id"), "ingest_date")
    replaces = [(d,) for d in days]
    run_concurrently([
        lambda: lake.write(trusted.api_movies(released), "trusted", "api_movies", ["ingest_date"], replaces),
        lambda: lake.write(bridge, "trusted", "api_movie_genres", ["ingest_date"], replaces),
        lambda: lake.write(pairs, "trusted", "api_genres_by_date", ["ingest_date"], replaces),
    ])
    write_api_genres(lake)
    return read_api_movies(lake)


def write_api_genres(lake: Lake) -> DataFrame:
    """Trusted ``api_genres``: the distinct id and name pairs of all dates."""
    return lake.write(lake.read("trusted", "api_genres_by_date").drop("ingest_date").distinct(), "trusted", "api_genres")


def read_api_movies(lake: Lake) -> DataFrame:
    """Trusted API films with ``ingest_date`` typed as a date."""
    return lake.read("trusted", "api_movies").select(*schemas.API_MOVIE_COLUMNS, "ingest_date")


def quarantine_bad_csv_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export rows with malformed numeric fields, with the sorted names of the bad fields.

    One write splits the export into trusted ``csv_rows/row_status=clean`` and
    ``csv_rows/row_status=quarantined``; the quarantined part is returned.
    """
    lake = zones_lake(spark, input_dir)
    checked = quality.with_reasons(tables.film_export(spark, input_dir)).withColumn(
        "row_status", F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("clean"))
    )
    lake.write(checked, "trusted", "csv_rows", partition_by=["row_status"])
    return (
        lake.read("trusted", "csv_rows")
        .where(F.col("row_status") == "quarantined")
        .select(*schemas.FILM_EXPORT_COLUMNS, "reasons")
    )


ZONE_TRUSTED = ["csv_movies", "csv_genres", "csv_movie_genres", "api_movies", "api_genres", "api_movie_genres"]


def register_zone_catalog(
    spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Build the zones, register ten external tables in ``trusted`` and ``refined``, count them by name.

    Counts are read through the catalog names in a new session, so they show what
    any later session sees; dated partitions are discovered on registration.
    """
    zones = zones_lake(spark, input_dir)
    csv_to_trusted(spark, input_dir, artist)
    api_details_to_trusted(spark, input_dir)
    artist_jobs.artist_refined_build(spark, input_dir, person_id, artist, register=False)
    refined = artist_jobs.artist_lake(spark, input_dir, person_id)
    run_concurrently(
        [lambda n=name: zones.register("trusted", n, "trusted", n) for name in ZONE_TRUSTED]
        + [lambda n=name: refined.register("refined", n, "refined", n) for name in artist_jobs.REFINED_TABLES]
    )
    fresh = spark.newSession()
    names = [("trusted", n) for n in ZONE_TRUSTED] + [("refined", n) for n in artist_jobs.REFINED_TABLES]
    return row_counts(fresh, names)
