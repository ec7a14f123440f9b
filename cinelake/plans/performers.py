"""The refined model of every performer at once, in tables that carry the person.

A film's row can differ between persons: it comes from the API if the person's own credits lead
there, else from the export rows of the name that plays the person's roles.  Rows of one
person lie together in the tables, so reading one person's films skips most files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.casts import release_date
from cinelake.operators import refined, trusted
from cinelake.operators.credits import cast_ids
from cinelake.plans.people import link_persons_to_names
from cinelake.session import lake_for
from cinelake.sources import tables
from cinelake.sources.lake import Lake, materialise, run_concurrently

REFINED_TABLES = ("movies", "movie_values", "genres", "movie_genres")


def performers_lake(spark: SparkSession, input_dir: str) -> Lake:
    """The lake folder of all performers' refined tables for one input."""
    return Lake(spark, lake_for(spark, input_dir, "performers"))


def refined_build_all_performers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write refined movies, movie_values, genres and movie_genres of every person with credits; returns the movies.

    Choices are made per film id, and per name and film, before credits multiply the rows.
    """
    lake = performers_lake(spark, input_dir)
    credits = cast_ids(tables.person_credit_responses(spark, input_dir)).select("person_id", "movie_id")
    credits = materialise(credits.where(F.col("person_id").isNotNull()).distinct(), "credits")
    released = materialise(trusted.released_rows(tables.detail_responses(spark, input_dir)), "released")
    names = link_persons_to_names(spark, input_dir).select("person_id", "nomeArtista")

    films = materialise(refined.keep_one_per_film(released, per=["movie_id"]), "films-by-id")
    exported = refined.export_film_attributes(tables.film_export(spark, input_dir).join(names, "nomeArtista", "left_semi"), per=["nomeArtista"])
    exported = materialise(exported, "films-by-name")
    kept = materialise(
        refined.refined_rows(credits.join(films, "movie_id"), exported.join(names, "nomeArtista"), per=["person_id"]), "kept-by-person"
    )
    elements = released.where(F.col("imdb_id") != "").select("movie_id", "imdb_id", F.explode("genres").alias("genre"))
    elements = elements.where(F.col("genre.id").isNotNull()).groupBy("movie_id", "imdb_id", F.col("genre.id").alias("genero_id")).agg(
        F.min("genre.name").alias("genero_name")
    )
    genres = credits.join(materialise(elements, "genres-by-id"), "movie_id").groupBy("person_id", "imdb_id", "genero_id").agg(
        F.min("genero_name").alias("genero_name")
    )
    genres = materialise(genres, "genres-by-person")

    def write(rows: DataFrame, table: str, key: str) -> DataFrame:
        return lake.write(rows.repartitionByRange("person_id", key).sortWithinPartitions("person_id", key), "refined", table)

    movies = kept.withColumn("release_date", release_date("release_date")).select("person_id", *schemas.REFINED_MOVIE_COLUMNS)
    return run_concurrently([
        lambda: write(movies, "movies", "imdb_id"),
        lambda: write(kept.select("person_id", *schemas.REFINED_VALUE_COLUMNS), "movie_values", "imdb_id"),
        lambda: write(genres.groupBy("person_id", "genero_id").agg(F.min("genero_name").alias("genero_name")), "genres", "genero_id"),
        lambda: write(genres.select("person_id", "imdb_id", "genero_id"), "movie_genres", "imdb_id"),
    ])[0]


def performer_tables(spark: SparkSession, input_dir: str, person_id: int) -> dict[str, DataFrame]:
    """One person's refined tables out of the stored ones, as the analyses take them."""
    lake = performers_lake(spark, input_dir)
    return {t: lake.read("refined", t).where(F.col("person_id") == int(person_id)).drop("person_id") for t in REFINED_TABLES}
