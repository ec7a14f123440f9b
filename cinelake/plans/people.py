"""Jobs about credited people: careers, distance from a performer, and links between the two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.casts import csv_int
from cinelake.operators.credits import cast_ids
from cinelake.plans.catalogue import catalogue_lake
from cinelake.plans.selection import DEFAULT_ARTIST
from cinelake.plans.trusted_zone import latest_detail_per_movie
from cinelake.session import scratch_folder
from cinelake.sources import tables
from cinelake.sources.lake import materialise


def artist_careers(spark: SparkSession, input_dir: str) -> DataFrame:
    """One career profile per name and birth year over the film and series exports.

    Credits are first reduced to one row per person and title, so a person with a
    large share of the rows is reduced where the rows are.
    """
    def credits(export: DataFrame, is_film: bool) -> DataFrame:
        return export.where(F.col("nomeArtista").isNotNull()).select(
            "nomeArtista", "anoNascimento", "id", F.lit(is_film).alias("is_film"),
            csv_int("anoLancamento").alias("year"), csv_int("numeroVotos").cast("bigint").alias("votes"),
        )

    rows = credits(tables.film_export(spark, input_dir), True).unionByName(credits(tables.series_export(spark, input_dir), False))
    titles = rows.groupBy("nomeArtista", "anoNascimento", "is_film", "id").agg(
        F.min("year").alias("first"), F.max("year").alias("last"), F.max("votes").alias("votes")
    )
    return titles.groupBy("nomeArtista", "anoNascimento").agg(
        F.count_if("is_film").alias("n_films"),
        F.count_if(~F.col("is_film")).alias("n_series"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
        # Most votes first, then the smaller id; titles without votes take no part.
        F.min(F.when(F.col("votes").isNotNull(), F.struct(-F.col("votes"), "id"))).getField("id").alias("most_voted_id"),
    )


def costar_distance(spark: SparkSession, input_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Steps over shared films from ``artist`` to every credited name, and the films they share.

    A breadth-first search over names and films: each step goes from the names
    found last to their films and on to names not seen before, so pairs of
    co-stars are never listed.  Every step is written to the shared checkpoint
    folder; there are as many steps as the longest distance.
    """
    credits = materialise(
        tables.film_export(spark, input_dir).where(F.col("nomeArtista").isNotNull()).select("nomeArtista", "id").distinct(),
        "credited-names",
    )
    found = scratch_folder(spark, "costar-steps")

    def names(path: str) -> DataFrame:
        return spark.read.schema("nomeArtista string, distance int").option("basePath", found).parquet(path)

    own_films = credits.where(F.col("nomeArtista") == F.lit(artist)).select("nomeArtista", "id")
    own_films.select("nomeArtista").distinct().write.parquet(f"{found}/distance=0")
    step = 0
    while not (last := names(f"{found}/distance={step}")).isEmpty():
        films = credits.join(last, "nomeArtista", "left_semi").select("id").distinct()
        reached = credits.join(films, "id", "left_semi").select("nomeArtista").distinct()
        step += 1
        reached.join(names(found), "nomeArtista", "left_anti").write.parquet(f"{found}/distance={step}")

    shared = credits.join(own_films.select("id"), "id", "left_semi").groupBy("nomeArtista").agg(F.count(F.lit(1)).alias("n"))
    return (
        credits.select("nomeArtista").distinct()
        .join(names(found), "nomeArtista", "left")
        .join(shared, "nomeArtista", "left")
        .select("nomeArtista", "distance", F.coalesce("n", F.lit(0)).alias("n_shared_films"))
    )


def link_persons_to_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """The export name that plays the most of each API person's roles, stored as refined ``person_names``.

    A role is a film and a character; ``n_tied`` counts the names that share the
    highest number of films, of which the smallest is taken.
    """
    films = latest_detail_per_movie(spark, input_dir).where(F.col("imdb_id") != "").select("movie_id", "imdb_id")
    roles = (
        cast_ids(tables.person_credit_responses(spark, input_dir))
        .where(F.col("character") != "")
        .select("person_id", "movie_id", "character").distinct()
        .join(films, "movie_id")
        .select("person_id", "imdb_id", "character").distinct()
    )
    credits = tables.film_export(spark, input_dir).where(F.col("nomeArtista").isNotNull()).select(
        F.col("id").alias("imdb_id"), F.col("personagem").alias("character"), "nomeArtista"
    ).distinct()
    matches = roles.join(credits, ["imdb_id", "character"]).groupBy("person_id", "nomeArtista").agg(
        F.count_distinct("imdb_id").alias("n_films")
    )
    links = (
        matches.groupBy("person_id", "n_films")
        .agg(F.min("nomeArtista").alias("nomeArtista"), F.count(F.lit(1)).alias("n_tied"))
        .groupBy("person_id")
        .agg(F.max(F.struct("n_films", "nomeArtista", "n_tied")).alias("best"))
        .select("person_id", "best.nomeArtista", "best.n_films", "best.n_tied")
    )
    return catalogue_lake(spark, input_dir).write(links, "refined", "person_names")
