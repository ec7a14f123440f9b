"""Whole-catalogue jobs: the refined model of every film and the analyses over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.casts import csv_double
from cinelake.operators import analyses, quality
from cinelake.operators import refined as refine
from cinelake.operators.ranking import top_k, top_k_per_group
from cinelake.plans import upsert
from cinelake.plans.selection import Selection, catalogue_selection
from cinelake.session import lake_for, scratch_folder
from cinelake.sources import tables
from cinelake.sources.lake import Lake, run_concurrently


def catalogue_lake(spark: SparkSession, input_dir: str) -> Lake:
    """The lake folder of the catalogue's refined tables for one input."""
    return Lake(spark, lake_for(spark, input_dir, "catalogue"))


def catalogue_refined_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refined movies, movie_values, genres and movie_genres of the whole catalogue.

    Each rerun replaces the four tables; the refined films are returned read back.
    """
    return write_refined(catalogue_selection(spark, input_dir, share=True), catalogue_lake(spark, input_dir))


def write_refined(s: Selection, lake: Lake) -> DataFrame:
    """Write the four refined tables of a selection; returns the refined films read back."""
    kept = lake.write(s.kept, "refined", "kept_rows")
    run_concurrently([
        lambda: lake.write(refine.refined_movies(kept), "refined", "movies"),
        lambda: lake.write(refine.refined_values(kept), "refined", "movie_values"),
        lambda: lake.write(s.genres, "refined", "genres"),
        lambda: lake.write(s.movie_genres, "refined", "movie_genres"),
    ])
    return lake.read("refined", "movies")


def catalogue_genre_average_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct films and mean refined rating per API genre over the whole catalogue."""
    s = catalogue_selection(spark, input_dir, share=True)
    return analyses.genre_average_rating(s.movies, s.movie_genres, s.genres)


def genre_rating_by_release_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per API genre and release year: distinct films and their mean rating."""
    s = catalogue_selection(spark, input_dir, share=True)
    dated = s.movies.where(F.col("release_date").isNotNull()).select(
        "imdb_id", F.year("release_date").alias("release_year"), "vote_average"
    )
    return (
        s.movie_genres.join(dated, "imdb_id")
        .groupBy("genero_id", "release_year")
        .agg(F.count_distinct("imdb_id").alias("n_movies"), F.avg("vote_average").alias("avg_rating"))
    )


def genre_revenue_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per API genre: films, exact revenue and budget totals, and films with revenue."""
    s = catalogue_selection(spark, input_dir, share=True)
    return (
        s.movie_genres.join(s.values, "imdb_id")
        .groupBy("genero_id")
        .agg(
            F.count_distinct("imdb_id").alias("n_movies"),
            F.sum("revenue").cast("bigint").alias("total_revenue"),
            F.sum("budget").cast("bigint").alias("total_budget"),
            F.count_if(F.col("revenue") > 0).alias("n_with_revenue"),
        )
    )


def top_return_on_budget(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Films with the highest revenue-to-budget ratio (both positive)."""
    values = catalogue_selection(spark, input_dir).values
    rows = values.where((F.col("budget") > 0) & (F.col("revenue") > 0)).select(
        "imdb_id", "budget", "revenue", (F.col("revenue").cast("double") / F.col("budget").cast("double")).alias("ratio")
    )
    return top_k(rows, [F.desc("ratio"), F.asc("imdb_id")], k)


def _credited_films(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct (name, film id) pairs of the export; null names are skipped."""
    return (
        tables.film_export(spark, input_dir)
        .where(F.col("nomeArtista").isNotNull())
        .select("nomeArtista", F.col("id").alias("imdb_id"))
        .distinct()
    )


def artist_popularity_all_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per credited name: films found in the refined catalogue and their popularity summary.

    Pairs are de-duplicated before the join and summed by a partial aggregate, so
    a name with a large share of the credits is reduced on the map side.
    """
    movies = catalogue_selection(spark, input_dir).movies.select("imdb_id", "popularity")
    return (
        _credited_films(spark, input_dir)
        .join(movies.withColumn("_found", F.lit(True)), "imdb_id", "left")
        .groupBy("nomeArtista")
        .agg(
            F.count_if(F.col("_found")).alias("n_movies"),
            F.sum("popularity").cast("double").alias("total_popularity"),
            F.avg("popularity").alias("avg_popularity"),
            F.max("popularity").cast("double").alias("max_popularity"),
        )
    )


def top_movies_per_artist(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    """Each credited name's ``k`` most popular refined films, ranked 1..k."""
    movies = catalogue_selection(spark, input_dir).movies.where(F.col("popularity").isNotNull())
    rows = _credited_films(spark, input_dir).join(movies.select("imdb_id", "original_title", "popularity"), "imdb_id")
    ranked = top_k_per_group(rows, ["nomeArtista"], [F.desc("popularity"), F.asc("imdb_id")], k)
    return ranked.select("nomeArtista", F.col("rank").cast("int").alias("rank"), "imdb_id", "original_title", "popularity")


def artist_genre_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per credited name and export genre token: distinct films."""
    return quality.artist_genre_profile(tables.film_export(spark, input_dir))


def approx_distinct_artists_per_genre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate distinct credited names per export genre token, for dashboards."""
    return quality.approx_distinct_names_per_genre(tables.film_export(spark, input_dir))


def upsert_refined_movies(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Merge the detail responses into the refined film table at ``root``, one landing date at a time.

    Each date is one commit, so a run that stops keeps the dates it has merged and
    the next run goes on behind them; only documents of dates not merged yet are parsed.  Without ``root`` a new table is started.
    Returns the final table.
    """
    root = root or scratch_folder(spark, "refined-upsert")
    # Landing dates come from the response table's date column, without parsing a body.
    landed = [r[0] for r in tables.detail_responses(spark, input_dir).select("ingest_date").distinct().collect()]
    merged = set(upsert.merged_dates(spark, root))
    return upsert.merge_dates(spark, catalogue_selection(spark, input_dir).released, root, [d for d in landed if d not in merged])


def source_rating_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export rating (mean of distinct typed ratings per film) against the API rating of the latest document."""
    csv = (
        tables.film_export(spark, input_dir)
        .select(F.col("id").alias("imdb_id"), csv_double("notaMedia").alias("rating"))
        .where(F.col("rating").isNotNull())
        .groupBy("imdb_id")
        .agg(F.expr("avg(DISTINCT rating)").alias("csv_rating"))
    )
    api = upsert.latest_films(catalogue_selection(spark, input_dir).released).where(F.col("vote_average").isNotNull()).select(
        "imdb_id", F.col("vote_average").alias("api_rating")
    )
    return csv.join(api, "imdb_id").select(
        "imdb_id", "csv_rating", "api_rating", (F.col("api_rating") - F.col("csv_rating")).alias("diff")
    )


def approx_popularity_quantiles_per_genre(spark: SparkSession, input_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of film popularity per API genre (mergeable summaries)."""
    s = catalogue_selection(spark, input_dir, share=True)
    films = upsert.latest_films(s.released).where(F.col("popularity").isNotNull()).select(
        "imdb_id", "popularity")
    pairs = s.movie_genres
    return (
        pairs.join(films, "imdb_id")
        .groupBy("genero_id")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.percentile_approx("popularity", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("genero_id", "n_movies", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def refined_model_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per film landed on two or more dates: how its refined row changed from the first date to the latest.

    Within each ingest date the refined rules choose the film's row (as the
    incremental table does); the first and latest dates are then compared.
    Changes are latest minus first, null when either side is null.
    """
    released = catalogue_selection(spark, input_dir).released.select(
        "imdb_id", "original_title", "budget", "popularity", "revenue", "vote_average", "vote_count",
        "release_date", "ingest_date",
    )
    per_date = refine.keep_one_per_film(released, per=["ingest_date"])
    fields = ["ingest_date", "original_title", "vote_count", "vote_average", "popularity", "budget", "revenue"]
    films = per_date.groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.min(F.struct(*fields)).alias("first"),
        F.max(F.struct(*fields)).alias("last"),
    )
    return films.where(F.col("n_dates") >= 2).select(
        "imdb_id",
        F.col("first.ingest_date").alias("first_ingest_date"),
        F.col("last.ingest_date").alias("last_ingest_date"),
        "n_dates",
        (~F.col("first.original_title").eqNullSafe(F.col("last.original_title"))).alias("title_changed"),
        (F.col("last.vote_count") - F.col("first.vote_count")).alias("vote_count_change"),
        (F.col("last.vote_average") - F.col("first.vote_average")).alias("vote_average_change"),
        (F.col("last.popularity") - F.col("first.popularity")).alias("popularity_change"),
        (F.col("last.budget") - F.col("first.budget")).alias("budget_change"),
        (F.col("last.revenue") - F.col("first.revenue")).alias("revenue_change"),
    )
