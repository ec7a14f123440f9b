"""Dashboard analyses over a refined model (films, values, genres, film-genre bridge)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.ranking import top_k

RANKABLE_MEASURES = ("popularity", "vote_average")


def most_recognized(movies: DataFrame, k: int = 10, by: str = "popularity") -> DataFrame:
    """The ``k`` films with the highest ``by`` measure; ties to the smaller imdb_id."""
    if by not in RANKABLE_MEASURES:
        raise ValueError(f"by must be one of {RANKABLE_MEASURES}")
    rows = movies.where(F.col(by).isNotNull()).select("imdb_id", "original_title", F.col(by).cast("double").alias("measure"))
    return top_k(rows, [F.desc("measure"), F.asc("imdb_id")], k)


def most_voted(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films with the most votes; ties to the smaller imdb_id."""
    rows = movies.where(F.col("vote_count").isNotNull()).select("imdb_id", "original_title", "vote_count")
    return top_k(rows, [F.desc("vote_count"), F.asc("imdb_id")], k)


def top_money(movies: DataFrame, values: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """The ``k`` films with the highest budget or revenue; zeros rank, nulls do not."""
    rows = (
        movies.select("imdb_id", "original_title")
        .join(values.select("imdb_id", measure), "imdb_id")
        .where(F.col(measure).isNotNull())
    )
    return top_k(rows, [F.desc(measure), F.asc("imdb_id")], k)


def most_recent(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently released films; ties to the smaller imdb_id."""
    rows = movies.where(F.col("release_date").isNotNull()).select("imdb_id", "original_title", "release_date")
    return top_k(rows, [F.desc("release_date"), F.asc("imdb_id")], k)


def main_genres(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Films per genre; each film counts once in each of its genres."""
    return (
        movie_genres.groupBy("genero_id")
        .agg(F.count_distinct("imdb_id").alias("n_movies"))
        .join(genres, "genero_id")
        .select("genero_id", "genero_name", "n_movies")
    )


def popularity_summary(movies: DataFrame) -> DataFrame:
    """One row: films, and sum, mean and maximum of the non-null popularity."""
    return movies.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("popularity").cast("double").alias("total_popularity"),
        F.avg("popularity").alias("avg_popularity"),
        F.max("popularity").cast("double").alias("max_popularity"),
    )


def genre_average_rating(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: distinct films and the plain mean of their rating (nulls ignored)."""
    return (
        movie_genres.select("imdb_id", "genero_id").distinct()
        .join(movies.select("imdb_id", "vote_average"), "imdb_id")
        .groupBy("genero_id")
        .agg(F.count_distinct("imdb_id").alias("n_movies"), F.avg("vote_average").alias("avg_rating"))
        .join(genres, "genero_id")
        .select("genero_id", "genero_name", "n_movies", "avg_rating")
    )


def dashboard_dataset(movies: DataFrame, values: DataFrame, genres: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """One row per film and genre; a film without genres keeps one row with null genre."""
    return (
        movies.join(values, "imdb_id", "left")
        .join(movie_genres.select("imdb_id", "genero_id"), "imdb_id", "left")
        .join(genres, "genero_id", "left")
        .select(
            "imdb_id", "original_title", "popularity", "vote_count", "vote_average", "release_date",
            "budget", "revenue", "genero_id", "genero_name",
        )
    )


def filtered_dashboard(
    movies: DataFrame,
    movie_genres: DataFrame,
    genre_ids: list[int] | None = (2,),
    released_from: dt.date | None = dt.date(2000, 1, 1),
    released_to: dt.date | None = dt.date(2019, 12, 31),
    min_votes: int | None = 100,
) -> DataFrame:
    """Films with a genre in ``genre_ids``, released in the inclusive range and with enough votes.

    An unset parameter is no filter; a null date or vote count fails its filter.
    The genre test is a semi join, so a film in several chosen genres appears once.
    """
    out = movies
    if released_from is not None:
        out = out.where(F.col("release_date") >= F.lit(released_from))
    if released_to is not None:
        out = out.where(F.col("release_date") <= F.lit(released_to))
    if min_votes is not None:
        out = out.where(F.col("vote_count") >= F.lit(min_votes))
    if genre_ids is not None:
        chosen = movie_genres.where(F.col("genero_id").isin(list(genre_ids))).select("imdb_id")
        out = out.join(chosen, "imdb_id", "left_semi")
    return out.select("imdb_id", "original_title", "popularity", "vote_count", "vote_average", "release_date")


def timeline(movies: DataFrame, values: DataFrame) -> DataFrame:
    """Per release year (films without a date left out): films, mean rating and popularity, budget and revenue totals."""
    return (
        movies.where(F.col("release_date").isNotNull())
        .join(values, "imdb_id", "left")
        .groupBy(F.year("release_date").alias("release_year"))
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.avg("vote_average").alias("avg_rating"),
            F.avg("popularity").alias("avg_popularity"),
            F.sum("budget").cast("bigint").alias("total_budget"),
            F.sum("revenue").cast("bigint").alias("total_revenue"),
        )
    )
