"""One performer's run: merge, refined tables and the dashboard analyses.

Defaults select the performer by API person id 424242 and by the export name
'Liora Vantessa'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import analyses
from cinelake.operators import refined as refine
from cinelake.plans.selection import DEFAULT_ARTIST, DEFAULT_PERSON_ID, artist_selection
from cinelake.session import lake_for
from cinelake.sources.lake import Lake, run_concurrently


def missing_from_api(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Export films of the performer with no released API film of the same imdb_id (repeats kept)."""
    return artist_selection(spark, input_dir, person_id, artist).missing


def reconciliation_status(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """One row: how many export rows the merge adds, and whether there is nothing to add."""
    missing = artist_selection(spark, input_dir, person_id, artist).missing
    return missing.agg(F.count(F.lit(1)).alias("n_missing")).select(
        "n_missing", (F.col("n_missing") == 0).alias("nothing_to_add")
    )


def merge_sources(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """API rows of the run followed by the export-only rows, matched by column name."""
    return artist_selection(spark, input_dir, person_id, artist, share=True).merged


def refined_movies(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The performer's refined films: one row per imdb_id with a parsed release date."""
    return artist_selection(spark, input_dir, person_id, artist).movies


def refined_values(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Budget and revenue of each of the performer's refined films."""
    return artist_selection(spark, input_dir, person_id, artist).values


def refined_genres(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """API genres of the performer's films: one row per genre id with its smallest spelling."""
    return artist_selection(spark, input_dir, person_id, artist).genres


def refined_movie_genres(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Distinct (imdb_id, genero_id) pairs of the performer's films."""
    return artist_selection(spark, input_dir, person_id, artist).movie_genres


def most_recognized_movies(spark: SparkSession, input_dir: str, k: int = 10, by: str = "popularity",
                           person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The performer's ``k`` most recognised films, by popularity or by rating."""
    return analyses.most_recognized(artist_selection(spark, input_dir, person_id, artist).movies, k, by)


def most_voted_movies(spark: SparkSession, input_dir: str, k: int = 10,
                      person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The performer's ``k`` films with the most votes (export-only films take part with export votes)."""
    return analyses.most_voted(artist_selection(spark, input_dir, person_id, artist).movies, k)


def top_revenue_movies(spark: SparkSession, input_dir: str, k: int = 10,
                       person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The performer's ``k`` films with the highest revenue; zero revenue ranks, unknown does not."""
    s = artist_selection(spark, input_dir, person_id, artist)
    return analyses.top_money(s.movies, s.values, "revenue", k)


def top_budget_movies(spark: SparkSession, input_dir: str, k: int = 10,
                      person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The performer's ``k`` films with the highest budget (spend); zero budgets rank."""
    s = artist_selection(spark, input_dir, person_id, artist)
    return analyses.top_money(s.movies, s.values, "budget", k)


def most_recent_movies(spark: SparkSession, input_dir: str, k: int = 10,
                       person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The performer's ``k`` most recently released films; films without a valid date are left out."""
    return analyses.most_recent(artist_selection(spark, input_dir, person_id, artist).movies, k)


def main_genres(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Number of the performer's refined films in each API genre."""
    s = artist_selection(spark, input_dir, person_id, artist, share=True)
    return analyses.main_genres(s.movie_genres, s.genres)


def artist_popularity(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The performer's popularity summarised over their refined films."""
    return analyses.popularity_summary(artist_selection(spark, input_dir, person_id, artist).movies)


def genre_average_rating(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Per API genre of the performer's films: distinct films and the unweighted mean rating."""
    s = artist_selection(spark, input_dir, person_id, artist, share=True)
    return analyses.genre_average_rating(s.movies, s.movie_genres, s.genres)


def dashboard_dataset(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Wide dashboard table: one row per film and genre, films without a genre kept once."""
    s = artist_selection(spark, input_dir, person_id, artist, share=True)
    return analyses.dashboard_dataset(s.movies, s.values, s.genres, s.movie_genres)


def filtered_dashboard(
    spark: SparkSession,
    input_dir: str,
    genre_ids: list[int] | None = (2,),
    released_from: dt.date | None = dt.date(2000, 1, 1),
    released_to: dt.date | None = dt.date(2019, 12, 31),
    min_votes: int | None = 100,
    person_id: int = DEFAULT_PERSON_ID,
    artist: str = DEFAULT_ARTIST,
) -> DataFrame:
    """The performer's films passing the dashboard filters (genre set, release-date range, minimum votes)."""
    s = artist_selection(spark, input_dir, person_id, artist, share=True)
    return analyses.filtered_dashboard(s.movies, s.movie_genres, genre_ids, released_from, released_to, min_votes)


def performer_timeline(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID,
                       artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The performer's films per release year: count, mean rating and popularity, money totals."""
    s = artist_selection(spark, input_dir, person_id, artist, share=True)
    return analyses.timeline(s.movies, s.values)


def artist_lake(spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID) -> Lake:
    """Each performer's run has its own lake root, since refined tables carry no person column."""
    return Lake(spark, lake_for(spark, input_dir, f"artist-{int(person_id)}"))


REFINED_TABLES = ("movies", "movie_values", "genres", "movie_genres")
TRUSTED_TABLES = ("csv_movies", "api_movies")
# The catalog's ``trusted`` database holds the shared zones; a performer's own trusted tables stand apart.
TRUSTED_DATABASE = "performer_trusted"


def artist_refined_build(
    spark: SparkSession,
    input_dir: str,
    person_id: int = DEFAULT_PERSON_ID,
    artist: str = DEFAULT_ARTIST,
    register: bool = True,
) -> DataFrame:
    """Whole run for one performer: trusted tables, merge, the four refined tables and the catalog.

    Writes trusted ``csv_movies`` and ``api_movies`` (by ingest date) and refined
    ``movies``, ``movie_values``, ``genres`` and ``movie_genres`` under the
    performer's lake root, registers them in databases
    ``performer_trusted`` and ``refined``, and returns the refined films read back.  The reconciliation
    count (export rows of films that the API lacks, as far as they have a key) is taken while the refined
    rows are written, and stored as refined table ``reconciliation``.
    """
    s = artist_selection(spark, input_dir, person_id, artist, share=True)
    lake = artist_lake(spark, input_dir, person_id)
    run_concurrently([
        lambda: lake.write(s.csv_movies, "trusted", "csv_movies"),
        lambda: lake.write(s.api_movies, "trusted", "api_movies", partition_by=["ingest_date"]),
    ])
    # The refined rows are computed once from the written trusted tables.
    added = Observation("rows added by the export")
    rows = _kept_from_trusted(lake).observe(added, F.coalesce(F.sum("n_added"), F.lit(0)).alias("n_missing")).drop("n_added")
    kept = lake.write(rows, "refined", "kept_rows")
    n_missing = added.get["n_missing"]
    status = spark.createDataFrame([(n_missing, n_missing == 0)], "n_missing long, nothing_to_add boolean")
    run_concurrently([
        lambda: lake.write(refine.refined_movies(kept), "refined", "movies"),
        lambda: lake.write(refine.refined_values(kept), "refined", "movie_values"),
        lambda: lake.write(s.genres, "refined", "genres"),
        lambda: lake.write(s.movie_genres, "refined", "movie_genres"),
        lambda: lake.write(status, "refined", "reconciliation"),
    ])
    if register:
        run_concurrently(
            [lambda n=name: lake.register(TRUSTED_DATABASE, n, "trusted", n) for name in TRUSTED_TABLES]
            + [lambda n=name: lake.register("refined", n, "refined", n) for name in REFINED_TABLES]
        )
    return lake.read("refined", "movies")


def _kept_from_trusted(lake: Lake) -> DataFrame:
    api = lake.read("trusted", "api_movies")
    export = refine.export_films(lake.read("trusted", "csv_movies"))
    films = export.groupBy("imdb_id", "original_title", "vote_average", "vote_count").agg(F.count(F.lit(1)).alias("n_rows"))
    return refine.refined_rows(api, films, n_rows="n_rows")
