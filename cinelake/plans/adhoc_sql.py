"""Ad hoc, parameterised SQL over the catalog's refined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import artist as artist_jobs
from cinelake.plans.selection import DEFAULT_ARTIST, DEFAULT_PERSON_ID
from cinelake.sources.lake import Lake

# Default question: per genre, the performer's well-voted films and their mean rating.
GENRE_SUMMARY_SQL = """
SELECT g.genero_id, g.genero_name,
       count(DISTINCT m.imdb_id) AS n_movies,
       avg(m.vote_average) AS avg_rating,
       max(m.popularity) AS max_popularity
FROM refined.movies m
JOIN refined.movie_genres mg ON mg.imdb_id = m.imdb_id
JOIN refined.genres g ON g.genero_id = mg.genero_id
WHERE m.vote_count >= :min_votes
GROUP BY g.genero_id, g.genero_name
"""


def run_sql(spark: SparkSession, sql: str, args: dict | None = None, save_as: tuple[Lake, str] | None = None) -> DataFrame:
    """Run ``sql`` with named parameters; optionally store the result as a refined table and return it read back."""
    result = spark.sql(sql, args=args or {})
    if save_as is None:
        return result
    lake, name = save_as
    return lake.write(result, "refined", name)


def sql_over_refined(
    spark: SparkSession,
    input_dir: str,
    sql: str = GENRE_SUMMARY_SQL,
    args: dict | None = None,
    save_as: str | None = "genre_summary",
    person_id: int = DEFAULT_PERSON_ID,
    artist: str = DEFAULT_ARTIST,
) -> DataFrame:
    """Build and register the performer's refined tables, then run ``sql`` over them by name."""
    artist_jobs.artist_refined_build(spark, input_dir, person_id, artist, register=True)
    lake = artist_jobs.artist_lake(spark, input_dir, person_id)
    params = {"min_votes": 100} if args is None and ":min_votes" in sql else (args or {})
    return run_sql(spark, sql, params, (lake, save_as) if save_as else None)
