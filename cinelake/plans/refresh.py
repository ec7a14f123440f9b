"""Scheduled runs of the lake: ``refresh_lake`` for everything recorded, ``landing_date_run`` for one landing date.

``refresh_lake`` works in three steps:

1. land the film and series exports as the run date's pipe-delimited snapshots,
   and every recorded API response as dated JSON Lines plus rejects;
2. build the trusted export tables from the landed film snapshot and the trusted
   API tables from the landed JSON Lines;
3. build the performer's refined tables (registered in the catalog) and the
   catalogue's refined tables from the recorded responses and the export.

Each step replaces only what it owns, so rerunning a date is safe.  Returns one
row per table written, with its row count.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import trusted
from cinelake.plans import artist, catalogue, landing, trusted_zone, upsert
from cinelake.plans.selection import DEFAULT_ARTIST, DEFAULT_PERSON_ID, Selection
from cinelake.session import lake_for, scratch_folder
from cinelake.sources import tables
from cinelake.sources.lake import Lake, materialise

DEFAULT_LANDING_DATE = dt.date(2023, 11, 17)


def refresh_lake(
    spark: SparkSession,
    input_dir: str,
    day: dt.date = landing.DEFAULT_RUN_DATE,
    person_id: int = DEFAULT_PERSON_ID,
    artist_name: str = DEFAULT_ARTIST,
) -> DataFrame:
    """Land, build trusted from raw and build refined for run date ``day``; returns rows written per table."""
    written = {
        ("raw", "film_snapshot"): landing.land_film_csv_snapshot(spark, input_dir, day),
        ("raw", "series_snapshot"): landing.land_series_csv_snapshot(spark, input_dir, day),
    }
    landed = landing.land_api_responses_raw(spark, input_dir)
    written[("raw", "api_landing_counts")] = landed
    written[("trusted", "csv_movies")] = trusted_zone.csv_to_trusted(spark, input_dir, artist_name, snapshot_day=day)
    written[("trusted", "api_movies")] = trusted_zone.api_details_to_trusted(spark, input_dir, from_raw=True)
    written[("refined", f"artist-{person_id}.movies")] = artist.artist_refined_build(
        spark, input_dir, person_id, artist_name
    )
    written[("refined", "catalogue.movies")] = catalogue.catalogue_refined_build(spark, input_dir)
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), "n_rows"
        )
        for (zone, name), df in written.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def withdraw_date(spark: SparkSession, input_dir: str, root: str, day: dt.date) -> DataFrame:
    """Take the film details of one landing date out of the lake and out of the refined film table at ``root``; returns that table.

    The raw bodies move aside, the trusted API tables lose the date's partitions, and films that it supplied
    return to the row of their next latest date.  A date that never landed changes nothing.
    """
    lake = trusted_zone.zones_lake(spark, input_dir)
    landing.put_in_place(spark, lake, "api/details", day, None)
    lake.drop("raw", "api_rejects", [("details", day)])
    for table in ("api_movies", "api_movie_genres", "api_genres_by_date"):
        lake.drop("trusted", table, [(day,)])
    trusted_zone.write_api_genres(lake)
    return upsert.withdraw_date(spark, root, day)


def withdraw_landing_date(spark: SparkSession, input_dir: str, day: dt.date = DEFAULT_LANDING_DATE, root: str | None = None) -> DataFrame:
    """Bring the lake and the refined film table at ``root`` (default: a new one) up to date, then withdraw one landing date."""
    root = root or scratch_folder(spark, "refined-upsert")
    landing.land_api_responses_raw(spark, input_dir)
    trusted_zone.api_details_to_trusted(spark, input_dir)
    catalogue.upsert_refined_movies(spark, input_dir, root)
    return withdraw_date(spark, input_dir, root, day)


def landing_date_run(spark: SparkSession, input_dir: str, day: dt.date = DEFAULT_LANDING_DATE) -> DataFrame:
    """Whole run for the responses that landed on ``day``: raw, trusted and a refined catalogue of that day.

    Replaces the day's raw bodies and rejects, and its partition of trusted
    ``api_movies`` and ``api_movie_genres``, from which ``api_genres`` follows; other dates
    stay as they are.  The refined tables combine the day's films with the whole
    export and have a folder of their own per day.  Returns the refined films.
    """
    landing.land_responses(spark, input_dir, day)
    details = tables.detail_responses(spark, input_dir).where(F.col("ingest_date") == F.lit(day))
    released = materialise(trusted.released_rows(details), "released")
    trusted_zone.write_api_tables(trusted_zone.zones_lake(spark, input_dir), released, [day])
    lake = Lake(spark, lake_for(spark, input_dir, f"catalogue-{day.isoformat()}"))
    return catalogue.write_refined(Selection(parsed=released, export_rows=tables.film_export(spark, input_dir)), lake)
