"""Inputs of one performer's run, and of the whole catalogue, as lazy frames.

A performer is selected twice, because nothing links the two sources: by person
id on the API side (the films of the latest accepted credits document) and by
exact name in the film export.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import refined, trusted
from cinelake.operators.credits import cast_ids
from cinelake.sources import tables
from cinelake.sources.lake import materialise

DEFAULT_PERSON_ID = 424242
DEFAULT_ARTIST = "Liora Vantessa"


@dataclass
class Selection:
    """Trusted inputs and refined tables of one run; every attribute is a lazy DataFrame.

    The kept API rows feed the films, the genre dimension and the bridge.  A job
    that uses more than one of them sets ``share``: the rows are then parsed from
    JSON once and written to the shared checkpoint folder, and every consumer
    reads that copy instead of scanning and parsing the response bodies again.  A
    job with a single consumer reads the bodies directly and writes nothing.
    """

    parsed: DataFrame  # kept API responses with genres, straight from the bodies
    export_rows: DataFrame  # export rows of the run, all text
    share: bool = False

    @cached_property
    def released(self) -> DataFrame:
        if not self.share:
            return self.parsed
        return materialise(self.parsed, "released")

    @cached_property
    def csv_movies(self) -> DataFrame:
        return trusted.csv_movies(self.export_rows)

    @cached_property
    def export_films(self) -> DataFrame:
        return refined.export_films(self.csv_movies)

    @cached_property
    def api_movies(self) -> DataFrame:
        return trusted.api_movies(self.released)

    @cached_property
    def missing(self) -> DataFrame:
        return refined.missing_from_api(self.export_films, self.released)

    @cached_property
    def merged(self) -> DataFrame:
        return refined.merge_sources(self.released, self.missing)

    @cached_property
    def kept(self) -> DataFrame:
        return refined.refined_rows(self.released, refined.export_film_attributes(self.export_rows))

    @cached_property
    def movies(self) -> DataFrame:
        return refined.refined_movies(self.kept)

    @cached_property
    def values(self) -> DataFrame:
        return refined.refined_values(self.kept)

    @cached_property
    def genres(self) -> DataFrame:
        return refined.refined_genres(self.released)

    @cached_property
    def movie_genres(self) -> DataFrame:
        return refined.refined_movie_genres(self.released)


def artist_selection(
    spark: SparkSession, input_dir: str, person_id: int = DEFAULT_PERSON_ID, artist: str = DEFAULT_ARTIST,
    share: bool = False,
) -> Selection:
    """The performer's films: details of the person's cast ids, and export rows of the name."""
    persons = tables.person_credit_responses(spark, input_dir).where(f"person_id = {int(person_id)}")
    film_ids = cast_ids(persons).select("movie_id").distinct()
    details = tables.detail_responses(spark, input_dir).join(film_ids, "movie_id", "left_semi")
    # Stored before any body is parsed: Spark would otherwise move the JSON filters
    # below the join and parse the whole catalogue to keep one performer's films.
    details = materialise(details.where("http_status = 200"), "performer-details")
    return Selection(
        parsed=trusted.released_rows(details),
        export_rows=trusted.artist_rows(tables.film_export(spark, input_dir), artist),
        share=share,
    )


def catalogue_selection(spark: SparkSession, input_dir: str, share: bool = False) -> Selection:
    """Every accepted detail document and every export row."""
    return Selection(
        parsed=trusted.released_rows(tables.detail_responses(spark, input_dir)),
        export_rows=tables.film_export(spark, input_dir),
        share=share,
    )
