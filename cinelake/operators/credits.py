"""Person credits: the film ids each person's latest accepted credits document lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.documents import parse_person_credits
from cinelake.sources.responses import latest_accepted


def cast_ids(person_responses: DataFrame) -> DataFrame:
    """One row per element of the latest accepted document's cast array, in array order.

    Columns person_id, cast_position (0-based), movie_id and character.  Crew is
    ignored; repeated ids within one array stay as separate rows.
    """
    latest = latest_accepted(person_responses, "person_id")
    return latest.select("person_id", F.posexplode(parse_person_credits("body").getField("cast")).alias("pos", "c")).select(
        "person_id",
        F.col("pos").cast("int").alias("cast_position"),
        F.col("c.id").alias("movie_id"),
        F.col("c.character").alias("character"),
    )
