"""Incremental refined film table keyed by imdb_id, merged one landing date at a time.

For every key the row comes from its latest landing date, and within that date the
refined rules choose the row.  So the table does not depend on the order in which dates
are merged, and merging a date again changes nothing.

Each date is stored as a small delta: the chosen row of every film that landed on it.  All pending
dates are written in one job, and then each is committed by itself, so a stopped run keeps the
dates it has committed and the cost of a date follows its own size.  Once many deltas
have gathered they are folded into a base table, of which only the key buckets that hold
newer rows are written again.  Deltas are kept, so a date can be withdrawn: the films it
supplied return to the row of their next latest date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.casts import release_date
from cinelake.operators.refined import keep_one_per_film
from cinelake.sources.lake import Lake

UPSERT_COLUMNS = [
    "imdb_id", "original_title", "popularity", "vote_count", "vote_average", "release_date",
    "budget", "revenue", "last_ingest_date",
]
DATE, BUCKET = "last_ingest_date", "bucket"
#: Key buckets of the base table, and deltas that may wait beside it.
BUCKETS, MOST_DELTAS = 64, 100


def _deltas(lake: Lake) -> list[str]:
    state = lake.manifest("refined", "film_deltas")
    return state.folders if state else []


def merged_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Dates whose films are in the table at ``root``, or that were merged without any."""
    state = Lake(spark, root).manifest("refined", "film_deltas")
    return sorted(map(dt.date.fromisoformat, state.facts["dates"])) if state else []


def per_date(released: DataFrame) -> DataFrame:
    """The row that the refined rules choose for each film and landing date."""
    rows = keep_one_per_film(released, per=["ingest_date"])
    return rows.select(
        "imdb_id", "original_title", "popularity", "vote_count", "vote_average", release_date("release_date").alias("release_date"),
        "budget", "revenue", F.col("ingest_date").alias(DATE),
    )


def latest(rows: DataFrame) -> DataFrame:
    """One row per film, of its latest date; ``rows`` have each film at most once per date."""
    row = F.max_by(F.struct(*UPSERT_COLUMNS[1:]), DATE).alias("row")
    return rows.groupBy("imdb_id").agg(row).select("imdb_id", "row.*")


def latest_films(released: DataFrame) -> DataFrame:
    """What the table holds after every date of ``released`` is merged, without storing it."""
    return latest(per_date(released))


def read_films(spark: SparkSession, root: str) -> DataFrame:
    """The table as of its newest commit: the base and the deltas beside it, or all deltas where the base holds one that was replaced."""
    lake = Lake(spark, root)
    base, deltas = lake.manifest("refined", "film_base"), _deltas(lake)
    folded = set(base.facts["deltas"]) if base else set()
    if not folded or folded - set(deltas):
        return latest(lake.read("refined", "film_deltas"))
    newer = lake.read("refined", "film_deltas", [f for f in deltas if f not in folded])
    return latest(lake.read("refined", "film_base").drop(BUCKET).unionByName(newer))


def merge_dates(spark: SparkSession, released: DataFrame, root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Merge the kept API rows of ``dates`` (default: every date not merged yet) into the table at ``root`` and return it.

    Dates already merged may be merged again; their new rows replace the old ones.
    """
    lake, merged = Lake(spark, root), merged_dates(spark, root)
    if dates is None:
        dates = [r[0] for r in released.select("ingest_date").distinct().collect() if r[0] not in merged]
    if dates or not lake.manifest("refined", "film_deltas"):
        films = per_date(released.where(F.col("ingest_date").isin(dates)))
        staged = lake.stage(films, "refined", "film_deltas", [DATE])
        for day in sorted(dates) or [None]:
            merged = sorted({*merged, day} - {None})
            own = [f for f in staged if f.startswith(f"{DATE}={day}/")]
            lake.publish(own, films.schema, [DATE], "refined", "film_deltas", [(day,)], {"dates": [d.isoformat() for d in merged]})
    fold(spark, root)
    return read_films(spark, root)


def withdraw_date(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Take a landing date out of the table at ``root`` and return it; a date that was never merged changes nothing."""
    lake, merged = Lake(spark, root), merged_dates(spark, root)
    if day in merged:
        state = lake.manifest("refined", "film_deltas")
        left = {"dates": [d.isoformat() for d in merged if d != day]}
        lake.publish([], state.schema, [DATE], "refined", "film_deltas", [(day,)], left)
        fold(spark, root)
    return read_films(spark, root)


def fold(spark: SparkSession, root: str, most_deltas: int | None = None) -> None:
    """Fold the deltas into the base once more than ``most_deltas`` wait, or where the base holds one that was replaced.

    Only buckets with films of the waiting or replaced dates are written again.
    """
    lake = Lake(spark, root)
    deltas = _deltas(lake)
    base = lake.manifest("refined", "film_base")
    folded = set(base.facts["deltas"]) if base else set()
    gone, waiting = folded - set(deltas), [f for f in deltas if f not in folded]
    if not gone and len(waiting) <= (MOST_DELTAS if most_deltas is None else most_deltas):
        return
    bucket = F.pmod(F.xxhash64("imdb_id"), F.lit(BUCKETS)).cast("int").alias(BUCKET)
    touched = lake.read("refined", "film_deltas", waiting).select(bucket)
    if gone:
        dates = [dt.date.fromisoformat(f.split("/")[0].split("=")[1]) for f in gone]
        touched = touched.union(lake.read("refined", "film_base").where(F.col(DATE).isin(dates)).select(BUCKET))
    buckets = [r[0] for r in touched.distinct().collect()]
    films = latest(lake.read("refined", "film_deltas").where(bucket.isin(buckets))).withColumn(BUCKET, bucket)
    lake.publish(lake.stage(films, "refined", "film_base", [BUCKET]), films.schema, [BUCKET], "refined", "film_base", [(b,) for b in buckets], {"deltas": deltas})
