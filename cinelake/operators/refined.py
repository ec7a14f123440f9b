"""Trusted → refined: reconcile the export with the API and keep one row per film.

Refined rules (applied after the merge):

1. rows whose imdb_id is null or empty are dropped;
2. per imdb_id one row is kept: the highest vote_count, then the smallest
   original_title, budget, popularity, revenue, vote_average and release-date text,
   nulls last throughout;
3. release_date becomes a date when it is valid ``yyyy-MM-dd`` text, else null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.casts import csv_double, csv_int, release_date

# Output of the merge: API columns followed by the two export-only columns.
MERGED_COLUMNS = schemas.API_MOVIE_COLUMNS + ["genre_act", "yearLaunch"]

# Export column → refined column.
EXPORT_RENAMES = {
    "id": "imdb_id",
    "tituloPincipal": "original_title",
    "generoArtista": "genre_act",
    "notaMedia": "vote_average",
    "numeroVotos": "vote_count",
    "anoLancamento": "yearLaunch",
}


def export_films(csv_movies: DataFrame) -> DataFrame:
    """Trusted export films under refined names: imdb_id, original_title, genre_act, vote_average, vote_count, yearLaunch."""
    missing = [c for c in EXPORT_RENAMES if c not in csv_movies.columns]
    if missing:
        raise ValueError(f"export films lack columns {missing}")
    return csv_movies.withColumnsRenamed(EXPORT_RENAMES).select(*EXPORT_RENAMES.values())


def missing_from_api(export: DataFrame, api_rows: DataFrame) -> DataFrame:
    """Export rows whose imdb_id matches no API row exactly; repeats stay."""
    return export.join(api_rows.select("imdb_id"), "imdb_id", "left_anti")


def merge_sources(api_rows: DataFrame, missing: DataFrame) -> DataFrame:
    """API rows followed by the export-only rows, columns matched by name, absent ones null."""
    api = api_rows.select(*schemas.API_MOVIE_COLUMNS)
    export = missing.withColumn("vote_count", F.col("vote_count").cast("bigint"))
    return api.unionByName(export, allowMissingColumns=True).select(*MERGED_COLUMNS)


def _asc_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def keep_one_per_film(rows: DataFrame, leading: list[Column] | None = None, extra: list[str] | None = None,
                      per: list[str] | None = None, totals: list[Column] | None = None) -> DataFrame:
    """Apply refined rules 1 and 2: one row per non-empty imdb_id, chosen by the rule order.

    ``leading`` sort keys, when given, come before the rule order, ``extra``
    columns travel with the chosen row, ``per`` adds grouping columns (one
    row per film and, say, ingest date) and ``totals`` aggregates over all rows of the film.  The choice is a ``min`` over a struct
    whose leading fields encode the order, so it runs as an aggregate with a
    map-side partial step: a film with very many rows is reduced where the rows
    are, not gathered into one task.
    """
    order = list(leading or []) + [F.col("vote_count").isNull(), F.bitwise_not(F.col("vote_count"))]
    for c in ("original_title", "budget", "popularity", "revenue", "vote_average", "release_date"):
        order = order + _asc_nulls_last(c)
    payload = schemas.API_MOVIE_COLUMNS[1:] + list(extra or [])
    keys = ["imdb_id"] + list(per or [])
    keyed = rows.where(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != "")).select(
        *(["*"] if totals else keys),
        F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload]).alias("row"),
    )
    chosen = keyed.groupBy(*keys).agg(F.min("row").alias("row"), *(totals or []))
    return chosen.select(*keys, *[F.col(f"row.{c}").alias(c) for c in payload], *chosen.columns[len(keys) + 1 :])


def refined_rows(api_rows: DataFrame, export: DataFrame, n_rows: str | None = None, per: list[str] | None = None) -> DataFrame:
    """Kept row per film of ``merge_sources(api_rows, missing_from_api(export, api_rows))``.

    Every film comes wholly from one side: export rows of a film the API has are
    dropped by the anti join.  The same choice is one aggregate over both sides
    with the source as the leading sort key (API rows first), so the API rows are
    read once and no join is needed.  Pass export rows already reduced to
    distinct film attributes (see :func:`export_film_attributes`); film attributes
    repeat on every credit row, and the reduction happens with a cheap hash
    aggregate before this sort-based choice.

    Where ``n_rows`` names a column of ``export`` that says for how many export rows a row stands,
    ``n_added`` has the number of export rows of each film that the API lacks, else 0.  Columns ``per``
    of both sides (a person, say) make every combination of them a model of its own.
    """
    per = per or []
    api = api_rows.select(*per, *schemas.API_MOVIE_COLUMNS).withColumn("_source", F.lit(0)).withColumn("_rows", F.lit(0))
    films = export.select(
        *per,
        "imdb_id",
        "original_title",
        F.lit(None).cast("bigint").alias("budget"),
        F.lit(None).cast("double").alias("popularity"),
        F.lit(None).cast("bigint").alias("revenue"),
        F.col("vote_average").cast("double").alias("vote_average"),
        F.col("vote_count").cast("bigint").alias("vote_count"),
        F.lit(None).cast("string").alias("release_date"),
        (F.col(n_rows) if n_rows else F.lit(0)).alias("_rows"),
    ).withColumn("_source", F.lit(1))
    added = F.when(F.min("_source") == 1, F.sum("_rows")).otherwise(0).alias("n_added")
    return keep_one_per_film(api.unionByName(films), leading=[F.col("_source")], per=per, totals=[added] if n_rows else None)


def export_film_attributes(export_rows: DataFrame, per: list[str] | None = None) -> DataFrame:
    """Distinct film attributes of raw export rows, typed: imdb_id, original_title, vote_average, vote_count.

    The raw text is de-duplicated first (a hash aggregate with a map-side partial
    step), so the casts run once per distinct value set rather than once per credit.
    Columns ``per`` are kept beside them.
    """
    per = per or []
    title = next(c for c in ("tituloPincipal", "tituloPrincipal") if c in export_rows.columns)
    distinct = export_rows.select(
        *per, F.col("id").alias("imdb_id"), F.col(title).alias("original_title"), "notaMedia", "numeroVotos"
    ).distinct()
    return distinct.select(
        *per,
        "imdb_id",
        "original_title",
        csv_double("notaMedia").alias("vote_average"),
        csv_int("numeroVotos").cast("bigint").alias("vote_count"),
    )


def refined_movies(kept: DataFrame) -> DataFrame:
    """Descriptive columns of each kept row, with the release date parsed (rule 3)."""
    return kept.select(
        "imdb_id", "original_title", "popularity", "vote_count", "vote_average",
        release_date("release_date").alias("release_date"),
    )


def refined_values(kept: DataFrame) -> DataFrame:
    """Key, budget and revenue of each kept row."""
    return kept.select(*schemas.REFINED_VALUE_COLUMNS)


def genre_pairs(released: DataFrame) -> DataFrame:
    """(imdb_id, genero_id, genero_name) of every genre element of films with a non-empty key."""
    return released.where(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != "")).select(
        "imdb_id", F.explode("genres").alias("g")
    ).select("imdb_id", F.col("g.id").alias("genero_id"), F.col("g.name").alias("genero_name"))


def refined_genres(released: DataFrame) -> DataFrame:
    """One row per genre id with its smallest spelling."""
    return (
        genre_pairs(released)
        .where(F.col("genero_id").isNotNull())
        .groupBy("genero_id")
        .agg(F.min("genero_name").alias("genero_name"))
    )


def refined_movie_genres(released: DataFrame) -> DataFrame:
    """Distinct (imdb_id, genero_id) pairs."""
    return genre_pairs(released).where(F.col("genero_id").isNotNull()).select("imdb_id", "genero_id").distinct()
