"""Data-quality checks of the film export: field validity, quarantine, copies and name spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.casts import csv_double, csv_int, csv_int_has_fraction
from cinelake.functions.genres import genre_tokens
from cinelake.functions.names import fold_name

UNKNOWN = "\\N"  # the export's marker for an unknown value

CHECKED_FIELDS = ["notaMedia", "numeroVotos", "anoLancamento", "tempoMinutos"]

#: Rows of the export that one task compares as a whole.
TASK_ROWS = 750_000


def cast_field(name: str) -> Column:
    """The export cast of a checked field: double for the rating, int otherwise."""
    return csv_double(name) if name in schemas.EXPORT_DOUBLE_FIELDS else csv_int(name)


def truncated_field(name: str) -> Column:
    """An int field that is valid only because its '.' fraction is dropped."""
    if name in schemas.EXPORT_DOUBLE_FIELDS:
        return F.lit(False)
    return csv_int_has_fraction(name)


def bad_field(name: str) -> Column:
    """Non-null, not the unknown marker, and not castable; a truncated int also counts as bad."""
    c = F.col(name)
    malformed = c.isNotNull() & (c != F.lit(UNKNOWN)) & cast_field(name).isNull()
    return malformed | truncated_field(name)


def validation_report(export: DataFrame) -> DataFrame:
    """Per checked column: rows, nulls, unknown markers, valid, truncated and bad values, in one scan."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name in CHECKED_FIELDS:
        c = F.col(name)
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__null"),
            F.count_if(c == F.lit(UNKNOWN)).alias(f"{name}__unknown"),
            F.count_if(cast_field(name).isNotNull()).alias(f"{name}__valid"),
            F.count_if(truncated_field(name)).alias(f"{name}__truncated"),
        ]
    wide = export.agg(*aggs)
    per_column = F.explode(
        F.array(*[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__null").alias("n_null"),
                F.col(f"{name}__unknown").alias("n_unknown"),
                F.col(f"{name}__valid").alias("n_valid"),
                F.col(f"{name}__truncated").alias("n_truncated"),
            )
            for name in CHECKED_FIELDS
        ])
    )
    return wide.select("n_rows", per_column.alias("c")).select(
        "c.column_name", "n_rows", "c.n_null", "c.n_unknown", "c.n_valid", "c.n_truncated",
        (F.col("n_rows") - F.col("c.n_null") - F.col("c.n_unknown") - F.col("c.n_valid")).alias("n_bad"),
    )


def with_reasons(export: DataFrame) -> DataFrame:
    """Adds ``reasons``: the sorted names of the row's bad fields (empty when clean)."""
    return export.withColumn(
        "reasons",
        F.array_compact(F.array(*[F.when(bad_field(n), F.lit(n)) for n in sorted(CHECKED_FIELDS)])),
    )


def duplicate_rows(df: DataFrame, columns: list[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies (nulls equal nulls).

    Whole rows are the keys, so a task holds all its different rows in memory.  They are
    dealt out first, over as many tasks as keep each near ``task_rows``.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // task_rows))
    return (
        df.select(*columns).repartition(tasks, *columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
        .select(*columns, "n_copies")
    )


def name_variants(export: DataFrame) -> DataFrame:
    """Folded names spelled in at least two raw ways, with the spellings and their rows.

    Raw names are first reduced to one row per spelling, so Python folds each
    distinct spelling once, however many rows carry it.
    """
    spellings = (
        export.where(F.col("nomeArtista").isNotNull())
        .groupBy("nomeArtista")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded_name", fold_name("nomeArtista"))
    )
    return (
        spellings.groupBy("folded_name")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("n").alias("n_rows"),
            F.sort_array(F.collect_list("nomeArtista")).alias("spellings"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def artist_genre_profile(export: DataFrame) -> DataFrame:
    """Distinct films per (name, genre token); the distinct count runs as a two-level aggregate."""
    return (
        export.where(F.col("nomeArtista").isNotNull())
        .select("nomeArtista", "id", F.explode(genre_tokens("genero")).alias("genero"))
        .groupBy("nomeArtista", "genero")
        .agg(F.count_distinct("id").alias("n_movies"))
    )


def approx_distinct_names_per_genre(export: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct credited names per genre token, from mergeable HLL sketches.

    Sketches are built per task and merged, so no name list is gathered.  While a
    sketch holds few values it stores them as exact coupons, so small counts come
    out exact; with ``lg_config_k = 14`` the relative error of large counts is
    about 0.8%.
    """
    # Sketches pass over empty text, so every name gets a letter in front.
    return (
        export.select("nomeArtista", F.explode(genre_tokens("genero")).alias("genero"))
        .groupBy("genero")
        .agg(F.hll_sketch_agg(F.concat(F.lit("n"), "nomeArtista"), lg_config_k).alias("sketch"))
        .select("genero", F.hll_sketch_estimate("sketch").alias("n_artists"))
    )
