"""Raw → trusted: the export's film rows and genre tables, and the API's released films.

Trusted tables are bags: repeated export rows and repeated API responses stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.casts import csv_double, csv_int
from cinelake.functions.documents import parse_detail
from cinelake.functions.genres import genre_tokens
from cinelake.operators.ranking import dense_index
from cinelake.sources.responses import accepted


def artist_rows(export: DataFrame, artist: str) -> DataFrame:
    """Rows crediting exactly ``artist`` (case, white space and Unicode form count; null never matches)."""
    return export.where(F.col("nomeArtista") == F.lit(artist))


def title_column(export: DataFrame) -> str:
    """The export's title column; both spellings of its header are accepted."""
    for name in ("tituloPincipal", "tituloPrincipal"):
        if name in export.columns:
            return name
    raise ValueError("the export has no title column (tituloPincipal or tituloPrincipal)")


def csv_movies(rows: DataFrame) -> DataFrame:
    """Trusted export films: key, title, performer gender, typed rating, votes and year."""
    return rows.select(
        "id",
        F.col(title_column(rows)).alias("tituloPincipal"),
        "generoArtista",
        csv_double("notaMedia").alias("notaMedia"),
        csv_int("numeroVotos").alias("numeroVotos"),
        csv_int("anoLancamento").alias("anoLancamento"),
    )


def typed_export(export: DataFrame) -> DataFrame:
    """The whole export's numeric fields typed; unparseable text becomes null."""
    return export.select(
        "id",
        csv_double("notaMedia").alias("notaMedia"),
        csv_int("numeroVotos").alias("numeroVotos"),
        csv_int("anoLancamento").alias("anoLancamento"),
        csv_int("tempoMinutos").alias("tempoMinutos"),
    )


def genre_token_rows(rows: DataFrame) -> DataFrame:
    """One row per export row and genre token (a bag)."""
    return rows.select("id", F.explode(genre_tokens("genero")).alias("genero"))


def csv_genre_dim(rows: DataFrame) -> DataFrame:
    """Distinct genre tokens numbered 1..N by code-point order: ``ID``, ``genero``."""
    return dense_index(genre_token_rows(rows).select("genero"), "genero", "ID")


def csv_genre_bridge(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """``FilmeID``, ``GeneroID`` for every row and token, duplicates kept."""
    ids = dim.select(F.col("genero").alias("_token"), F.col("ID").alias("GeneroID"))
    tokens = genre_token_rows(rows).select(F.col("id").alias("FilmeID"), F.col("genero").alias("_token"))
    return tokens.join(ids, "_token").select("FilmeID", "GeneroID")


def api_documents(detail_responses: DataFrame) -> DataFrame:
    """Accepted film-detail responses with their parsed document in ``doc``."""
    return accepted(detail_responses).withColumn("doc", parse_detail("body"))


def released_rows(detail_responses: DataFrame) -> DataFrame:
    """Released films with an imdb_id (empty text passes): trusted columns, genres and ingest date."""
    return keep_released(api_documents(detail_responses))


def landed_documents(bodies: DataFrame) -> DataFrame:
    """Parsed documents from landed JSON Lines (every line was an accepted body), keyed by their ``id``."""
    return bodies.withColumn("doc", parse_detail("body")).withColumn("movie_id", F.col("doc.id"))


def keep_released(docs: DataFrame) -> DataFrame:
    """From parsed documents, the released films with an imdb_id, in trusted columns."""
    return docs.where((F.col("doc.status") == "Released") & F.col("doc.imdb_id").isNotNull()).select(
        *[F.col(f"doc.{c}").alias(c) for c in schemas.API_MOVIE_COLUMNS],
        F.col("doc.genres").alias("genres"),
        "ingest_date",
        "movie_id",
    )


def api_movies(released: DataFrame) -> DataFrame:
    """Trusted API films, one row per kept response, with their ingest date."""
    return released.select(*schemas.API_MOVIE_COLUMNS, "ingest_date")


def _genre_elements(released: DataFrame) -> DataFrame:
    return released.select("imdb_id", F.explode("genres").alias("genre"))


def api_genre_dim(released: DataFrame) -> DataFrame:
    """Distinct (genero_id, genero_name) pairs; one id with two spellings gives two rows."""
    return _genre_elements(released).select(
        F.col("genre.id").alias("genero_id"), F.col("genre.name").alias("genero_name")
    ).distinct()


def api_genre_bridge(released: DataFrame) -> DataFrame:
    """``imdb_id``, genre ``id`` for every genre element of every kept response (a bag)."""
    return _genre_elements(released).select("imdb_id", F.col("genre.id").alias("id"))
