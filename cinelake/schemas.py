"""Declared schemas of the raw inputs, the parsed documents and the zone tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the film credit export, in file order.
FILM_EXPORT_COLUMNS = [
    "id", "tituloPincipal", "tituloOriginal", "anoLancamento", "tempoMinutos", "genero",
    "notaMedia", "numeroVotos", "generoArtista", "personagem", "nomeArtista",
    "anoNascimento", "anoFalecimento", "profissao", "titulosMaisConhecidos",
]

# The series export has the same layout plus the end year after the start year.
SERIES_EXPORT_COLUMNS = [
    "id", "tituloPincipal", "tituloOriginal", "anoLancamento", "anoTermino", "tempoMinutos",
    "genero", "notaMedia", "numeroVotos", "generoArtista", "personagem", "nomeArtista",
    "anoNascimento", "anoFalecimento", "profissao", "titulosMaisConhecidos",
]

# Numeric text fields of the export that the trusted zone types.
EXPORT_DOUBLE_FIELDS = ["notaMedia"]
EXPORT_INT_FIELDS = ["numeroVotos", "anoLancamento", "tempoMinutos"]

GENRE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

# A film-detail document as the API returns it (fields read by name).
MOVIE_DETAIL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("runtime", T.LongType()),
    T.StructField("adult", T.BooleanType()),
    T.StructField("genres", T.ArrayType(GENRE)),
])

CAST_CREDIT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("character", T.StringType()),
    T.StructField("credit_id", T.StringType()),
    T.StructField("order", T.LongType()),
])

# A person-credits document; crew entries are not used downstream.
PERSON_CREDITS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cast", T.ArrayType(CAST_CREDIT)),
])

LISTED_MOVIE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
    T.StructField("adult", T.BooleanType()),
])

# One page of the top-rated listing.
TOP_RATED_PAGE = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("results", T.ArrayType(LISTED_MOVIE)),
    T.StructField("total_pages", T.LongType()),
    T.StructField("total_results", T.LongType()),
])

# Trusted API film table (one row per kept response, repeats kept).
API_MOVIE_COLUMNS = [
    "imdb_id", "original_title", "budget", "popularity", "revenue",
    "vote_average", "vote_count", "release_date",
]

# Columns of the refined film and money tables.
REFINED_MOVIE_COLUMNS = [
    "imdb_id", "original_title", "popularity", "vote_count", "vote_average", "release_date",
]
REFINED_VALUE_COLUMNS = ["imdb_id", "budget", "revenue"]

# Response tables: key column per source, and the source labels used in reports.
RESPONSE_SOURCES = {
    "details": ("movie_detail_responses", "movie_id"),
    "person_credits": ("person_credit_responses", "person_id"),
    "top_rated": ("top_rated_responses", "page"),
}
