"""Expected results of the jobs, stated independently as DuckDB SQL over the input tables.

Each statement reads the input tables registered as views under their own names
(``film_credits_csv``, ``movie_detail_responses``, ...) and returns the rows the
job of the same name must return.  The test suite runs both engines and compares
the results as multisets.  JSON is read with DuckDB's own functions, with
the same typing rules: a number where text is declared is read as its text, and
a value of another JSON type where a number is declared is null.
"""

from __future__ import annotations


def _str(path: str, src: str = "body") -> str:
    return f"json_extract_string({src}, '{path}')"


def _big(path: str, src: str = "body") -> str:
    return (f"CASE WHEN json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({src}, '{path}') AS BIGINT) END")


def _dbl(path: str, src: str = "body") -> str:
    return (f"CASE WHEN json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string({src}, '{path}') AS DOUBLE) END")


REASON = """CASE WHEN http_status IS NULL THEN 'no_response'
     WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR)
     WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
     WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
     ELSE 'ok' END"""

GENRES_TYPE = """'[{"id": "BIGINT", "name": "VARCHAR"}]'"""
CAST_TYPE = """'[{"id": "BIGINT", "character": "VARCHAR"}]'"""

CSV_DOUBLE = "CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
CSV_INT = "TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)"
CSV_INT_FRACTION = "(" + CSV_INT + " IS NOT NULL AND regexp_extract(trim({c}), '^([+-]?[0-9]+)([.][0-9]*)?$', 2) <> '')"
PARSE_DATE = "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


def csv_double(c: str) -> str:
    """DuckDB form of the export's double cast."""
    return CSV_DOUBLE.format(c=c)


def csv_int(c: str) -> str:
    """DuckDB form of the export's int cast."""
    return CSV_INT.format(c=c)


def parse_date(c: str) -> str:
    """DuckDB form of the release-date parse."""
    return PARSE_DATE.format(c=c)


# Accepted detail documents, their typed fields, and the released films with a key.
DETAIL_CTES = f"""
det AS (SELECT movie_id, http_status, fetched_at, ingest_date, body, {REASON} AS reason FROM movie_detail_responses),
acc AS (SELECT movie_id, fetched_at, ingest_date, body FROM det WHERE reason = 'ok'),
doc AS (
  SELECT movie_id, fetched_at, ingest_date, body,
         {_str('$.imdb_id')} AS imdb_id, {_str('$.original_title')} AS original_title, {_str('$.status')} AS status,
         {_big('$.budget')} AS budget, {_dbl('$.popularity')} AS popularity, {_big('$.revenue')} AS revenue,
         {_dbl('$.vote_average')} AS vote_average, {_big('$.vote_count')} AS vote_count,
         {_str('$.release_date')} AS release_date,
         from_json(json_extract(body, '$.genres'), {GENRES_TYPE}) AS genres
  FROM acc),
rel AS (SELECT * FROM doc WHERE status = 'Released' AND imdb_id IS NOT NULL)"""

# Latest accepted credits document per person, and its cast list.
CAST_CTES = f"""
pc AS (SELECT person_id, fetched_at, body, {REASON} AS reason FROM person_credit_responses),
latest_pc AS (
  SELECT person_id, body FROM pc WHERE reason = 'ok'
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY fetched_at DESC, body DESC) = 1),
cast_lists AS (SELECT person_id, from_json(json_extract(body, '$.cast'), {CAST_TYPE}) AS c FROM latest_pc),
cast_ids AS (
  SELECT person_id, CAST(unnest(range(len(c))) AS INTEGER) AS cast_position, unnest(c) AS e FROM cast_lists)"""

KEEP_ORDER = ("vote_count DESC NULLS LAST, original_title ASC NULLS LAST, budget ASC NULLS LAST, "
              "popularity ASC NULLS LAST, revenue ASC NULLS LAST, vote_average ASC NULLS LAST, release_date ASC NULLS LAST")


def _export_films(where: str) -> str:
    return f"""
export AS (
  SELECT id AS imdb_id, tituloPincipal AS original_title, generoArtista AS genre_act,
         {csv_double('notaMedia')} AS vote_average, {csv_int('numeroVotos')} AS vote_count,
         {csv_int('anoLancamento')} AS yearLaunch
  FROM film_credits_csv WHERE {where})"""


def _model(api_where: str, export_where: str) -> str:
    """CTEs api, export, missing, merged, kept, movies, movie_values, pairs, genres, movie_genres."""
    return f"""WITH {DETAIL_CTES},
{CAST_CTES},
api AS (SELECT * FROM rel WHERE {api_where}),
{_export_films(export_where)},
missing AS (SELECT * FROM export e WHERE NOT EXISTS (SELECT 1 FROM api a WHERE a.imdb_id = e.imdb_id)),
merged AS (
  SELECT imdb_id, original_title, budget, popularity, revenue, vote_average, vote_count, release_date,
         CAST(NULL AS VARCHAR) AS genre_act, CAST(NULL AS INTEGER) AS yearLaunch FROM api
  UNION ALL
  SELECT imdb_id, original_title, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), vote_average,
         CAST(vote_count AS BIGINT), CAST(NULL AS VARCHAR), genre_act, yearLaunch FROM missing),
kept AS (
  SELECT * FROM merged WHERE imdb_id IS NOT NULL AND imdb_id <> ''
  QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY {KEEP_ORDER}) = 1),
movies AS (
  SELECT imdb_id, original_title, popularity, vote_count, vote_average, {parse_date('release_date')} AS release_date FROM kept),
movie_values AS (SELECT imdb_id, budget, revenue FROM kept),
pairs AS (
  SELECT imdb_id, g.id AS genero_id, g.name AS genero_name
  FROM (SELECT imdb_id, unnest(genres) AS g FROM api WHERE imdb_id <> '')),
genres AS (SELECT genero_id, min(genero_name) AS genero_name FROM pairs WHERE genero_id IS NOT NULL GROUP BY genero_id),
movie_genres AS (SELECT DISTINCT imdb_id, genero_id FROM pairs WHERE genero_id IS NOT NULL)
"""


ARTIST_MODEL = _model(
    "movie_id IN (SELECT e.id FROM cast_ids WHERE person_id = 424242)",
    "nomeArtista = 'Liora Vantessa'",
)
CATALOGUE_MODEL = _model("TRUE", "TRUE")

SPLIT_FETCH_FAILURES_SQL = f"""
SELECT movie_id, http_status, fetched_at, ingest_date, reason = 'ok' AS accepted, reason
FROM (SELECT *, {REASON} AS reason FROM movie_detail_responses)"""

API_DETAILS_TO_TRUSTED_SQL = f"""WITH {DETAIL_CTES}
SELECT imdb_id, original_title, budget, popularity, revenue, vote_average, vote_count, release_date, ingest_date FROM rel"""

API_GENRE_DIM_SQL = f"""WITH {DETAIL_CTES}
SELECT DISTINCT g.id AS genero_id, g.name AS genero_name FROM (SELECT unnest(genres) AS g FROM rel)"""

API_GENRE_BRIDGE_SQL = f"""WITH {DETAIL_CTES}
SELECT imdb_id, g.id AS id FROM (SELECT imdb_id, unnest(genres) AS g FROM rel)"""

LATEST_DETAIL_PER_MOVIE_SQL = f"""WITH {DETAIL_CTES}
SELECT movie_id, imdb_id, status, popularity, vote_count, fetched_at, ingest_date,
       count(*) OVER (PARTITION BY movie_id) AS n_accepted
FROM doc
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, body DESC) = 1"""

PERSON_CREDITS_TO_CAST_IDS_SQL = f"""WITH {CAST_CTES}
SELECT person_id, cast_position, e.id AS movie_id, e.character AS character FROM cast_ids"""

CAST_CSV_TYPES_SQL = f"""
SELECT id, {csv_double('notaMedia')} AS notaMedia, {csv_int('numeroVotos')} AS numeroVotos,
       {csv_int('anoLancamento')} AS anoLancamento, {csv_int('tempoMinutos')} AS tempoMinutos
FROM film_credits_csv"""

CSV_TO_TRUSTED_SQL = f"""
SELECT id, tituloPincipal, generoArtista, {csv_double('notaMedia')} AS notaMedia,
       {csv_int('numeroVotos')} AS numeroVotos, {csv_int('anoLancamento')} AS anoLancamento
FROM film_credits_csv WHERE nomeArtista = 'Liora Vantessa'"""

_CSV_TOKENS = """
tokens AS (SELECT id, unnest(string_split(genero, ',')) AS genero
           FROM film_credits_csv WHERE nomeArtista = 'Liora Vantessa' AND genero IS NOT NULL),
dim AS (SELECT CAST(row_number() OVER (ORDER BY genero) AS BIGINT) AS ID, genero FROM (SELECT DISTINCT genero FROM tokens))"""

CSV_GENRE_DIM_SQL = f"WITH {_CSV_TOKENS}\nSELECT ID, genero FROM dim"

CSV_GENRE_BRIDGE_SQL = f"WITH {_CSV_TOKENS}\nSELECT t.id AS FilmeID, d.ID AS GeneroID FROM tokens t JOIN dim d ON d.genero = t.genero"

MISSING_FROM_API_SQL = ARTIST_MODEL + "SELECT imdb_id, original_title, genre_act, vote_average, vote_count, yearLaunch FROM missing"

RECONCILIATION_STATUS_SQL = ARTIST_MODEL + "SELECT count(*) AS n_missing, count(*) = 0 AS nothing_to_add FROM missing"

MERGE_SOURCES_SQL = ARTIST_MODEL + "SELECT * FROM merged"

REFINED_MOVIES_SQL = ARTIST_MODEL + "SELECT * FROM movies"
ARTIST_REFINED_BUILD_SQL = REFINED_MOVIES_SQL
REFINED_VALUES_SQL = ARTIST_MODEL + "SELECT * FROM movie_values"
REFINED_GENRES_SQL = ARTIST_MODEL + "SELECT * FROM genres"
REFINED_MOVIE_GENRES_SQL = ARTIST_MODEL + "SELECT * FROM movie_genres"

MOST_RECOGNIZED_MOVIES_SQL = ARTIST_MODEL + """
SELECT imdb_id, original_title, popularity AS measure FROM movies WHERE popularity IS NOT NULL
ORDER BY popularity DESC, imdb_id LIMIT 10"""

MOST_VOTED_MOVIES_SQL = ARTIST_MODEL + """
SELECT imdb_id, original_title, vote_count FROM movies WHERE vote_count IS NOT NULL
ORDER BY vote_count DESC, imdb_id LIMIT 10"""

TOP_REVENUE_MOVIES_SQL = ARTIST_MODEL + """
SELECT m.imdb_id, m.original_title, v.revenue FROM movies m JOIN movie_values v USING (imdb_id)
WHERE v.revenue IS NOT NULL ORDER BY v.revenue DESC, m.imdb_id LIMIT 10"""

TOP_BUDGET_MOVIES_SQL = ARTIST_MODEL + """
SELECT m.imdb_id, m.original_title, v.budget FROM movies m JOIN movie_values v USING (imdb_id)
WHERE v.budget IS NOT NULL ORDER BY v.budget DESC, m.imdb_id LIMIT 10"""

MOST_RECENT_MOVIES_SQL = ARTIST_MODEL + """
SELECT imdb_id, original_title, release_date FROM movies WHERE release_date IS NOT NULL
ORDER BY release_date DESC, imdb_id LIMIT 10"""

MAIN_GENRES_SQL = ARTIST_MODEL + """
SELECT g.genero_id, g.genero_name, count(DISTINCT mg.imdb_id) AS n_movies
FROM movie_genres mg JOIN genres g USING (genero_id) GROUP BY g.genero_id, g.genero_name"""

ARTIST_POPULARITY_SQL = ARTIST_MODEL + """
SELECT count(*) AS n_movies, sum(popularity) AS total_popularity, avg(popularity) AS avg_popularity,
       max(popularity) AS max_popularity FROM movies"""

_GENRE_RATING = """
SELECT g.genero_id, g.genero_name, count(DISTINCT m.imdb_id) AS n_movies, avg(m.vote_average) AS avg_rating
FROM movie_genres mg JOIN movies m USING (imdb_id) JOIN genres g ON g.genero_id = mg.genero_id
GROUP BY g.genero_id, g.genero_name"""

GENRE_AVERAGE_RATING_SQL = ARTIST_MODEL + _GENRE_RATING
CATALOGUE_GENRE_AVERAGE_RATING_SQL = CATALOGUE_MODEL + _GENRE_RATING

DASHBOARD_DATASET_SQL = ARTIST_MODEL + """
SELECT m.imdb_id, m.original_title, m.popularity, m.vote_count, m.vote_average, m.release_date,
       v.budget, v.revenue, mg.genero_id, g.genero_name
FROM movies m LEFT JOIN movie_values v USING (imdb_id)
LEFT JOIN movie_genres mg ON mg.imdb_id = m.imdb_id
LEFT JOIN genres g ON g.genero_id = mg.genero_id"""

FILTERED_DASHBOARD_SQL = ARTIST_MODEL + """
SELECT * FROM movies m
WHERE release_date BETWEEN DATE '2000-01-01' AND DATE '2019-12-31' AND vote_count >= 100
  AND EXISTS (SELECT 1 FROM movie_genres mg WHERE mg.imdb_id = m.imdb_id AND mg.genero_id IN (2))"""

CATALOGUE_REFINED_BUILD_SQL = CATALOGUE_MODEL + "SELECT * FROM movies"

GENRE_RATING_BY_RELEASE_YEAR_SQL = CATALOGUE_MODEL + """
SELECT mg.genero_id, CAST(year(m.release_date) AS INTEGER) AS release_year,
       count(DISTINCT m.imdb_id) AS n_movies, avg(m.vote_average) AS avg_rating
FROM movie_genres mg JOIN movies m USING (imdb_id) WHERE m.release_date IS NOT NULL
GROUP BY 1, 2"""

GENRE_REVENUE_TOTALS_SQL = CATALOGUE_MODEL + """
SELECT mg.genero_id, count(DISTINCT v.imdb_id) AS n_movies, CAST(sum(v.revenue) AS BIGINT) AS total_revenue,
       CAST(sum(v.budget) AS BIGINT) AS total_budget, count(*) FILTER (WHERE v.revenue > 0) AS n_with_revenue
FROM movie_genres mg JOIN movie_values v USING (imdb_id) GROUP BY mg.genero_id"""

TOP_RETURN_ON_BUDGET_SQL = CATALOGUE_MODEL + """
SELECT imdb_id, budget, revenue, CAST(revenue AS DOUBLE) / CAST(budget AS DOUBLE) AS ratio
FROM movie_values WHERE budget > 0 AND revenue > 0 ORDER BY ratio DESC, imdb_id LIMIT 10"""

_CREDITED = """,
credited AS (SELECT DISTINCT nomeArtista, id AS imdb_id FROM film_credits_csv WHERE nomeArtista IS NOT NULL)
"""

ARTIST_POPULARITY_ALL_ARTISTS_SQL = CATALOGUE_MODEL + _CREDITED + """
SELECT c.nomeArtista, count(m.imdb_id) AS n_movies, sum(m.popularity) AS total_popularity,
       avg(m.popularity) AS avg_popularity, max(m.popularity) AS max_popularity
FROM credited c LEFT JOIN movies m USING (imdb_id) GROUP BY c.nomeArtista"""

TOP_MOVIES_PER_ARTIST_SQL = CATALOGUE_MODEL + _CREDITED + """
SELECT nomeArtista, CAST(rank AS INTEGER) AS rank, imdb_id, original_title, popularity FROM (
  SELECT c.nomeArtista, m.imdb_id, m.original_title, m.popularity,
         row_number() OVER (PARTITION BY c.nomeArtista ORDER BY m.popularity DESC, m.imdb_id) AS rank
  FROM credited c JOIN movies m USING (imdb_id) WHERE m.popularity IS NOT NULL)
WHERE rank <= 3"""

ARTIST_GENRE_PROFILE_SQL = """
SELECT nomeArtista, genero, count(DISTINCT id) AS n_movies FROM (
  SELECT nomeArtista, id, unnest(string_split(genero, ',')) AS genero
  FROM film_credits_csv WHERE nomeArtista IS NOT NULL AND genero IS NOT NULL)
GROUP BY 1, 2"""

UPSERT_CTES = f"""WITH {DETAIL_CTES},
cand AS (SELECT *, max(ingest_date) OVER (PARTITION BY imdb_id) AS last_ingest_date FROM rel WHERE imdb_id <> ''),
up AS (
  SELECT * FROM cand WHERE ingest_date = last_ingest_date
  QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY {KEEP_ORDER}) = 1)
"""

UPSERT_REFINED_MOVIES_SQL = UPSERT_CTES + f"""
SELECT imdb_id, original_title, popularity, vote_count, vote_average, {parse_date('release_date')} AS release_date,
       budget, revenue, last_ingest_date FROM up"""

SOURCE_RATING_COMPARISON_SQL = UPSERT_CTES + f""",
csv AS (SELECT id AS imdb_id, avg(DISTINCT r) AS csv_rating
        FROM (SELECT id, {csv_double('notaMedia')} AS r FROM film_credits_csv) WHERE r IS NOT NULL GROUP BY id)
SELECT c.imdb_id, c.csv_rating, u.vote_average AS api_rating, u.vote_average - c.csv_rating AS diff
FROM csv c JOIN up u USING (imdb_id) WHERE u.vote_average IS NOT NULL"""

_CHECKED = ["notaMedia", "numeroVotos", "anoLancamento", "tempoMinutos"]


def _cast_sql(c: str) -> str:
    return csv_double(c) if c == "notaMedia" else csv_int(c)


def _fraction_sql(c: str) -> str:
    return "FALSE" if c == "notaMedia" else CSV_INT_FRACTION.format(c=c)


CSV_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} = '\\N') AS n_unknown, count({_cast_sql(c)}) AS n_valid,
       count(*) FILTER (WHERE {_fraction_sql(c)}) AS n_truncated,
       count(*) - count(*) FILTER (WHERE {c} IS NULL) - count(*) FILTER (WHERE {c} = '\\N') - count({_cast_sql(c)}) AS n_bad
FROM film_credits_csv"""
    for c in _CHECKED
)

_BAD = {c: f"(({c} IS NOT NULL AND {c} <> '\\N' AND {_cast_sql(c)} IS NULL) OR {_fraction_sql(c)})" for c in _CHECKED}

QUARANTINE_BAD_CSV_ROWS_SQL = "SELECT * FROM (SELECT *, list_filter([" + ", ".join(
    f"CASE WHEN {_BAD[c]} THEN '{c}' END" for c in sorted(_CHECKED)
) + "], lambda x: x IS NOT NULL) AS reasons FROM film_credits_csv) WHERE len(reasons) > 0"

_EXPORT_COLUMNS = ("id, tituloPincipal, tituloOriginal, anoLancamento, tempoMinutos, genero, notaMedia, numeroVotos, "
                   "generoArtista, personagem, nomeArtista, anoNascimento, anoFalecimento, profissao, titulosMaisConhecidos")

CSV_DUPLICATE_CREDITS_SQL = f"""
SELECT {_EXPORT_COLUMNS}, count(*) AS n_copies FROM film_credits_csv GROUP BY ALL HAVING count(*) > 1"""

ARTIST_NAME_VARIANTS_SQL = """
SELECT folded_name, count(*) AS n_spellings, sum(n) AS n_rows, list_sort(list(nomeArtista)) AS spellings FROM (
  SELECT nomeArtista, lower(trim(nfc_normalize(nomeArtista), ' \t\n\r')) AS folded_name, count(*) AS n
  FROM film_credits_csv WHERE nomeArtista IS NOT NULL GROUP BY nomeArtista)
GROUP BY folded_name HAVING count(*) >= 2"""

_SOURCES = [("details", "movie_detail_responses", "movie_id"),
            ("person_credits", "person_credit_responses", "person_id"),
            ("top_rated", "top_rated_responses", "page")]

LATE_ARRIVALS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS source, ingest_date, count(*) AS n_rows,
       count(*) FILTER (WHERE ingest_date > CAST(timezone('UTC', fetched_at) AS DATE)) AS n_late,
       CAST(coalesce(max(CASE WHEN ingest_date > CAST(timezone('UTC', fetched_at) AS DATE)
                              THEN date_diff('day', CAST(timezone('UTC', fetched_at) AS DATE), ingest_date) END), 0) AS INTEGER)
         AS max_delay_days
FROM {t} GROUP BY ingest_date"""
    for s, t, _ in _SOURCES
)

FETCH_RETRY_OUTCOMES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS source, first_reason, count(*) AS n_keys, count(*) FILTER (WHERE any_ok) AS n_recovered,
       count(*) FILTER (WHERE NOT any_ok) AS n_unrecovered
FROM (
  SELECT {k}, arg_max(reason, (-epoch_us(fetched_at), reason)) AS first_reason, bool_or(reason = 'ok') AS any_ok
  FROM (SELECT *, {REASON} AS reason FROM {t}) GROUP BY {k})
WHERE first_reason <> 'ok' GROUP BY first_reason"""
    for s, t, k in _SOURCES
)

REFETCH_VALUE_DRIFT_SQL = f"""WITH {DETAIL_CTES},
ordered AS (
  SELECT movie_id, fetched_at, popularity, vote_count,
         row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at ASC, body DESC) AS first_rank,
         row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, body DESC) AS last_rank,
         count(*) OVER (PARTITION BY movie_id) AS n_accepted
  FROM doc)
SELECT f.movie_id, f.n_accepted, f.fetched_at AS first_fetched_at, l.fetched_at AS last_fetched_at,
       l.popularity - f.popularity AS popularity_change, l.vote_count - f.vote_count AS vote_count_change
FROM ordered f JOIN ordered l ON l.movie_id = f.movie_id AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.fetched_at <> l.fetched_at"""

UNRESOLVED_CAST_IDS_SQL = f"""WITH {CAST_CTES},
credited AS (SELECT e.id AS movie_id, count(DISTINCT person_id) AS n_persons FROM cast_ids WHERE e.id IS NOT NULL GROUP BY 1),
req AS (
  SELECT movie_id, count(*) AS n_requests, bool_or(reason = 'ok') AS any_ok,
         arg_max(reason, (fetched_at, reason)) AS last_reason
  FROM (SELECT *, {REASON} AS reason FROM movie_detail_responses) GROUP BY movie_id)
SELECT c.movie_id, c.n_persons, coalesce(r.n_requests, 0) AS n_requests, r.last_reason
FROM credited c LEFT JOIN req r USING (movie_id) WHERE NOT coalesce(r.any_ok, FALSE)"""

PERSON_POPULARITY_ALL_SQL = f"""WITH {DETAIL_CTES},
{CAST_CTES},
latest AS (
  SELECT movie_id, status, popularity FROM doc
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, body DESC) = 1),
ids AS (SELECT DISTINCT person_id, e.id AS movie_id FROM cast_ids WHERE e.id IS NOT NULL)
SELECT person_id, count(*) AS n_cast, count(l.movie_id) AS n_found,
       count(*) FILTER (WHERE l.status = 'Released') AS n_released,
       sum(CASE WHEN l.status = 'Released' THEN l.popularity END) AS total_popularity,
       avg(CASE WHEN l.status = 'Released' THEN l.popularity END) AS avg_popularity,
       max(CASE WHEN l.status = 'Released' THEN l.popularity END) AS max_popularity
FROM ids LEFT JOIN latest l USING (movie_id) GROUP BY person_id"""

GENRE_NAME_CONFLICTS_SQL = f"""WITH {DETAIL_CTES},
el AS (SELECT imdb_id, unnest(genres) AS g FROM doc),
per_name AS (
  SELECT g.id AS genero_id, g.name AS name, count(DISTINCT imdb_id) AS n_films
  FROM el WHERE g.id IS NOT NULL AND g.name IS NOT NULL GROUP BY 1, 2)
SELECT genero_id, count(*) AS n_names, list(name ORDER BY name) AS names,
       list(n_films ORDER BY name) AS n_films_per_name
FROM per_name GROUP BY genero_id HAVING count(*) >= 2"""

SNAPSHOT_DATE_PATHS_SQL = """
SELECT ingest_date, 'raw/api/json/' || strftime(ingest_date, '%Y/%m/%d') || '/movie_details.jsonl' AS path,
       ingest_date AS parsed_date
FROM (SELECT DISTINCT ingest_date FROM movie_detail_responses)"""

LAND_FILM_CSV_SNAPSHOT_SQL = "SELECT *, DATE '2023-11-14' AS ingest_date FROM film_credits_csv"
LAND_SERIES_CSV_SNAPSHOT_SQL = "SELECT *, DATE '2023-11-14' AS ingest_date FROM series_credits_csv"

LAND_API_RESPONSES_RAW_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS source, ingest_date, count(*) AS n_rows, count(*) FILTER (WHERE reason = 'ok') AS n_accepted,
       count(*) FILTER (WHERE reason <> 'ok') AS n_rejected
FROM (SELECT *, {REASON} AS reason FROM {t}) GROUP BY ingest_date"""
    for s, t, _ in _SOURCES
)

TOP_RATED_LISTING_SQL = f"""WITH
tr AS (SELECT page, fetched_at, body, {REASON} AS reason FROM top_rated_responses),
latest AS (SELECT page, body FROM tr WHERE reason = 'ok'
           QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, body DESC) = 1),
lists AS (SELECT page, from_json(json_extract(body, '$.results'),
  '[{{"id": "BIGINT", "title": "VARCHAR", "original_title": "VARCHAR", "release_date": "VARCHAR",
     "overview": "VARCHAR", "vote_count": "BIGINT", "vote_average": "DOUBLE"}}]') AS r FROM latest),
items AS (SELECT page, CAST(unnest(range(len(r))) + 1 AS INTEGER) AS position, unnest(r) AS m FROM lists)
SELECT page, position, m.id AS movie_id, m.title, m.original_title, m.release_date, m.overview, m.vote_count,
       m.vote_average FROM items"""


PERFORMER_TIMELINE_SQL = ARTIST_MODEL + """
SELECT CAST(year(m.release_date) AS INTEGER) AS release_year, count(*) AS n_movies, avg(m.vote_average) AS avg_rating,
       avg(m.popularity) AS avg_popularity, CAST(sum(v.budget) AS BIGINT) AS total_budget,
       CAST(sum(v.revenue) AS BIGINT) AS total_revenue
FROM movies m LEFT JOIN movie_values v USING (imdb_id) WHERE m.release_date IS NOT NULL GROUP BY 1"""

REFETCH_PLAN_SQL = f"""WITH {CAST_CTES},
det AS (SELECT movie_id, fetched_at, {REASON} AS reason FROM movie_detail_responses),
stats AS (SELECT movie_id, count(*) AS n_requests, max(fetched_at) FILTER (WHERE reason = 'ok') AS last_accepted_at
          FROM det GROUP BY movie_id),
ids AS (SELECT e.id AS movie_id FROM cast_ids WHERE e.id IS NOT NULL UNION SELECT movie_id FROM movie_detail_responses),
as_of AS (SELECT max(fetched_at) AS t FROM movie_detail_responses)
SELECT * FROM (
  SELECT i.movie_id,
         CASE WHEN s.n_requests IS NULL THEN 'never_requested'
              WHEN s.last_accepted_at IS NULL THEN 'never_accepted'
              WHEN s.last_accepted_at < (SELECT t FROM as_of) - INTERVAL 30 DAY THEN 'stale' END AS reason,
         coalesce(s.n_requests, 0) AS n_requests, s.last_accepted_at
  FROM ids i LEFT JOIN stats s USING (movie_id))
WHERE reason IS NOT NULL"""

REFINED_MODEL_DRIFT_SQL = f"""WITH {DETAIL_CTES},
per_date AS (
  SELECT * FROM rel WHERE imdb_id <> ''
  QUALIFY row_number() OVER (PARTITION BY imdb_id, ingest_date ORDER BY {KEEP_ORDER}) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY ingest_date) AS first_rank,
         row_number() OVER (PARTITION BY imdb_id ORDER BY ingest_date DESC) AS last_rank,
         count(*) OVER (PARTITION BY imdb_id) AS n_dates
  FROM per_date)
SELECT f.imdb_id, f.ingest_date AS first_ingest_date, l.ingest_date AS last_ingest_date, f.n_dates,
       f.original_title IS DISTINCT FROM l.original_title AS title_changed,
       l.vote_count - f.vote_count AS vote_count_change, l.vote_average - f.vote_average AS vote_average_change,
       l.popularity - f.popularity AS popularity_change, l.budget - f.budget AS budget_change,
       l.revenue - f.revenue AS revenue_change
FROM ranked f JOIN ranked l ON l.imdb_id = f.imdb_id AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.n_dates >= 2"""

SIMILAR_FILMS_SQL = """WITH
credits AS (SELECT DISTINCT id, nomeArtista AS name FROM film_credits_csv WHERE nomeArtista IS NOT NULL),
sizes AS (SELECT id, count(*) AS size FROM credits GROUP BY id),
pairs AS (
  SELECT a.id, b.id AS similar_id, count(*) AS n_shared
  FROM credits a JOIN credits b ON a.name = b.name AND a.id <> b.id GROUP BY 1, 2)
SELECT p.id, CAST(row_number() OVER best AS INTEGER) AS rank, similar_id, n_shared, n_shared / (x.size + y.size - n_shared) AS likeness
FROM pairs p JOIN sizes x ON x.id = p.id JOIN sizes y ON y.id = p.similar_id
WINDOW best AS (PARTITION BY p.id ORDER BY n_shared / (x.size + y.size - n_shared) DESC, similar_id)
QUALIFY row_number() OVER best <= 10"""

EXPLAIN_MISSING_FILMS_SQL = f"""WITH {DETAIL_CTES},
{CAST_CTES},
credited AS (SELECT e.id AS movie_id, count(DISTINCT person_id) AS n_persons FROM cast_ids GROUP BY 1),
pages AS (SELECT body, {REASON} AS reason FROM top_rated_responses),
listed AS (
  SELECT DISTINCT unnest(from_json(json_extract(body, '$.results'), '[{{"id": "BIGINT"}}]')).id AS movie_id FROM pages WHERE reason = 'ok'),
requested AS (SELECT DISTINCT movie_id FROM det),
ids AS (SELECT movie_id FROM credited UNION SELECT movie_id FROM listed UNION SELECT movie_id FROM requested),
keys AS (SELECT imdb_id FROM rel UNION SELECT id FROM film_credits_csv)
SELECT movie_id,
       CASE WHEN movie_id NOT IN (FROM requested) THEN 'never_requested'
            WHEN movie_id NOT IN (SELECT movie_id FROM acc) THEN 'never_accepted'
            WHEN movie_id NOT IN (SELECT movie_id FROM doc WHERE status = 'Released') THEN 'not_released'
            WHEN movie_id NOT IN (SELECT movie_id FROM rel WHERE imdb_id <> '') THEN 'no_imdb_id'
            ELSE 'refined' END AS outcome,
       coalesce(n_persons, 0) AS n_persons,
       movie_id IN (SELECT movie_id FROM listed WHERE movie_id IS NOT NULL) AS listed,
       movie_id IN (SELECT movie_id FROM doc WHERE imdb_id <> '' AND imdb_id IN (SELECT imdb_id FROM keys WHERE imdb_id IS NOT NULL)) AS in_catalogue
FROM ids LEFT JOIN credited USING (movie_id) WHERE movie_id IS NOT NULL"""


def _complete_film_records() -> str:
    """For each column the newest known document value, else the most frequent export value."""
    text = lambda c: f"CASE WHEN {c} NOT IN ('', '\\N') THEN {c} END"
    columns = {  # column: value in a document, value in an export row, type
        "original_title": (text("original_title"), text("tituloPincipal"), "VARCHAR"),
        "release_year": (f"year({parse_date('release_date')})", csv_int("anoLancamento"), "INTEGER"),
        "runtime": (_big("$.runtime"), csv_int("tempoMinutos"), "BIGINT"),
        "vote_average": ("vote_average", csv_double("notaMedia"), "DOUBLE"),
        "vote_count": ("vote_count", csv_int("numeroVotos"), "BIGINT"),
        "budget": ("nullif(budget, 0)", "NULL", "BIGINT"),
        "revenue": ("nullif(revenue, 0)", "NULL", "BIGINT"),
    }
    ctes, joins, values, older, export = [], [], [], [], []
    for i, (column, (document, row, kind)) in enumerate(columns.items()):
        ctes.append(f"""
d{i} AS (SELECT imdb_id, v, place FROM (SELECT imdb_id, place, {document} AS v FROM placed) WHERE v IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY place) = 1),
e{i} AS (SELECT id AS imdb_id, v FROM (SELECT id, {row} AS v FROM film_credits_csv) WHERE v IS NOT NULL GROUP BY id, v
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, v) = 1)""")
        joins.append(f"LEFT JOIN d{i} ON d{i}.imdb_id = f.imdb_id LEFT JOIN e{i} ON e{i}.imdb_id = f.imdb_id")
        values.append(f"CAST(coalesce(d{i}.v, e{i}.v) AS {kind}) AS {column}")
        older.append(f"CASE WHEN d{i}.place > 1 THEN '{column}' END")
        export.append(f"CASE WHEN d{i}.v IS NULL AND e{i}.v IS NOT NULL THEN '{column}' END")
    names = lambda cases: f"list_sort(list_filter([{', '.join(cases)}], lambda c: c IS NOT NULL))"
    return f"""WITH {DETAIL_CTES},
placed AS (SELECT *, dense_rank() OVER (PARTITION BY imdb_id ORDER BY fetched_at DESC, body DESC) AS place FROM rel WHERE imdb_id <> ''),
films AS (SELECT imdb_id FROM placed UNION SELECT id FROM film_credits_csv WHERE id <> ''),{",".join(ctes)}
SELECT f.imdb_id, {", ".join(values)}, {names(older)} AS from_older, {names(export)} AS from_export
FROM films f {" ".join(joins)}"""


COMPLETE_FILM_RECORDS_SQL = _complete_film_records()

# Query name → expected-result SQL.
EXPECTED_SQL = {
    "split_fetch_failures": SPLIT_FETCH_FAILURES_SQL,
    "api_details_to_trusted": API_DETAILS_TO_TRUSTED_SQL,
    "api_genre_dim": API_GENRE_DIM_SQL,
    "api_genre_bridge": API_GENRE_BRIDGE_SQL,
    "latest_detail_per_movie": LATEST_DETAIL_PER_MOVIE_SQL,
    "person_credits_to_cast_ids": PERSON_CREDITS_TO_CAST_IDS_SQL,
    "cast_csv_types": CAST_CSV_TYPES_SQL,
    "csv_to_trusted": CSV_TO_TRUSTED_SQL,
    "csv_genre_dim": CSV_GENRE_DIM_SQL,
    "csv_genre_bridge": CSV_GENRE_BRIDGE_SQL,
    "missing_from_api": MISSING_FROM_API_SQL,
    "reconciliation_status": RECONCILIATION_STATUS_SQL,
    "merge_sources": MERGE_SOURCES_SQL,
    "refined_movies": REFINED_MOVIES_SQL,
    "artist_refined_build": ARTIST_REFINED_BUILD_SQL,
    "refined_values": REFINED_VALUES_SQL,
    "refined_genres": REFINED_GENRES_SQL,
    "refined_movie_genres": REFINED_MOVIE_GENRES_SQL,
    "most_recognized_movies": MOST_RECOGNIZED_MOVIES_SQL,
    "most_voted_movies": MOST_VOTED_MOVIES_SQL,
    "top_revenue_movies": TOP_REVENUE_MOVIES_SQL,
    "top_budget_movies": TOP_BUDGET_MOVIES_SQL,
    "most_recent_movies": MOST_RECENT_MOVIES_SQL,
    "main_genres": MAIN_GENRES_SQL,
    "artist_popularity": ARTIST_POPULARITY_SQL,
    "genre_average_rating": GENRE_AVERAGE_RATING_SQL,
    "dashboard_dataset": DASHBOARD_DATASET_SQL,
    "filtered_dashboard": FILTERED_DASHBOARD_SQL,
    "catalogue_refined_build": CATALOGUE_REFINED_BUILD_SQL,
    "catalogue_genre_average_rating": CATALOGUE_GENRE_AVERAGE_RATING_SQL,
    "genre_rating_by_release_year": GENRE_RATING_BY_RELEASE_YEAR_SQL,
    "genre_revenue_totals": GENRE_REVENUE_TOTALS_SQL,
    "top_return_on_budget": TOP_RETURN_ON_BUDGET_SQL,
    "artist_popularity_all_artists": ARTIST_POPULARITY_ALL_ARTISTS_SQL,
    "top_movies_per_artist": TOP_MOVIES_PER_ARTIST_SQL,
    "artist_genre_profile": ARTIST_GENRE_PROFILE_SQL,
    "upsert_refined_movies": UPSERT_REFINED_MOVIES_SQL,
    "source_rating_comparison": SOURCE_RATING_COMPARISON_SQL,
    "csv_validation_report": CSV_VALIDATION_REPORT_SQL,
    "quarantine_bad_csv_rows": QUARANTINE_BAD_CSV_ROWS_SQL,
    "csv_duplicate_credits": CSV_DUPLICATE_CREDITS_SQL,
    "artist_name_variants": ARTIST_NAME_VARIANTS_SQL,
    "late_arrivals_report": LATE_ARRIVALS_REPORT_SQL,
    "fetch_retry_outcomes": FETCH_RETRY_OUTCOMES_SQL,
    "refetch_value_drift": REFETCH_VALUE_DRIFT_SQL,
    "unresolved_cast_ids": UNRESOLVED_CAST_IDS_SQL,
    "person_popularity_all": PERSON_POPULARITY_ALL_SQL,
    "genre_name_conflicts": GENRE_NAME_CONFLICTS_SQL,
    "performer_timeline": PERFORMER_TIMELINE_SQL,
    "refetch_plan": REFETCH_PLAN_SQL,
    "refined_model_drift": REFINED_MODEL_DRIFT_SQL,
    "explain_missing_films": EXPLAIN_MISSING_FILMS_SQL,
    "complete_film_records": COMPLETE_FILM_RECORDS_SQL,
}
