"""A hand-made performer run: eight credited ids, export rows with bad numbers and repeats.

Names, titles and response bodies here are made up for the test.
"""

import datetime as dt

import pytest

from cinelake.plans import artist, trusted_zone
from inputs import export_row, response, write_input

PERSON = 7
ARTIST = "Ana Lima"


def film(id, title, year, genero, nota, votos, gender, name):
    return export_row(id=id, tituloPincipal=title, anoLancamento=year, genero=genero, notaMedia=nota,
                      numeroVotos=votos, generoArtista=gender, nomeArtista=name)


FILMS = [
    film("tt01", "Aurora", "2019", "Action,Drama", "8.4", "1000", "actress", "Ana Lima"),
    film("tt01", "Aurora", "2019", "Action,Drama", "8.4", "1000", "actor", "Bo Reis"),
    film("tt02", "Brisa", "2003", "Drama", "7.7", "400", "actress", "Ana Lima"),
    film("tt03", "Cais", "\\N", "Children's,Drama", "\\N", "\\N", "actress", "Ana Lima"),
    film("tt03", "Cais", "\\N", "Children's,Drama", "\\N", "\\N", "actress", "Ana Lima"),
    film("tt04", "Delta", "2024", None, "6.0", "12.9", "actress", "Ana Lima"),
    film("tt09", "Ilha", "2010", "Horror", "5.0", "9", "actress", "ana lima"),
]

AURORA = {"id": 1, "imdb_id": "tt01", "original_title": "Aurora", "status": "Released", "budget": 300000000,
          "revenue": 2800000000, "popularity": 90.5, "vote_average": 8.0, "vote_count": 900,
          "release_date": "2019-04-24", "genres": [{"id": 28, "name": "Ação"}, {"id": 18, "name": "Drama"}]}
DETAILS = [
    response(1, AURORA),
    response(1, AURORA),
    response(2, {"id": 2, "imdb_id": "tt02", "original_title": "Brisa", "status": "Released", "budget": 0,
                 "revenue": 0, "popularity": 20.5, "vote_average": 7.0, "vote_count": 900,
                 "release_date": "2003-09-18", "genres": [{"id": 18, "name": "Drama"}]}),
    response(4, {"id": 4, "imdb_id": "tt04", "original_title": "Delta", "status": "Post Production",
                 "genres": [{"id": 35, "name": "Comédia"}]}),
    response(5, {"id": 5, "imdb_id": None, "original_title": "Eco", "status": "Released",
                 "genres": [{"id": 99, "name": "Documentário"}]}),
    response(6, {"id": 6, "imdb_id": "tt06", "original_title": "Farol", "status": "Released", "budget": 5,
                 "revenue": 10, "popularity": 3.0, "vote_average": 0.0, "vote_count": 0, "release_date": "",
                 "genres": []}),
    response(7, {"id": 7, "imdb_id": "", "original_title": "Gruta", "status": "Released",
                 "genres": [{"id": 18, "name": "Drama"}]}),
    response(8, {"success": False, "status_code": 34}, status=404),
]
PERSONS = [response(PERSON, {"id": PERSON, "cast": [{"id": i, "character": "x"} for i in [1, 1, 2, 4, 5, 6, 7, 8]]})]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_input(spark, str(tmp_path_factory.mktemp("golden")), FILMS, DETAILS, PERSONS)


def run(job, spark, folder, **kw):
    return job(spark, folder, person_id=PERSON, artist=ARTIST, **kw)


def keys(df, col="imdb_id"):
    return [r[col] for r in df.collect()]


def test_export_rows_and_casts(spark, golden):
    rows = trusted_zone.csv_to_trusted(spark, golden, artist=ARTIST).collect()
    assert len(rows) == 5
    cais = [r for r in rows if r.id == "tt03"]
    assert all(r.notaMedia is None and r.numeroVotos is None and r.anoLancamento is None for r in cais)
    assert [r.numeroVotos for r in rows if r.id == "tt04"] == [12]


def test_csv_genre_dimension_and_bridge(spark, golden):
    dim = sorted(tuple(r) for r in trusted_zone.csv_genre_dim(spark, golden, artist=ARTIST).collect())
    assert dim == [(1, "Action"), (2, "Children's"), (3, "Drama")]
    bridge = sorted(tuple(r) for r in trusted_zone.csv_genre_bridge(spark, golden, artist=ARTIST).collect())
    assert bridge == sorted([("tt01", 1), ("tt01", 3), ("tt02", 3)] + [("tt03", 2), ("tt03", 3)] * 2)


def test_api_side(spark, golden):
    api = trusted_zone.api_details_to_trusted(spark, golden)
    assert sorted(keys(api)) == ["", "tt01", "tt01", "tt02", "tt06"]
    dim = sorted(tuple(r) for r in trusted_zone.api_genre_dim(spark, golden).collect())
    assert dim == [(18, "Drama"), (28, "Ação")]
    assert trusted_zone.api_genre_bridge(spark, golden).count() == 6


def test_merge_and_refined(spark, golden):
    assert sorted(keys(run(artist.missing_from_api, spark, golden))) == ["tt03", "tt03", "tt04"]
    merged = run(artist.merge_sources, spark, golden)
    assert merged.count() == 8 and len(merged.columns) == 10
    movies = {r.imdb_id: r for r in run(artist.refined_movies, spark, golden).collect()}
    assert sorted(movies) == ["tt01", "tt02", "tt03", "tt04", "tt06"]
    assert movies["tt01"].vote_average == 8.0
    assert movies["tt03"].original_title == "Cais"
    assert movies["tt06"].release_date is None
    status = run(artist.reconciliation_status, spark, golden).first()
    assert (status.n_missing, status.nothing_to_add) == (3, False)


def test_rankings(spark, golden):
    assert keys(run(artist.most_recognized_movies, spark, golden)) == ["tt01", "tt02", "tt06"]
    assert keys(run(artist.most_voted_movies, spark, golden)) == ["tt01", "tt02", "tt04", "tt06"]
    assert keys(run(artist.top_revenue_movies, spark, golden)) == ["tt01", "tt06", "tt02"]
    assert keys(run(artist.top_budget_movies, spark, golden)) == ["tt01", "tt06", "tt02"]
    assert keys(run(artist.most_recent_movies, spark, golden)) == ["tt01", "tt02"]
    revenue = run(artist.top_revenue_movies, spark, golden).first().revenue
    assert revenue == 2800000000


def test_genre_analyses(spark, golden):
    main = {r.genero_name: r.n_movies for r in run(artist.main_genres, spark, golden).collect()}
    assert main == {"Drama": 2, "Ação": 1}
    rating = {r.genero_name: r.avg_rating for r in run(artist.genre_average_rating, spark, golden).collect()}
    assert rating == {"Ação": 8.0, "Drama": 7.5}
    pop = run(artist.artist_popularity, spark, golden).first()
    assert (pop.n_movies, pop.total_popularity, pop.avg_popularity, pop.max_popularity) == (5, 114.0, 38.0, 90.5)
    assert run(artist.dashboard_dataset, spark, golden).count() == 6


def test_filtered_dashboard_parameters(spark, golden):
    out = run(artist.filtered_dashboard, spark, golden, genre_ids=[18, 28], released_from=dt.date(2000, 1, 1),
              released_to=None, min_votes=None)
    assert sorted(keys(out)) == ["tt01", "tt02"]
    unfiltered = run(artist.filtered_dashboard, spark, golden, genre_ids=None, released_from=None,
                     released_to=None, min_votes=None)
    assert unfiltered.count() == 5
