"""Jobs on people, missing genres and keys, film history and single landing dates (all rows are made up)."""

import datetime as dt

import pytest

from cinelake.plans import films, people, refresh, trusted_zone
from inputs import export_row, response, write_input

STAR = "Liora Vantessa"


def credit(film, name, role=None, born="1970", genres=None, year=None, votes=None, title=None):
    return dict(id=film, nomeArtista=name, personagem=role, anoNascimento=born, genero=genres, anoLancamento=year,
                numeroVotos=votes, tituloOriginal=title, tituloPincipal=title)


def film(i, key, title="t", genres=(), **fields):
    return {"id": i, "imdb_id": key, "status": "Released", "original_title": title,
            "genres": [{"id": g, "name": f"g{g}"} for g in genres], **fields}


CREDITS = [
    credit("f1", STAR, "X", genres="Drame"),
    credit("f1", "Bo", "W", genres="Drame", year="2000", votes="5"),
    credit("f1", "Bo", "W", genres="Drame", year="2000", votes="5"),
    credit("f2", "Bo", "Y", genres="Drame, Rire", year="2001.0", votes="5"),
    credit("f2", "Cy", "Y", genres="Drame, Rire"),
    credit("f3", "Di", genres="\\N", year="2005", title="Quiet"),
    credit("f4", "Ed", genres="Drame,Inconnu,"),
    credit("f4", None, "X", genres="Drame"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    series = [("s1", "1999", "9", "Bo", "1970"), ("s2", "\\N", None, "Bo", None)]
    columns = ["id", "anoLancamento", "numeroVotos", "nomeArtista", "anoNascimento"]
    from cinelake import schemas

    details = [
        response(1, film(1, "f1", genres=[1])),
        response(2, film(2, "f2", genres=[1, 2])),
        response(3, film(3, "f9"), at="2023-11-01 10:00:00"),
        response(3, film(3, None, "lost")),
        response(4, film(4, "", "Quiet", release_date="2005-01-01")),
        response(5, film(5, None, "Nowhere")),
    ]
    cast = {"cast": [{"id": 1, "character": "X"}, {"id": 2, "character": "Y"}, {"id": 2, "character": ""}]}
    return write_input(
        spark, str(tmp_path_factory.mktemp("people") / "in"), films=[export_row(**c) for c in CREDITS], details=details,
        persons=[response(7, cast), response(8, {"cast": []})],
        series=[tuple(dict(zip(columns, s)).get(c) for c in schemas.SERIES_EXPORT_COLUMNS) for s in series],
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_careers_keep_namesakes_apart(spark, folder):
    found = {r[:2]: r[2:] for r in rows(people.artist_careers(spark, folder))}
    assert found[("Bo", "1970")] == (2, 1, 1999, 2001, "s1")
    assert found[("Bo", None)] == (0, 1, None, None, None)
    assert found[("Di", "1970")] == (1, 0, 2005, 2005, None) and len(found) == 6


def test_distance_over_shared_films(spark, folder):
    assert rows(people.costar_distance(spark, folder)) == [
        ("Bo", 1, 1), ("Cy", 2, 0), ("Di", None, 0), ("Ed", None, 0), (STAR, 0, 1)]
    assert {r[1:] for r in rows(people.costar_distance(spark, folder, "nobody"))} == {(None, 0)}


def test_person_takes_the_name_with_most_roles(spark, folder):
    assert rows(people.link_persons_to_names(spark, folder)) == [(7, "Bo", 1, 3)]


def test_export_genres_fill_gaps(spark, folder):
    assert rows(films.unified_movie_genres(spark, folder)) == [
        ("f1", 1, "api"), ("f2", 1, "api"), ("f2", 2, "api"), ("f4", 1, "export")]


def test_missing_keys_are_found(spark, folder):
    assert rows(films.recover_missing_imdb_ids(spark, folder)) == [
        (3, "lost", 1, "f9", "documents"), (4, "Quiet", 1, "f3", "export"), (5, "Nowhere", 0, None, None)]
    assert sorted(r.imdb_id for r in trusted_zone.zones_lake(spark, folder).read("trusted", "recovered_api_movies").collect()) == ["f3", "f9"]


def test_history_by_date_equals_history_at_once(spark, tmp_path):
    days = ["2023-11-01", "2023-11-02", "2023-11-03", "2023-11-04"]
    details = [response(1, film(1, "f1", t), day=d) for d, t in zip(days, ["a", "a", "b", "a"])]
    path, root = str(tmp_path / "in"), str(tmp_path / "history")
    columns = ["imdb_id", "valid_from", "valid_to", "is_current", "original_title"]
    for n in (2, 3, 4, 4):
        table = films.film_version_history(spark, write_input(spark, path, details=details[:n]), root)
    first, third, fourth = (dt.date.fromisoformat(days[i]) for i in (0, 2, 3))
    expected = [("f1", first, third, False, "a"), ("f1", third, fourth, False, "b"), ("f1", fourth, None, True, "a")]
    assert rows(table.select(columns)) == expected
    assert rows(films.film_version_history(spark, path).select(columns)) == expected


def test_a_landing_date_leaves_the_others_alone(spark, tmp_path):
    path, first, second = str(tmp_path / "in"), dt.date(2023, 11, 1), dt.date(2023, 11, 2)
    export = [export_row(id="f3", tituloPincipal="only here")]
    old, new = response(1, film(1, "f1"), day="2023-11-01"), response(2, film(2, "f2"), day="2023-11-02")
    keys = lambda df: sorted(r.imdb_id for r in df.collect())
    write_input(spark, path, films=export, details=[old, new])
    assert keys(refresh.landing_date_run(spark, path, first)) == ["f1", "f3"]
    assert keys(refresh.landing_date_run(spark, path, second)) == ["f2", "f3"]
    # The second date comes again without a film: its snapshot is emptied, the first stays.
    write_input(spark, path, films=export, details=[old, response(2, "gone", 404, day="2023-11-02")])
    assert keys(refresh.landing_date_run(spark, path, second)) == ["f3"]
    zones = trusted_zone.zones_lake(spark, path)
    assert keys(zones.read("trusted", "api_movies")) == ["f1"]
    assert [(r.source, r.key) for r in zones.read("raw", "api_rejects").collect()] == [("details", 2)]
