"""Export quality checks on made-up rows with bad numbers, copies and name spellings."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from cinelake.operators import quality
from cinelake.plans import audits, catalogue, trusted_zone
from inputs import export_row, write_input

NFD = unicodedata.normalize("NFD", "José Ñandú")
FILMS = [
    export_row(id="tt1", notaMedia="7.5", numeroVotos="812.9", anoLancamento="2001", tempoMinutos="\\N",
               genero="Drama,Comedy", nomeArtista="José Ñandú"),
    export_row(id="tt1", notaMedia="7.5", numeroVotos="812.9", anoLancamento="2001", tempoMinutos="\\N",
               genero="Drama,Comedy", nomeArtista="José Ñandú"),
    export_row(id="tt2", notaMedia="6,4", numeroVotos="n/a", anoLancamento=None, tempoMinutos="90",
               genero="Drama", nomeArtista=NFD),
    export_row(id="tt3", notaMedia="\\N", numeroVotos="10", anoLancamento="99999999999", tempoMinutos="",
               genero=" Drama", nomeArtista=" josé ñandú"),
    export_row(id="tt4", notaMedia="8", numeroVotos="5", anoLancamento="1999", tempoMinutos="100",
               genero=None, nomeArtista="STRASSE"),
    export_row(id="tt5", notaMedia="8", numeroVotos="5", anoLancamento="1999", tempoMinutos="100",
               genero="", nomeArtista="Straße"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_input(spark, str(tmp_path_factory.mktemp("quality")), films=FILMS)


def test_validation_report(spark, folder):
    rows = {r.column_name: (r.n_rows, r.n_null, r.n_unknown, r.n_valid, r.n_truncated, r.n_bad)
            for r in audits.csv_validation_report(spark, folder).collect()}
    assert rows["notaMedia"] == (6, 0, 1, 4, 0, 1)
    assert rows["numeroVotos"] == (6, 0, 0, 5, 2, 1)
    assert rows["anoLancamento"] == (6, 1, 0, 4, 0, 1)
    assert rows["tempoMinutos"] == (6, 0, 2, 3, 0, 1)


def test_quarantine_reasons(spark, folder):
    rows = sorted((r.id, tuple(r.reasons)) for r in trusted_zone.quarantine_bad_csv_rows(spark, folder).collect())
    assert rows == [
        ("tt1", ("numeroVotos",)), ("tt1", ("numeroVotos",)),
        ("tt2", ("notaMedia", "numeroVotos")),
        ("tt3", ("anoLancamento", "tempoMinutos")),
    ]


def test_duplicates_and_spellings(spark, folder):
    copies = [(r.id, r.n_copies) for r in audits.csv_duplicate_credits(spark, folder).collect()]
    assert copies == [("tt1", 2)]
    variants = {r.folded_name: (r.n_spellings, r.n_rows, list(r.spellings))
                for r in audits.artist_name_variants(spark, folder).collect()}
    assert variants["josé ñandú"][:2] == (3, 4)
    assert variants["josé ñandú"][2] == sorted([" josé ñandú", "José Ñandú", NFD])
    # Full case folding: 'ß' folds to 'ss'.
    assert variants["strasse"][:2] == (2, 2)


def test_copies_are_counted_in_as_many_tasks_as_the_rows_need(spark):
    rows = spark.range(2_000).selectExpr("id % 900 AS a", "if(id % 900 < 3, null, 'x') AS b")
    found = quality.duplicate_rows(rows, ["a", "b"], task_rows=50).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.a, r.b, r.n_copies) for r in found} == {(i, None if i < 3 else "x", 3 if i < 200 else 2) for i in range(900)}
    assert len(found) == 900 and len({r.task for r in found}) == 40


def test_genre_profile_and_sketch(spark, folder):
    profile = {(r.nomeArtista, r.genero): r.n_movies for r in catalogue.artist_genre_profile(spark, folder).collect()}
    assert profile[("José Ñandú", "Drama")] == 1 and profile[(" josé ñandú", " Drama")] == 1
    assert profile[("Straße", "")] == 1 and not any(k[0] == "STRASSE" for k in profile)
    approx = {r.genero: r.n_artists for r in catalogue.approx_distinct_artists_per_genre(spark, folder).collect()}
    assert approx == {"Drama": 2, "Comedy": 1, " Drama": 1, "": 1}
