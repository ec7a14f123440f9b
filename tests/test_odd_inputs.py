"""Made-up inputs that leave tables empty or hold unusual documents and names."""

from pyspark.sql import functions as F

from cinelake.functions.documents import is_json_object
from cinelake.plans import artist, catalogue
from cinelake.sources.lake import Lake
from inputs import export_row, response, write_input


def film(i, **more):
    return {"id": i, "imdb_id": f"tt{i}", "status": "Released", "original_title": f"film {i}", **more}


def test_only_whole_json_objects_are_accepted(spark):
    good = ['{"id":1}', ' {"a": "it\'s"} ', '{"a":"\\"\'"}', '{\n "id": 1\n}', "{}"]
    bad = ['{"id":1} junk', '{"id":1}{"id":2}', '{"id":1}]', "{'id':1}", '{"id":1', "[1]", "1", "", None, '{"id":1},"x":{}']
    found = spark.createDataFrame([(b,) for b in good + bad], "b string").select("b", is_json_object("b").alias("ok")).collect()
    assert [r.ok for r in found] == [True] * len(good) + [False] * len(bad)


def test_each_landing_date_is_a_commit(spark, tmp_path):
    folder, root = str(tmp_path / "drop"), str(tmp_path / "table")
    days = [response(i, film(i), day=f"2023-11-0{i}") for i in (1, 2, 3)]
    write_input(spark, folder, details=days[:2])
    catalogue.upsert_refined_movies(spark, folder, root)
    commits = lambda: Lake(spark, root).manifest("refined", "film_deltas").number
    assert commits() == 2
    write_input(spark, folder, details=days)
    assert catalogue.upsert_refined_movies(spark, folder, root).count() == 3
    assert commits() == 3


def test_an_empty_name_counts_as_a_name(spark, tmp_path):
    rows = [export_row(id=f"tt{i}", nomeArtista=n, genero="Drama") for i, n in enumerate(["", "a", "b", "a", None])]
    folder = write_input(spark, str(tmp_path / "drop"), films=rows)
    assert [r.n_artists for r in catalogue.approx_distinct_artists_per_genre(spark, folder).where(F.col("genero") == "Drama").collect()] == [3]


def test_performer_runs_parse_only_their_own_documents(spark, tmp_path):
    """No body is parsed in the scan of all responses: the plan starts from the performer's stored rows."""
    persons = [response(424242, {"id": 424242, "cast": [{"id": 1}]})]
    folder = write_input(spark, str(tmp_path / "drop"), details=[response(1, film(1)), response(2, film(2))], persons=persons)
    films = artist.refined_movies(spark, folder)
    assert films.count() == 1
    assert not any("movie_detail_responses" in f for f in films.inputFiles())
