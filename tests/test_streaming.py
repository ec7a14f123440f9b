"""Streaming jobs: files landing in several waves, restarts, late and repeated responses.

The response rows are made up for the test.
"""

import datetime as dt

from cinelake.streaming import details, genre_counts, person_cast
from cinelake.streaming.sources import response_schema
from inputs import response


def land(spark, rows, key, folder):
    spark.createDataFrame(rows, response_schema(key)).coalesce(1).write.parquet(folder)


def drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def detail(i, imdb, status="Released", genres=((2, "Drama"),), pop=1.0):
    return {"id": i, "imdb_id": imdb, "status": status, "popularity": pop,
            "genres": [{"id": g, "name": n} for g, n in genres]}


def test_details_stream_survives_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, [response(1, detail(1, "tt1")), response(2, "{broken", at="2023-11-02 11:00:00"),
                 response(3, None, status=None, error="timeout")], "movie_id", f"{landing}/a")
    drain(details.start(spark, landing, out, ckpt, max_files_per_trigger=1))
    # Restart with the same checkpoint: old files are not read again, new ones are.
    land(spark, [response(1, detail(1, "tt1"), day="2023-11-05"), response(4, detail(4, "tt4", status="Planned"))],
         "movie_id", f"{landing}/b")
    drain(details.start(spark, landing, out, ckpt, max_files_per_trigger=1))
    drain(details.start(spark, landing, out, ckpt))
    rows = sorted((r.imdb_id, r.ingest_date) for r in details.read_trusted(spark, out).collect())
    assert rows == [("tt1", dt.date(2023, 11, 2)), ("tt1", dt.date(2023, 11, 5))]
    rejects = sorted(r.reason for r in details.read_rejects(spark, out).collect())
    assert rejects == ["bad_json", "no_response"]


def test_genre_counts_never_count_a_film_twice(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, [response(1, detail(1, "tt1", genres=((2, "Drama"), (2, "Drama"), (5, "Ação")))),
                 response(2, detail(2, "", genres=((2, "Drama"),)))], "movie_id", f"{landing}/a")
    drain(genre_counts.start(spark, landing, out, ckpt))
    land(spark, [response(1, detail(1, "tt1"), day="2023-11-09"), response(3, detail(3, "tt3"))],
         "movie_id", f"{landing}/b")
    drain(genre_counts.start(spark, landing, out, ckpt))
    counts = {r.genero_id: r.n_movies for r in genre_counts.read_counts(spark, out).collect()}
    assert counts == {2: 2, 5: 1}


def test_person_cast_latest_wins_even_when_older_arrives_late(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    newer = {"id": 9, "cast": [{"id": 30, "character": ""}, {"id": 31}]}
    older = {"id": 9, "cast": [{"id": 10, "character": "A"}]}
    land(spark, [response(9, newer, at="2023-11-20 10:00:00"), response(8, {"id": 8, "cast": []})],
         "person_id", f"{landing}/a")
    drain(person_cast.start(spark, landing, out, ckpt))
    land(spark, [response(9, older, at="2023-11-01 10:00:00", day="2023-11-25"),
                 response(8, {"id": 8, "cast": [{"id": 5, "character": "B"}]}, at="2023-11-21 00:00:00")],
         "person_id", f"{landing}/b")
    drain(person_cast.start(spark, landing, out, ckpt))
    rows = sorted(tuple(r) for r in person_cast.read_cast_ids(spark, out).collect())
    assert rows == [(8, 0, 5, "B"), (9, 0, 30, ""), (9, 1, 31, None)]
