"""The fetch step with a made-up transport: retries, failures and one row per attempt."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cinelake.sources.fetch import fetch, fetch_and_land
from cinelake.sources.responses import classify, latest_accepted


def test_fetch_records_every_attempt(spark, tmp_path):
    attempts_file = str(tmp_path / "attempts")

    def transport(path, params):
        # Made-up API: id 3 fails once with 429, id 4 is unknown, id 5 raises every time.
        movie = int(path.rsplit("/", 1)[1])
        with open(attempts_file, "a") as f:
            f.write(f"{movie}\n")
        seen = open(attempts_file).read().split().count(str(movie))
        if movie == 5:
            raise TimeoutError("no answer")
        if movie == 4:
            return 404, json.dumps({"status_code": 34})
        if movie == 3 and seen == 1:
            return 429, json.dumps({"status_code": 25})
        return 200, json.dumps({"id": movie, "imdb_id": f"tt{movie:07d}", "language": params["language"], "title": "Ação"},
                               ensure_ascii=False)

    ids = spark.createDataFrame([(1,), (1,), (3,), (4,), (5,), (None,)], "movie_id bigint")
    fetched = fetch(ids, "movie_id", "movie/{id}", transport, {"language": "pt-BR"}, partitions=1, backoff_s=0)
    landed = fetch_and_land(fetched, str(tmp_path / "raw"))
    rows = landed.orderBy("movie_id", "attempt").collect()
    assert [(r.movie_id, r.attempt, r.http_status) for r in rows] == [
        (1, 0, 200), (3, 0, 429), (3, 1, 200), (4, 0, 404), (5, 0, None), (5, 1, None), (5, 2, None)]
    assert all(r.error == "TimeoutError" for r in rows if r.movie_id == 5)
    reasons = {(r.movie_id, r.reason) for r in classify(landed.drop("attempt")).collect()}
    assert (3, "http_429") in reasons and (3, "ok") in reasons and (5, "no_response") in reasons
    latest = latest_accepted(landed.drop("attempt"), "movie_id").select("movie_id", "body").collect()
    assert sorted(r.movie_id for r in latest) == [1, 3]
    assert "Ação" in latest[0].body and "pt-BR" in latest[0].body
    assert landed.where(F.col("ingest_date").isNull()).count() == 0


def test_landings_of_one_day_add_up(spark, tmp_path):
    """A repeated batch replaces itself; the API is made up."""
    land = lambda i, batch=None: fetch_and_land(
        fetch(spark.createDataFrame([(i,)], "movie_id bigint"), "movie_id", "movie/{id}", lambda p, q: (200, "{}"), partitions=2),
        str(tmp_path / "raw"), dt.date(2023, 11, 1), batch)
    land(1)
    land(2, "evening")
    assert sorted(r.movie_id for r in land(3, "evening").collect()) == [1, 3]
