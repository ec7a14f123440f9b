"""Fetch runs: what they return, and that a stopped run repeats no finished request (all answers are made up)."""

import json
import os
from collections import Counter, defaultdict

import pytest

from cinelake.plans.filmographies import fetch_filmographies, fetch_films
from cinelake.sources import requests
from cinelake.sources.lake import Lake
from cinelake.sources.responses import accepted


def plain(spark, folder):
    """Expected rows from dictionaries over the recorded responses."""
    def outcome(table, key):
        frame = spark.read.parquet(f"{folder}/{table}.parquet")
        good = {(r[key], r.fetched_at, r.body) for r in accepted(frame).collect()}
        times = defaultdict(lambda: defaultdict(list))
        for r in frame.collect():
            times[r[key]][r.fetched_at].append(r.body if (r[key], r.fetched_at, r.body) in good else None)
        out = {}
        for k, at in times.items():
            asked = 0
            for t in sorted(at):
                asked += 1
                bodies = [b for b in at[t] if b is not None]
                if bodies:
                    break
            out[k] = (asked, max(bodies) if bodies else None)
        return out

    cast = Counter(
        c["id"] for _, body in outcome("person_credit_responses", "person_id").values() if body
        for c in json.loads(body).get("cast") or [] if c and c.get("id") is not None)
    details = outcome("movie_detail_responses", "movie_id")
    return {(m, n, details.get(m, (0,))[0], details.get(m, (0, None))[1] is not None, details.get(m, (0, None))[1]) for m, n in cast.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recorded_answers(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = fetch_filmographies(spark, path).collect()
    assert {tuple(r) for r in rows} == plain(spark, path) and len(rows) == len({r.movie_id for r in rows})


def test_a_stopped_run_goes_on_with_open_requests(spark, tmp_path):
    log = str(tmp_path / "log")

    def api(path, params):
        with open(log, "a") as f:
            f.write(f"{path}\n")
        kind, key = path.split("/")
        if kind == "person":
            return 200, json.dumps({"id": int(key), "cast": [{"id": 10}, {"id": 10 + int(key)}], "crew": [{"id": 99}]})
        return (404, "{}") if key == "12" else (200, json.dumps({"id": int(key)}))

    lake, persons = Lake(spark, str(tmp_path / "lake")), spark.createDataFrame([(i,) for i in (1, 2, 3, 3, None)], "person_id long")
    credits = requests.over_http("person/{id}", api, partitions=1, retries=0)
    details = requests.over_http("movie/{id}", api, partitions=1, retries=0)

    def failing(keys):
        if keys.where("key = 13").count():
            raise OSError("stopped")
        return details(keys)

    with pytest.raises(OSError):
        fetch_films(lake, persons, credits, failing, batch_keys=1)
    done = Counter(open(log).read().split())
    assert done["person/3"] == 1 and done["movie/13"] == 0
    rows = fetch_films(lake, persons, credits, details, batch_keys=1).drop("body").collect()
    assert sorted(map(tuple, rows)) == [(10, 3, 1, True), (11, 1, 1, True), (12, 1, 1, False), (13, 1, 1, True)]
    assert set(Counter(open(log).read().split()).values()) == {1}
    assert requests.answers(lake, "details").where("reason = 'http_404' AND body IS NULL").count() == 1
