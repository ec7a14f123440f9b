"""Fetch audits on a hand-made set of recorded requests (ids, bodies and errors are made up)."""

import pytest

from cinelake.plans import audits
from inputs import response, write_input

DOC = {"id": 1, "imdb_id": "tt1", "status": "Released", "popularity": 2.0, "vote_count": 10}

DETAILS = [
    response(1, {"status_code": 25}, status=500, at="2023-11-02 10:00:00"),
    response(1, DOC, at="2023-11-02 11:00:00"),
    response(2, None, status=None, error="Timeout", at="2023-11-03 10:00:00"),
    response(2, dict(DOC, id=2, imdb_id="tt2"), at="2023-11-03 10:00:00"),
    response(3, {"status_code": 34}, status=404, at="2023-11-04 10:00:00"),
    response(4, '{"id": 4, "imdb_id": "tt4", "sta', at="2023-11-05 23:59:59", day="2023-11-08"),
]
PERSONS = [
    response(9, {"id": 9, "cast": [{"id": 1}, {"id": 3}, {"id": 5}, {"id": 3}]}, at="2023-11-06 10:00:00"),
    response(9, {"id": 9, "cast": [{"id": 77}]}, at="2023-11-01 10:00:00"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_input(spark, str(tmp_path_factory.mktemp("audits")), details=DETAILS, persons=PERSONS)


def test_retry_outcomes(spark, folder):
    rows = {(r.source, r.first_reason): (r.n_keys, r.n_recovered, r.n_unrecovered)
            for r in audits.fetch_retry_outcomes(spark, folder).collect()}
    # id 2's earliest instant holds a failure and a success: the reason sorting last ('ok') wins.
    assert rows == {("details", "http_500"): (1, 1, 0), ("details", "http_404"): (1, 0, 1),
                    ("details", "bad_json"): (1, 0, 1)}


def test_unresolved_cast_ids(spark, folder):
    rows = {r.movie_id: (r.n_persons, r.n_requests, r.last_reason)
            for r in audits.unresolved_cast_ids(spark, folder).collect()}
    assert rows == {3: (1, 1, "http_404"), 5: (1, 0, None)}


def test_late_arrivals(spark, folder):
    rows = {(r.source, str(r.ingest_date)): (r.n_rows, r.n_late, r.max_delay_days)
            for r in audits.late_arrivals_report(spark, folder).collect()}
    assert rows[("details", "2023-11-08")] == (1, 1, 3)
    assert rows[("details", "2023-11-02")] == (2, 0, 0)


def test_refetch_plan(spark, folder):
    rows = {r.movie_id: (r.reason, r.n_requests) for r in audits.refetch_plan(spark, folder).collect()}
    assert rows == {3: ("never_accepted", 1), 4: ("never_accepted", 1), 5: ("never_requested", 0)}
    # The newest fetch is 2023-11-05 23:59:59, so three days back id 1 (11-02) is stale and id 2 (11-03) is not.
    stale = {r.movie_id: r.reason for r in audits.refetch_plan(spark, folder, max_age_days=3).collect()}
    assert stale[1] == "stale" and 2 not in stale


def test_person_popularity(spark, folder):
    row = audits.person_popularity_all(spark, folder).first()
    assert (row.person_id, row.n_cast, row.n_found, row.n_released, row.total_popularity) == (9, 3, 1, 1, 2.0)
