"""JSON documents: validity, typed parsing and serialisation back to text.

The broken and odd bodies in the first test are made up for the test.
"""

import json
import os

from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.documents import parse_detail
from cinelake.sources.responses import classify

DECLARED = [f.name for f in schemas.MOVIE_DETAIL.fields]


def test_reasons_for_odd_bodies(spark):
    rows = [
        (1, 200, '{"id": 1}'), (2, 200, '{"id": 1'), (3, 200, "[1, 2]"), (4, 200, '"text"'), (5, 200, None),
        (6, 200, ""), (7, 404, '{"status_code": 34}'), (8, None, None), (9, 200, '{"id": "one"}'),
    ]
    df = spark.createDataFrame(rows, "movie_id bigint, http_status int, body string")
    reasons = {r.movie_id: r.reason for r in classify(df).collect()}
    assert reasons == {1: "ok", 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "bad_json",
                       7: "http_404", 8: "no_response", 9: "ok"}


def test_only_texts_fill_text_fields(spark):
    bodies = ['{"id":1,"imdb_id":123,"title":"a","status":true,"overview":{"a":1},"popularity":"NaN","genres":[{"id":1,"name":5},{"id":"x","name":"b"}]}',
              '{"id":2,"genres":"x"}', "[1]"]
    docs = [r[0] for r in spark.createDataFrame([(b,) for b in bodies], "body string").select(parse_detail("body")).collect()]
    first = docs[0].asDict(recursive=True)
    assert {k: v for k, v in first.items() if v is not None} == {
        "id": 1, "title": "a", "genres": [{"id": 1, "name": None}, {"id": None, "name": "b"}]}
    assert docs[1].id == 2 and docs[1].genres is None
    assert docs[2] is None or docs[2].id is None


def test_declared_fields_equal_body_fields(spark, data_root):
    from cinelake.sources import responses, tables

    folder = os.path.join(data_root, "sf0.001")
    acc = responses.accepted(tables.detail_responses(spark, folder))
    pairs = acc.select("body", F.to_json(parse_detail("body"), {"ignoreNullFields": "false"}).alias("json")).collect()
    for p in pairs[:300]:
        body, back = json.loads(p.body), json.loads(p.json)
        for name in ("id", "imdb_id", "status", "budget", "revenue", "vote_count", "release_date", "genres"):
            assert back[name] == body.get(name), name
        for name in ("popularity", "vote_average"):
            assert (back[name] is None and body.get(name) is None) or abs(back[name] - body[name]) < 1e-12
