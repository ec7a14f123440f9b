"""Filled records, revenue estimates, similar casts and the model of all performers (all rows are made up)."""

import math
import os
import random

import numpy as np
import pytest

from cinelake.operators.regression import CONSTANT_PENALTY, FEATURE_PENALTY, estimate_without_own
from cinelake.plans import artist, gaps, people, performers
from inputs import export_row, response, write_input


def film(i, key, **fields):
    return {"id": i, "imdb_id": key, "status": "Released", **fields}


def test_records_take_the_newest_known_value(spark, tmp_path):
    details = [
        response(1, film(1, "f1", original_title="old", budget=5, revenue=7, release_date="2001-02-03"), at="2023-11-01 10:00:00"),
        response(1, film(1, "f1", original_title="new", budget=0, release_date="2001"), at="2023-11-02 10:00:00"),
        response(2, film(2, "f2", status="Planned", original_title="never")),
    ]
    export = [export_row(id="f1", tituloPincipal="x", tempoMinutos="90.5", numeroVotos=v) for v in ("4", "3", "3", "4", "\\N")]
    folder = write_input(spark, str(tmp_path / "in"), films=[*export, export_row(id="f3")], details=details)
    found = {r.imdb_id: tuple(r)[1:] for r in gaps.complete_film_records(spark, folder).collect()}
    assert found == {
        "f1": ("new", 2001, 90, None, 3, 5, 7, ["budget", "release_year", "revenue"], ["runtime", "vote_count"]),
        "f3": (None,) * 7 + ([], []),
    }


def test_estimates_equal_a_model_fitted_without_the_row(spark):
    rng = random.Random(3)
    rows = [(i, rng.uniform(0, 9), rng.uniform(0, 5), rng.gauss(10, 3) if i % 4 else None) for i in range(40)]
    frame = spark.createDataFrame(rows, "id int, a double, b double, y double")
    found = dict(frame.select("id", estimate_without_own(frame, "y", ["a", "b"])).collect())
    for i, a, b, _ in rows:
        others = [r for r in rows if r[3] is not None and r[0] != i]
        x = np.array([[1, r[1], r[2]] for r in others])
        weights = np.linalg.solve(x.T @ x + np.diag([CONSTANT_PENALTY, FEATURE_PENALTY, FEATURE_PENALTY]), x.T @ [r[3] for r in others])
        assert found[i] == pytest.approx(weights @ [1, a, b])


@pytest.mark.parametrize("known", [0, 1, 2])
def test_estimates_of_few_films(spark, known):
    films = spark.createDataFrame(
        [(f"f{i}", 100 * (i + 1) if i < known else 0, None, 3, 1.5) for i in range(3)],
        "imdb_id string, revenue long, budget long, vote_count long, popularity double")
    found = {r.imdb_id: r.estimated_revenue for r in gaps.estimate_revenue(films).collect()}
    assert [found[f"f{i}"] is not None for i in range(3)] == [known > 1 or (known == 1 and i > 0) for i in range(3)]
    assert all(v is None or v > 0 for v in found.values())


def test_revenue_estimates_beat_the_median(spark, data_root):
    rows = gaps.estimate_unknown_revenue(spark, os.path.join(data_root, "sf0.01")).collect()
    known = [(math.log(r.known_revenue), math.log(r.estimated_revenue)) for r in rows if r.known_revenue]
    median = np.median([k for k, _ in known])
    assert np.mean([abs(k - e) for k, e in known]) < 0.75 * np.mean([abs(k - median) for k, _ in known])


def test_each_person_equals_a_run_of_their_own(spark, data_root):
    folder = os.path.join(data_root, "odd")
    movies = performers.refined_build_all_performers(spark, folder)
    names = {r.person_id: r.nomeArtista for r in people.link_persons_to_names(spark, folder).collect()}
    sizes = [r.person_id for r in movies.groupBy("person_id").count().orderBy("count", "person_id").collect()]
    rows = lambda df: sorted(map(repr, map(tuple, df.collect())))
    for person in (sizes[0], sizes[-1]):
        artist.artist_refined_build(spark, folder, person, names.get(person, "no such name"), register=False)
        alone, together = artist.artist_lake(spark, folder, person), performers.performer_tables(spark, folder, person)
        for table in performers.REFINED_TABLES:
            assert rows(together[table]) == rows(alone.read("refined", table)), (person, table)
