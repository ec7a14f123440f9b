"""The incremental film table: dates in any order, repeated, folded, stopped and withdrawn."""

import datetime as dt
import os

import pytest

from cinelake.plans import refresh, trusted_zone, upsert
from cinelake.plans.catalogue import upsert_refined_movies
from cinelake.plans.selection import catalogue_selection
from cinelake.sources.lake import Lake
from compare import normalise
from inputs import response, write_input


def table_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_date_by_date_equals_all_at_once(spark, data_root, tmp_path):
    released = catalogue_selection(spark, os.path.join(data_root, "odd")).released
    days = sorted(r[0] for r in released.select("ingest_date").distinct().collect())
    one_shot = upsert.merge_dates(spark, released, str(tmp_path / "all"))
    step_root = str(tmp_path / "steps")
    # Dates merged newest first, in two halves, then one date again.
    half = len(days) // 2
    upsert.merge_dates(spark, released, step_root, days[half:])
    upsert.fold(spark, step_root, most_deltas=0)
    upsert.merge_dates(spark, released, step_root, days[:half])
    again = upsert.merge_dates(spark, released, step_root, days[:1])
    assert table_rows(again) == table_rows(one_shot) == table_rows(upsert.latest_films(released))
    assert upsert.merged_dates(spark, step_root) == days
    upsert.fold(spark, step_root, most_deltas=0)
    assert table_rows(upsert.read_films(spark, step_root)) == table_rows(one_shot)


def test_a_stopped_merge_keeps_the_dates_it_committed(spark, data_root, tmp_path, monkeypatch):
    released = catalogue_selection(spark, os.path.join(data_root, "sf0.001")).released
    root, publish = str(tmp_path / "t"), Lake.publish

    def stop_at_third(lake, *args, **more):
        if len(upsert.merged_dates(spark, root)) == 2:
            raise OSError("stopped")
        publish(lake, *args, **more)

    with monkeypatch.context() as m:
        m.setattr(Lake, "publish", stop_at_third)
        with pytest.raises(OSError):
            upsert.merge_dates(spark, released, root)
    first_two = upsert.merged_dates(spark, root)
    assert len(first_two) == 2
    two = released.where(released.ingest_date.isin(first_two))
    assert table_rows(upsert.read_films(spark, root)) == table_rows(upsert.latest_films(two))
    assert table_rows(upsert.merge_dates(spark, released, root)) == table_rows(upsert.latest_films(released))


def test_a_table_continues_and_a_new_one_starts_afresh(spark, tmp_path):
    """Made-up responses: a rerun over a replaced input of equal size gives the new rows."""
    film = lambda i, title: {"id": i, "imdb_id": f"tt{i}", "status": "Released", "original_title": title}
    titles = lambda df: sorted(r.original_title for r in df.collect())
    folder, root = str(tmp_path / "drop"), str(tmp_path / "table")
    write_input(spark, folder, details=[response(1, film(1, "aa"))])
    assert titles(upsert_refined_movies(spark, folder, root)) == ["aa"]
    write_input(spark, folder, details=[response(1, film(1, "ab")), response(2, film(2, "bb"))])
    assert titles(upsert_refined_movies(spark, folder)) == ["ab", "bb"]
    assert upsert.merged_dates(spark, root) == [dt.date(2023, 11, 2)]


@pytest.mark.parametrize("folded", [False, True])
def test_a_withdrawn_date_is_as_if_it_had_never_landed(spark, data_root, tmp_path, folded):
    folder, root = os.path.join(data_root, "odd"), str(tmp_path / "table")
    released = catalogue_selection(spark, folder).released
    days = [r[0] for r in released.groupBy("ingest_date").count().orderBy("count", ascending=False).collect()]
    day, lake = days[0], trusted_zone.zones_lake(spark, folder)
    trusted_zone.api_details_to_trusted(spark, folder)
    start = table_rows(upsert_refined_movies(spark, folder, root))
    if folded:
        upsert.fold(spark, root, most_deltas=0)
    without = table_rows(upsert.latest_films(released.where(released.ingest_date != day)))
    assert without != start
    for _ in range(2):
        assert table_rows(refresh.withdraw_date(spark, folder, root, day)) == without
    assert table_rows(refresh.withdraw_date(spark, folder, root, dt.date(1999, 1, 1))) == without
    kept = released.where(released.ingest_date != day)
    assert lake.read("trusted", "api_movies").count() == kept.count()
    assert lake.read_date("trusted", "api_movie_genres", day).count() == 0
    assert table_rows(upsert_refined_movies(spark, folder, root)) == start
