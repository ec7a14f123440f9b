"""Plan shape: filters reach the scan, rankings limit before the shuffle, no Python in refined plans."""

import os

import pytest

from cinelake.operators import trusted
from cinelake.plans import artist, catalogue, trusted_zone
from cinelake.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_artist_filter_pushed_to_scan(spark, data_root):
    df = trusted.csv_movies(trusted.artist_rows(tables.film_export(spark, os.path.join(data_root, "sf0.001")), "X"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(nomeArtista), EqualTo(nomeArtista,X)]" in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = trusted_zone.split_fetch_failures(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<movie_id:bigint,http_status:int,body:string,fetched_at:timestamp,ingest_date:date>" in text


def test_top_k_per_group_limits_before_shuffle(spark, data_root):
    df = catalogue.top_movies_per_artist(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_refined_model_runs_without_python(spark, data_root):
    df = artist.dashboard_dataset(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_dated_snapshot_read_prunes_partitions(spark, data_root):
    import datetime as dt

    folder = os.path.join(data_root, "sf0.001")
    trusted_zone.api_details_to_trusted(spark, folder)
    lake = trusted_zone.zones_lake(spark, folder)
    day = lake.read("trusted", "api_movies").select("ingest_date").first()[0]
    one_day = lake.read_date("trusted", "api_movies", day)
    text = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(ingest_date" in text and str(day) in text
    assert one_day.where(f"ingest_date <> DATE'{day}'").count() == 0
    assert one_day.count() == lake.read("trusted", "api_movies").where(f"ingest_date = DATE'{day}'").count()
    assert isinstance(day, dt.date)


def test_hot_keys_are_reduced_before_the_shuffle(spark, data_root):
    """Per-key choices and counts aggregate partially on the map side, so a key with a third of the rows is
    reduced where the rows are instead of in one task."""
    from cinelake.operators.refined import keep_one_per_film
    from cinelake.sources.responses import latest_accepted

    folder = os.path.join(data_root, "sf0.001")
    hot = spark.createDataFrame(
        [("tt1", f"t{i % 7}", i % 5, 1.0, 2, 3.0, i % 11, "2020-01-01") for i in range(3000)]
        + [(f"tt{i}", "x", 1, 1.0, 1, 1.0, 1, "2020-01-01") for i in range(2, 2002)],
        "imdb_id string, original_title string, budget bigint, popularity double, revenue bigint, "
        "vote_average double, vote_count bigint, release_date string",
    )
    kept = keep_one_per_film(hot)
    assert "partial_min" in plan_text(kept)
    assert kept.count() == 2001
    assert kept.where("imdb_id = 'tt1'").first().vote_count == 10
    latest = latest_accepted(tables.detail_responses(spark, os.path.join(folder)), "movie_id")
    assert "partial_max" in plan_text(latest)
    profile = catalogue.artist_genre_profile(spark, folder)
    assert "partial_count" in plan_text(profile)
    sketch = catalogue.approx_distinct_artists_per_genre(spark, folder)
    assert "partial_hll_sketch_agg" in plan_text(sketch)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_build_counts_added_rows_as_it_writes(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    artist.artist_refined_build(spark, path, register=False)
    stored = artist.artist_lake(spark, path).read("refined", "reconciliation")
    assert stored.collect() == artist.reconciliation_status(spark, path).collect()
