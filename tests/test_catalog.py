"""Registered tables are readable by name in a new session and hold what the jobs return."""

import os

from cinelake.plans import adhoc_sql, artist, trusted_zone


def test_registered_counts_equal_job_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    counts = {(r.database, r.table_name): r.n_rows for r in trusted_zone.register_zone_catalog(spark, folder).collect()}
    expected = {
        ("trusted", "csv_movies"): trusted_zone.csv_to_trusted(spark, folder).count(),
        ("trusted", "csv_genres"): trusted_zone.csv_genre_dim(spark, folder).count(),
        ("trusted", "csv_movie_genres"): trusted_zone.csv_genre_bridge(spark, folder).count(),
        ("trusted", "api_movies"): trusted_zone.api_details_to_trusted(spark, folder).count(),
        ("trusted", "api_genres"): trusted_zone.api_genre_dim(spark, folder).count(),
        ("trusted", "api_movie_genres"): trusted_zone.api_genre_bridge(spark, folder).count(),
        ("refined", "movies"): artist.refined_movies(spark, folder).count(),
        ("refined", "movie_values"): artist.refined_values(spark, folder).count(),
        ("refined", "genres"): artist.refined_genres(spark, folder).count(),
        ("refined", "movie_genres"): artist.refined_movie_genres(spark, folder).count(),
    }
    assert counts == expected
    assert counts[("trusted", "api_movies")] > 0
    dates = spark.newSession().sql("SHOW PARTITIONS trusted.api_movies").count()
    assert dates > 1


def test_parameterised_sql_over_refined(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    loose = adhoc_sql.sql_over_refined(spark, folder, args={"min_votes": 0}).collect()
    strict = adhoc_sql.sql_over_refined(spark, folder, args={"min_votes": 10**9}).collect()
    assert loose and not strict
    total = adhoc_sql.sql_over_refined(
        spark, folder, sql="SELECT count(*) AS n FROM refined.movies WHERE vote_count >= :v", args={"v": 0}, save_as=None
    ).first().n
    assert total == artist.refined_movies(spark, folder).where("vote_count >= 0").count()
