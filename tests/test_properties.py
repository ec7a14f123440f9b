"""Laws of the refined model, and the keep-one-row rule against a brute-force version."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators.refined import keep_one_per_film
from cinelake.plans.selection import artist_selection, catalogue_selection
from compare import normalise


def test_refined_laws(spark, data_root):
    for folder in ("sf0.01", "odd"):
        s = catalogue_selection(spark, os.path.join(data_root, folder), share=True)
        movies = s.movies
        assert movies.count() == movies.select("imdb_id").distinct().count()
        assert movies.where(F.col("imdb_id").isNull() | (F.col("imdb_id") == "")).count() == 0
        assert s.movie_genres.join(movies, "imdb_id", "left_anti").count() == 0
        assert s.movie_genres.join(s.genres, "genero_id", "left_anti").count() == 0
        merged_keys = s.merged.where(F.col("imdb_id") != "").select("imdb_id").distinct()
        assert merged_keys.subtract(movies.select("imdb_id")).count() == 0
        assert movies.select("imdb_id").subtract(merged_keys).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            s = artist_selection(spark, folder, share=True)
            results.append((normalise(s.movies.collect()), normalise(s.values.collect()),
                            normalise(s.movie_genres.collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def brute_force_keep(rows):
    """Per key: highest vote_count, then smallest of the other columns in order, nulls last throughout."""
    def key(r):
        out = [(r[6] is None, -(r[6] or 0))]
        for i in (1, 2, 3, 4, 5, 7):
            out.append((r[i] is None, r[i] if r[i] is not None else 0 if i != 1 and i != 7 else ""))
        return out

    best = {}
    for r in rows:
        if r[0] is None or r[0] == "":
            continue
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: r[0])


small_text = st.one_of(st.none(), st.sampled_from(["", "A", "B", "b", "Á", "A "]))
small_int = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
small_float = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, 7.25]))
row = st.tuples(
    st.sampled_from([None, "", "tt1", "tt2", "tt3"]), small_text, small_int, small_float, small_int, small_float,
    small_int, st.one_of(st.none(), st.sampled_from(["", "2019-01-01", "2020-02-30", "x"])),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_keep_one_matches_brute_force(spark, rows):
    schema = ("imdb_id string, original_title string, budget bigint, popularity double, revenue bigint, "
              "vote_average double, vote_count bigint, release_date string")
    df = spark.createDataFrame(rows, schema).repartition(3)
    got = sorted((tuple(r) for r in keep_one_per_film(df).select(*schemas.API_MOVIE_COLUMNS).collect()),
                 key=lambda r: r[0])
    assert got == brute_force_keep(rows)
