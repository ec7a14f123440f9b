"""Snapshots of batch results change nothing that readers see."""

from cinelake.streaming import batches, genre_counts


def test_results_are_the_same_with_and_without_snapshots(spark, tmp_path):
    updates = [[(1, 1), (2, 1)], [(1, 2)], [(3, 1)], [(2, 5)], [(1, 7)]]
    for name, every in (("plain", 100), ("short", 2)):
        for i, rows in enumerate(updates):
            out = f"{tmp_path}/{name}/genre_film_counts"
            batches.write_batch(spark.createDataFrame(rows, "genero_id bigint, n_movies bigint"), out, i, genre_counts._current, every)
    read = lambda name: sorted(tuple(r) for r in genre_counts.read_counts(spark, f"{tmp_path}/{name}").collect())
    assert read("short") == read("plain") == [(1, 7), (2, 5), (3, 1)]
    files = batches.read_batches(spark, f"{tmp_path}/short/genre_film_counts").inputFiles()
    assert any("through=3" in f for f in files)
