"""Sketch-based answers against exact brute force, and the distributed dense index."""

import math
import os

from pyspark.sql import functions as F

from cinelake.operators.ranking import dense_index
from cinelake.plans import catalogue
from cinelake.plans.selection import catalogue_selection
from cinelake.sources import tables


def test_approx_distinct_names_within_bounds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        approx = {r.genero: r.n_artists for r in catalogue.approx_distinct_artists_per_genre(spark, path).collect()}
        export = tables.film_export(spark, path).collect()
        exact = {}
        for row in export:
            if row.genero is None:
                continue
            for token in row.genero.split(","):
                names = exact.setdefault(token, set())
                if row.nomeArtista is not None:
                    names.add(row.nomeArtista)
        assert set(approx) == set(exact)
        for token, names in exact.items():
            n = len(names)
            if n <= 100:
                assert approx[token] == n, token
            else:
                assert abs(approx[token] - n) <= 0.05 * n, token


def test_popularity_quantiles_rank_condition(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = {r.genero_id: r for r in catalogue.approx_popularity_quantiles_per_genre(spark, path).collect()}
    films = {r.imdb_id: r.popularity for r in catalogue.upsert_refined_movies(spark, path).collect()
             if r.popularity is not None}
    pairs = catalogue_selection(spark, path).movie_genres.collect()
    per_genre = {}
    for p in pairs:
        if p.imdb_id in films:
            per_genre.setdefault(p.genero_id, []).append(films[p.imdb_id])
    assert set(got) == set(per_genre)
    for gid, values in per_genre.items():
        values.sort()
        n = len(values)
        assert got[gid].n_movies == n
        for q, value in ((0.5, got[gid].p50), (0.9, got[gid].p90)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(rank - target) <= slack for rank in ranks), (gid, q)


def test_dense_index_matches_sorted_distinct(spark):
    words = [f"w{(i * 7919) % 503:04d}" for i in range(3000)] + ["", " Drama", "Drama", "Children's", "\\N", "Ação"]
    df = spark.createDataFrame([(w,) for w in words], "genero string").repartition(13)
    got = sorted((r.ID, r.genero) for r in dense_index(df, "genero").collect())
    expected = list(enumerate(sorted(set(words), key=lambda s: s.encode("utf-8")), start=1))
    assert got == expected
    assert df.select(F.countDistinct("genero")).first()[0] == len(got)
