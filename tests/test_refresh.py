"""A whole run for one date writes every zone, and its counts equal the single jobs'."""

import datetime as dt
import os

from cinelake.plans import artist, catalogue, trusted_zone
from cinelake.plans.refresh import refresh_lake


def test_refresh_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    counts = {(r.zone, r.table_name): r.n_rows for r in refresh_lake(spark, folder, dt.date(2023, 11, 14)).collect()}
    assert counts[("trusted", "csv_movies")] == trusted_zone.csv_to_trusted(spark, folder).count()
    assert counts[("trusted", "api_movies")] == trusted_zone.api_details_to_trusted(spark, folder).count()
    assert counts[("refined", "artist-424242.movies")] == artist.refined_movies(spark, folder).count()
    assert counts[("refined", "catalogue.movies")] == catalogue.catalogue_refined_build(spark, folder).count()
    assert counts[("raw", "film_snapshot")] > 0
