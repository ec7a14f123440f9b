"""Partitioned tables: what a write replaces, what stays and what the catalog shows (all rows are made up)."""

import datetime as dt

import pytest

from cinelake.sources.lake import Lake

DAYS = [dt.date(2023, 11, d) for d in (1, 2, 3)]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake's root"))


def rows(spark, *pairs):
    return spark.createDataFrame([(n, day, f"{n}") for n, day in pairs], "n int, ingest_date date, name string")


def content(df):
    return sorted((r.n, r.ingest_date) for r in df.collect())


def test_a_rerun_drops_partitions_that_its_input_no_longer_fills(spark, lake):
    lake.write(rows(spark, (1, DAYS[0]), (2, DAYS[1])), "trusted", "t", ["ingest_date"])
    back = lake.write(rows(spark, (3, DAYS[1]), (4, DAYS[2])), "trusted", "t", ["ingest_date"])
    assert content(back) == [(3, DAYS[1]), (4, DAYS[2])] and back.columns == ["n", "ingest_date", "name"]
    lake.register("lake_test", "t", "trusted", "t")
    assert content(spark.newSession().table("lake_test.t")) == [(3, DAYS[1]), (4, DAYS[2])]
    assert lake.write(rows(spark), "trusted", "t", ["ingest_date"]).count() == 0
    lake.register("lake_test", "t", "trusted", "t")
    assert spark.table("lake_test.t").count() == 0 and set(spark.table("lake_test.t").columns) == {"n", "name", "ingest_date"}


def test_named_partitions_are_replaced_and_others_stay(spark, lake):
    lake.write(rows(spark, *((i, d) for i, d in enumerate(DAYS))), "trusted", "t", ["ingest_date"])
    kept = lake.write(rows(spark, (9, DAYS[0])), "trusted", "t", ["ingest_date"], replaces=[(DAYS[0],), (DAYS[1],)])
    assert content(kept) == [(2, DAYS[2]), (9, DAYS[0])]
    assert content(lake.write_date(rows(spark).drop("ingest_date"), "trusted", "t", DAYS[0])) == [(2, DAYS[2])]
    lake.drop("trusted", "t", [(DAYS[2],), (DAYS[1],)])
    lake.drop("trusted", "never written", [(DAYS[2],)])
    assert lake.read("trusted", "t").count() == 0


def test_a_write_without_commit_is_invisible(spark, lake, monkeypatch):
    lake.write(rows(spark, (1, DAYS[0])), "trusted", "t", ["ingest_date"])
    with monkeypatch.context() as m:
        m.setattr(Lake, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            lake.write(rows(spark, (2, DAYS[0]), (3, DAYS[1])), "trusted", "t", ["ingest_date"])
    assert content(lake.read("trusted", "t")) == [(1, DAYS[0])]


def test_a_date_filter_reads_one_partition(spark, lake):
    lake.write(rows(spark, *((i, d) for i, d in enumerate(DAYS))), "trusted", "t", ["ingest_date"])
    plan = lake.read_date("trusted", "t", DAYS[1])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
