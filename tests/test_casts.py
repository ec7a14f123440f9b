"""Export casts, date parsing and UTC dates on odd values."""

import datetime as dt

from pyspark.sql import functions as F

from cinelake.functions.casts import csv_double, csv_int, csv_int_has_fraction, release_date, utc_date


def test_numeric_casts(spark):
    values = ["812.9", "6,4", "\\N", "n/a", " 7 ", "2147483648", "+5", "-3.0", "", None, "7.5", "1e5", "NaN", "5.", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", csv_int("s").alias("i"), csv_double("s").alias("d"), csv_int_has_fraction("s").alias("f")).collect()
    got = {r.s: (r.i, r.d, r.f) for r in rows}
    assert got["812.9"] == (812, 812.9, True)
    assert got["6,4"] == (None, None, False)
    assert got["\\N"] == (None, None, False)
    assert got["n/a"] == (None, None, False)
    assert got[" 7 "] == (7, 7.0, False)
    assert got["2147483648"][0] is None
    assert got["+5"] == (5, 5.0, False)
    assert got["-3.0"] == (-3, -3.0, True)
    assert got[""] == (None, None, False)
    assert got[None][:2] == (None, None)
    assert got["1e5"] == (None, None, False)
    assert got["NaN"] == (None, None, False)
    assert got["5."] == (5, 5.0, True)
    assert got[".5"] == (None, 0.5, False)


def test_release_dates(spark):
    values = ["2019-04-24", "2019-4-24", "2019-02-30", "", None, "2019", "+12019-01-01", "2024-02-29"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r.s: r.d for r in df.select("s", release_date("s").alias("d")).collect()}
    assert got == {"2019-04-24": dt.date(2019, 4, 24), "2019-4-24": None, "2019-02-30": None, "": None, None: None,
                   "2019": None, "+12019-01-01": None, "2024-02-29": dt.date(2024, 2, 29)}


def test_utc_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.sql("SELECT TIMESTAMP '2023-11-02 01:30:00 UTC' AS ts")
        row = df.select(utc_date("ts").alias("d"), F.to_date("ts").alias("local")).first()
        assert row.d == dt.date(2023, 11, 2)
        assert row.local == dt.date(2023, 11, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
