"""Typing of the export's numeric text and of release dates.

Bad text never fails a job: every cast here yields null instead, independently of
the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional '.' fraction (no exponent).
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# An integer, optionally followed by a '.' fraction that the cast drops.
INTEGER_WITH_FRACTION = r"^([+-]?[0-9]+)([.][0-9]*)?$"
# Release dates are ISO text, yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_double(c: str | Column) -> Column:
    """Double from trimmed text that is a plain decimal with '.'; else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def csv_int(c: str | Column) -> Column:
    """Int from the digits before an optional '.' fraction; null when malformed or out of range."""
    t = F.trim(_col(c))
    return F.regexp_extract(t, INTEGER_WITH_FRACTION, 1).try_cast("int")


def csv_int_has_fraction(c: str | Column) -> Column:
    """True when the text casts to an int only by dropping a '.' fraction."""
    t = F.trim(_col(c))
    return csv_int(c).isNotNull() & (F.regexp_extract(t, INTEGER_WITH_FRACTION, 2) != "")


def release_date(c: str | Column) -> Column:
    """Date from valid yyyy-MM-dd text; empty, partial or impossible dates give null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
