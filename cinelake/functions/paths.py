"""Dated snapshot paths: ``<prefix>/yyyy/MM/dd/<file>`` and back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_IN_PATH = r"(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)"


def date_folder(day: dt.date) -> str:
    """The ``yyyy/MM/dd`` part of a snapshot path."""
    return f"{day.year:04d}/{day.month:02d}/{day.day:02d}"


def snapshot_path(prefix: str, day: dt.date, file_name: str | None = None) -> str:
    """``<prefix>/yyyy/MM/dd`` and, when given, the file name under it."""
    path = f"{prefix.rstrip('/')}/{date_folder(day)}"
    return f"{path}/{file_name}" if file_name else path


def snapshot_path_col(prefix: str, day: str | Column, file_name: str | None = None) -> Column:
    """Column form of :func:`snapshot_path` for a date column."""
    d = F.col(day) if isinstance(day, str) else day
    parts = [F.lit(prefix.rstrip("/")), F.date_format(d, "yyyy/MM/dd")]
    if file_name:
        parts.append(F.lit(file_name))
    return F.concat_ws("/", *parts)


def date_from_path(path: str | Column) -> Column:
    """The snapshot date written as ``yyyy/MM/dd`` inside a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.make_date(
        F.regexp_extract(p, DATE_IN_PATH, 2).try_cast("int"),
        F.regexp_extract(p, DATE_IN_PATH, 3).try_cast("int"),
        F.regexp_extract(p, DATE_IN_PATH, 4).try_cast("int"),
    )
