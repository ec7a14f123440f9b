"""Delimited text snapshots that keep every field value exactly.

Quotes are doubled (RFC 4180), outer white space is never trimmed, null is an
empty field and empty text is a quoted empty field (``""``), so a snapshot read
back by header equals the frame that was written.  Line breaks inside fields are written
as an escape character and a letter, so every record is one line and large files split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# Spark's reader turns a quoted empty field into its ``emptyValue`` and then maps
# anything equal to ``nullValue`` to null.  Reading quoted empties as a marker that
# cannot occur in text keeps them apart from nulls; the marker is mapped back to ''.
_EMPTY_MARKER = "\u0000empty\u0000"


# In this order nothing is escaped twice; reading undoes it from the end.
_ESCAPES = [("\x1b", "\x1be"), ("\n", "\x1bn"), ("\r", "\x1br")]


def _escaped(text: Column) -> Column:
    out = text
    for plain, escape in _ESCAPES:
        out = F.replace(out, F.lit(plain), F.lit(escape))
    return F.when(text.rlike("[\x1b\n\r]"), out).otherwise(text)


def _unescaped(text: Column) -> Column:
    out = text
    for plain, escape in reversed(_ESCAPES):
        out = F.replace(out, F.lit(escape), F.lit(plain))
    return F.when(text.contains("\x1b"), out).otherwise(text)


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Replace the snapshot folder ``path`` with ``df`` (all text) as text with a header."""
    df = df.select(*(_escaped(F.col(f"`{c}`")).alias(c) for c in df.columns))
    df.write.mode("overwrite").options(**_OPTIONS).option("sep", sep).csv(path)


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = "|") -> DataFrame:
    """Read a snapshot by its header, all fields as text, columns selected by name."""
    read_opts = dict(_OPTIONS, emptyValue=_EMPTY_MARKER, inferSchema="false", mode="PERMISSIVE")
    df = spark.read.options(**read_opts).option("sep", sep).csv(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"snapshot at {path} lacks columns {missing}")
    return df.select(
        *[F.when(F.col(c) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(_unescaped(F.col(c))).alias(c) for c in columns]
    )
