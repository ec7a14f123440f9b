"""Genre tokens of the export's packed ``genero`` field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_tokens(genero: str | Column = "genero") -> Column:
    """Split on every comma, without trimming; empty tokens are kept and null gives no tokens."""
    c = F.col(genero) if isinstance(genero, str) else genero
    return F.split(c, ",", -1)
