"""Folding of performer names that differ only in case, outer white space or Unicode form."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so the UDF runs even
# where the workers cannot import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_name_text(name: str | None) -> str | None:
    """NFC normal form, outer white space removed, full Unicode case folding."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().casefold()


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_name_text`; Spark has no Unicode normalisation or case folding."""
    return names.map(fold_name_text, na_action="ignore")
