"""Least-squares estimates in which no row's own target takes part."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ridge penalties, which keep the equations solvable for few or equal rows: of the constant and of every feature.
CONSTANT_PENALTY, FEATURE_PENALTY = 1e-6, 1.0


def _weighted_sum(weights, terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, (F.lit(float(w)) * t for w, t in zip(weights, terms, strict=True)))


def estimate_without_own(rows: DataFrame, target: str, features: list[str]) -> Column:
    """Estimate of ``target`` (null where unknown) from non-null ``features``, for every row of ``rows``.

    The model is a ridge regression over the rows with a target.  For such a row the estimate
    is what a model fitted to all others gives.  That follows from the common model and the row's
    leverage, so one pass over the rows gathers all that is needed: sums of products, whose
    number depends on the features alone.  Null where no other row has a target.
    """
    x = [F.lit(1.0), *(F.col(c) for c in features)]
    size = len(x)
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.where(F.col(target).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(x[i] * x[j]).alias(f"x{i}_{j}") for i, j in cells),
        *(F.sum(x[i] * F.col(target)).alias(f"y{i}") for i in range(size)),
    ).first()
    if not sums["n"]:
        return F.lit(None).cast("double")
    products = np.diag([CONSTANT_PENALTY] + [FEATURE_PENALTY] * len(features))
    for i, j in cells:
        products[i, j] += sums[f"x{i}_{j}"]
        products[j, i] = products[i, j]
    inverse = np.linalg.inv(products)
    fitted = _weighted_sum(inverse @ [sums[f"y{i}"] for i in range(size)], x)
    leverage = _weighted_sum([inverse[i, j] * (1 if i == j else 2) for i, j in cells], [x[i] * x[j] for i, j in cells])
    own = F.col(target)
    others = F.when(F.lit(sums["n"] > 1), (fitted - leverage * own) / (1 - leverage))
    return F.when(own.isNull(), fitted).otherwise(others)
