"""Numeric helpers for reported metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double half away from zero as round(x * 10^k) / 10^k.

    Spark's round(x, k) on a double can differ in the last digit from other engines
    (57/800 gives 0.0713 or 0.0712); scaling first gives the same answer everywhere.
    """
    scale = float(10 ** digits)
    return F.round(x.cast("double") * F.lit(scale), 0) / F.lit(scale)


def ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """numerator / denominator as a rounded double; 0 when the denominator is 0."""
    return (F.when(denominator == 0, F.lit(0.0))
            .otherwise(round_half_away(numerator.cast("double") / denominator.cast("double"),
                                       digits)))
