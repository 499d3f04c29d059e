"""Numeric and literal column helpers."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGAMMA_SHIFT = 8


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single query plan node, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_map(values: Mapping[str, object], value_type: str) -> Column:
    """Build a string-keyed map literal that is a single query plan node, regardless of size."""
    return F.from_json(F.lit(json.dumps(dict(values))), f"map<string, {value_type}>")


def average_rank(preceding_count: Column, tie_count: Column) -> Column:
    """Return the 1-based average rank of ``tie_count`` ties that follow ``preceding_count`` values."""
    return preceding_count + (tie_count + 1) / 2


def digamma(x: Column) -> Column:
    """Compute the digamma function for x >= 1, accurate to about 1e-10.

    The recurrence relation shifts the argument into the range where the asymptotic series is accurate.
    """
    shifted = x.cast("double") + DIGAMMA_SHIFT
    inv_square = 1 / (shifted * shifted)
    series = (
        F.log(shifted)
        - 0.5 / shifted
        - inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    )
    return series - sum(1 / (x + step) for step in range(DIGAMMA_SHIFT))
