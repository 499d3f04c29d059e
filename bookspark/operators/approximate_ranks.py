"""Approximate percentile ranks from a quantile sketch, avoiding the shuffle exact ranks need."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookspark.operators.search import with_count_below

NUM_QUANTILES = 500
SKETCH_RELATIVE_ERROR = 0.001


def with_approximate_percentiles(
    df: DataFrame, rank_columns: Mapping[str, str]
) -> DataFrame:
    """Add a percentile rank for each ``{output: numeric input}`` column pair; nulls stay null.

    One scan computes evenly spaced quantiles that approximate the distribution. Quantiles equal
    to a value count half, as ties do in an average rank. The error is at most the sketch error
    plus one quantile interval, 0.003 in total, and ranks never decrease as values increase.
    """
    input_cols = list(rank_columns.values())
    probabilities = [(index + 0.5) / NUM_QUANTILES for index in range(NUM_QUANTILES)]
    column_quantiles = df.approxQuantile(
        input_cols, probabilities, SKETCH_RELATIVE_ERROR
    )
    counts = df.agg(*map(F.count, input_cols)).first()
    for (output_col, input_col), quantiles, count in zip(
        rank_columns.items(), column_quantiles, counts
    ):
        # The rank increases once when a value reaches a quantile and again when it exceeds it.
        thresholds = np.sort([*np.nextafter(quantiles, -np.inf), *quantiles]).tolist()
        # Ranks are 1-based, so an average rank is half a row above the midpoint of its tie group.
        percentile = F.col(output_col) / (2 * NUM_QUANTILES) + 0.5 / max(count, 1)
        df = df.withColumn("_value", F.col(input_col).cast("double"))
        df = with_count_below(df, output_col, "_value", thresholds).drop("_value")
        df = df.withColumn(
            output_col, F.when(F.isnotnull(input_col), F.least(percentile, F.lit(1.0)))
        )
    return df
