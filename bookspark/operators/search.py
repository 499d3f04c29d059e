"""Binary search of column values against sorted constants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookspark.functions.numbers import constant_array


def with_count_below(
    df: DataFrame, output_col: str, input_col: str, sorted_values: Sequence
) -> DataFrame:
    """Add the number of ascending ``sorted_values`` strictly below ``input_col``, or 0 for null.

    This is a binary search that supports any orderable type, including structs. Each step is a
    separate projection, which keeps the search within codegen, and includes only the constants
    that it can probe, so each constant appears in the query plan once.
    """
    data_type = df.schema[input_col].dataType.simpleString()
    df = df.withColumn(output_col, F.lit(0))
    for level in reversed(range(len(sorted_values).bit_length())):
        pivots = constant_array(
            sorted_values[2**level - 1 :: 2 ** (level + 1)], data_type
        )
        is_above_pivot = F.when(
            F.get(pivots, output_col) < F.col(input_col), 1
        ).otherwise(0)
        df = df.withColumn(output_col, 2 * F.col(output_col) + is_above_pivot)
    return df
