"""Helpers for unpivoting columns so that one small aggregation covers any number of them."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.functions.numbers import constant_array
from bookspark.schema import to_ddl, quoted


def cast_array(columns: Iterable[str], data_type: str) -> Column:
    """Cast the columns to a common type and combine them into one array."""
    elements_sql = ", ".join(f"cast({quoted(name)} AS {data_type})" for name in columns)
    return F.expr(f"cast(array({elements_sql}) AS array<{data_type}>)")


def melt(df: DataFrame, values: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Explode a non-empty array into rows of ``position`` (0-based) and ``value``.

    Grouping by position is cheaper than grouping by the column names that ``unpivot`` produces.
    Use ``item_at_position`` to map positions back to names after aggregating.
    """
    array_df = df.select(*keep, values.alias("values"))
    # With a non-outer explode, the optimizer would add a non-empty filter that rebuilds the array.
    return array_df.select(
        *keep, F.posexplode_outer("values").alias("position", "value")
    )


def item_at_position(items: Iterable, data_type: str = "string") -> Column:
    """Return the item indexed by each row's ``position``."""
    return constant_array(list(items), data_type)[F.col("position")]


def fill_missing_positions(metrics_df: DataFrame, num_positions: int) -> DataFrame:
    """Add a row of null metrics for each missing position in ``range(num_positions)``."""
    positions_df = metrics_df.sparkSession.range(0, num_positions, 1, 1).selectExpr(
        "int(id) AS position"
    )
    return positions_df.join(metrics_df, "position", "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    literals = constant_array(records, f"struct<{to_ddl(column_types)}>")
    return spark.range(0, 1, 1, 1).select(F.inline(literals))


def unpivot_metrics(metrics_df: DataFrame, data_type: str = "bigint") -> DataFrame:
    """Unpivot a single-row DataFrame into rows of ``metric`` and ``value``."""
    melted_df = melt(metrics_df, cast_array(metrics_df.columns, data_type))
    return melted_df.select(
        item_at_position(metrics_df.columns).alias("metric"), "value"
    )
