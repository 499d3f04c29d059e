"""Infer and apply the narrowest lossless column types.

Doubles are not downcast, because single precision would change prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bookspark.operators.reshape import item_at_position, melt
from bookspark.quality.profile import value_counts
from bookspark.schema import quoted, text_columns

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}

# String columns with a distinct-to-row ratio below this benefit from dictionary encoding.
CATEGORY_RATIO = 0.5


def build_type_plan(df: DataFrame) -> DataFrame:
    """Return each column's planned storage type and the statistics used to choose it."""
    string_columns = text_columns(df)
    ratios_df = (
        value_counts(df, string_columns)
        .groupBy("position")
        .agg((F.count("value") / F.sum("copies")).alias("ratio"))
        .select(item_at_position(string_columns).alias("column_name"), "ratio")
    )
    unique_ratio = F.when(F.col("planned_type") == "string", F.zeroifnull("ratio"))
    planned_type = F.when(unique_ratio < CATEGORY_RATIO, "category").otherwise(
        F.col("planned_type")
    )
    plan_df = _build_integer_type_plan(df).join(ratios_df, "column_name", "left")
    return plan_df.withColumns(
        {"planned_type": planned_type, "unique_ratio": unique_ratio}
    ).drop("ratio")


def downcast_integers(df: DataFrame) -> DataFrame:
    """Cast each integer column to the narrowest type that holds all of its values.

    Strings need no cast, because Parquet dictionary-encodes low-cardinality columns automatically.
    """
    plan = _build_integer_type_plan(df).select("column_name", "planned_type").collect()
    return df.selectExpr(
        *(
            f"cast({quoted(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in plan
        )
    )


def _build_integer_type_plan(df: DataFrame) -> DataFrame:
    """Return one plan row per column, in schema order. Non-integer columns keep their type."""
    is_integer = [isinstance(field.dataType, IntegralType) for field in df.schema]
    value_exprs = [
        quoted(name) if is_int else "NULL"
        for name, is_int in zip(df.columns, is_integer)
    ]
    min_max_sql = ", ".join(
        f"array(min(bigint({value})), max(bigint({value})))" for value in value_exprs
    )
    ranges_df = melt(df.selectExpr(f"array({min_max_sql}) AS ranges"), F.col("ranges"))
    min_value = F.col("value")[0]
    max_value = F.col("value")[1]
    planned_type = F.when(
        item_at_position(is_integer, "boolean"),
        _narrowest_integer_type(min_value, max_value),
    ).otherwise(item_at_position(data_type for _, data_type in df.dtypes))
    return ranges_df.select(
        item_at_position(df.columns).alias("column_name"),
        planned_type.alias("planned_type"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )


def _narrowest_integer_type(min_value: Column, max_value: Column) -> Column:
    def fits_in_bits(bits: int) -> Column:
        limit = 2 ** (bits - 1)
        return (F.zeroifnull(min_value) >= -limit) & (F.zeroifnull(max_value) < limit)

    candidate_types = [
        F.when(fits_in_bits(bits), data_type)
        for data_type, bits in INTEGER_BITS.items()
    ]
    return F.coalesce(*candidate_types, F.lit("bigint"))
