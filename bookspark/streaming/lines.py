"""Encode wide rows as delimited strings to reduce shuffle and state store size.

Spark uses eight bytes per field, however small the value. For strings, these bytes hold an
offset that varies between rows and therefore compresses poorly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from bookspark.schema import quoted, text_columns

SEPARATOR = "\x1f"
NULL_SENTINEL = "\x1e"

# Types for which casting to string preserves equality. Doubles are excluded: 0.0 equals -0.0.
ENCODABLE_TYPES = (StringType(), IntegerType(), LongType())


def encode_lines(df: DataFrame) -> DataFrame:
    """Concatenate string and integer columns into ``_line``, preserving row equality.

    Rows whose strings would not round-trip store their values in the ``_fields`` array instead.
    """
    columns = [F.col(quoted(field.name)) for field in _get_encodable_fields(df.schema)]
    string_values = F.array(*(column.cast("string") for column in columns))
    text = F.concat_ws(" ", *map(quoted, text_columns(df)))
    is_encodable = (
        F.is_valid_utf8(text)
        & ~text.contains(SEPARATOR)
        & ~text.contains(NULL_SENTINEL)
    )
    stringified_df = df.withColumns(
        {"_fields": string_values, "_fits": is_encodable}
    ).drop(*columns)
    encoded_columns = {
        "_line": F.when(
            F.col("_fits"), F.array_join("_fields", SEPARATOR, NULL_SENTINEL)
        ),
        "_fields": F.when(~F.col("_fits"), F.col("_fields")),
    }
    return stringified_df.withColumns(encoded_columns).drop("_fits")


def decode_lines(encoded_df: DataFrame, schema: StructType) -> DataFrame:
    """Decode the output of ``encode_lines`` back into rows with the original ``schema``."""
    split_df = encoded_df.withColumn("_parts", F.split("_line", SEPARATOR))
    decoded_columns = {}
    for index, field in enumerate(_get_encodable_fields(schema)):
        token = F.get("_parts", index)
        string_value = F.when(token != NULL_SENTINEL, token).otherwise(
            F.get("_fields", index)
        )
        decoded_columns[field.name] = string_value.cast(field.dataType)
    return split_df.withColumns(decoded_columns).select(*map(quoted, schema.names))


def _get_encodable_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if field.dataType in ENCODABLE_TYPES]
