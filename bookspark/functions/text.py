"""Column expressions for parsing CSV strings and sanitizing names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookspark.functions.numbers import constant_array

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Strings that represent a missing value in source files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Matches a comma and the following field. Possessive quantifiers avoid stack overflow on long fields.
FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'
WHOLE_NUMBER_PATTERN = r"\A([+-]?\d+)(?:\.0*)?\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"

# Matches anything except ASCII letters, digits, underscores and common CJK ideographs.
UNSAFE_NAME_PATTERN = r"[^\w\x{4E00}-\x{9FFF}]+"


def fill_null_with_nan(value: Column) -> Column:
    """Cast a value to string, replacing null with the category "nan"."""
    return F.coalesce(value.cast("string"), F.lit("nan"))


def sanitize_name(text: Column) -> Column:
    """Replace each run of unsafe characters with an underscore and trim underscores from both ends."""
    return F.btrim(F.regexp_replace(text, UNSAFE_NAME_PATTERN, "_"), F.lit("_"))


def split_csv_lines(content: Column) -> Column:
    """Split file content into non-empty lines, stripping any BOM; null gives an empty array."""
    without_bom = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return F.array_remove(
        F.split(F.coalesce(without_bom, content, F.lit("")), r"[\r\n]+"), ""
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes.

    Unlike ``from_csv``, this needs no fixed schema, so it supports files with different headers
    and lets callers detect records with too few or too many fields.
    """
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    stripped = F.regexp_replace(field, r'\A"|"\z', "")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_token(text: Column) -> Column:
    """Replace any of ``NULL_TOKENS`` with null, leaving other strings unchanged."""
    return F.when(~F.array_contains(constant_array(NULL_TOKENS, "string"), text), text)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a string as the given type; numbers that are not plain in-range decimals become null.

    Integers may be written as 2.0, as spreadsheets do for columns with missing values.
    """
    if data_type == "string":
        return text
    if data_type == "double":
        number = F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")
        return F.when(F.abs(number) < float("inf"), number)
    digits = F.try_element_at(
        F.regexp_extract_all(text, F.lit(WHOLE_NUMBER_PATTERN)), F.lit(1)
    )
    return digits.try_cast(data_type)
