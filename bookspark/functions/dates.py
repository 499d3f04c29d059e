"""Strict date parsing and calendar fields. Invalid input returns null instead of raising."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookspark.functions.numbers import constant_array

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
SECONDS_PER_DAY = 86_400

# Day numbers as returned by Spark's weekday().
MONDAY, FRIDAY, SATURDAY = 0, 4, 5


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in exact yyyy-MM-dd format, with no surrounding whitespace."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text).try_cast("date")


def compose_date(year: Column, month_name: Column, day: Column) -> Column:
    """Build a valid date from a four-digit year, a case-insensitive full English month name and a day."""
    month_name_lower = F.translate(
        month_name, string.ascii_uppercase, string.ascii_lowercase
    )
    month = F.array_position(constant_array(MONTH_NAMES, "string"), month_name_lower)
    month_start = F.make_date(
        F.when(year.between(1000, 9999), year),
        F.nullifzero(month).cast("int"),
        F.lit(1),
    )
    is_valid_day = day.between(1, F.dayofmonth(F.last_day(month_start)))
    return F.date_add(month_start, F.when(is_valid_day, day).cast("int") - 1)


def is_weekend(date: Column) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return F.weekday(date) >= SATURDAY


def year_month(date: Column) -> Column:
    """Format a date as a month label such as 2024-07."""
    return F.date_format(date, "yyyy-MM")


def year_quarter(date: Column) -> Column:
    """Format a date as a quarter label such as 2024Q3."""
    return F.concat(
        F.year(date).cast("string"), F.lit("Q"), F.quarter(date).cast("string")
    )


def calendar_fields(date: Column) -> dict[str, Column]:
    """Return the date dimension columns, using ISO week numbers and Monday as day 0."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "week": F.weekofyear(date),
        "day": F.dayofmonth(date),
        "day_of_week": F.weekday(date),
        "is_weekend": is_weekend(date),
    }


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def parse_stored_date(value: Column, data_type: str) -> Column:
    """Parse a date that an external tool stored as a string, a timestamp or epoch nanoseconds.

    The session time zone is ignored: time-zone-aware timestamps are read in UTC.
    """
    if data_type == "string":
        return parse_iso_date(F.regexp_replace(value, r"[ T]\d\d:.*", ""))
    if data_type == "timestamp":
        return utc_day(value)
    if data_type == "bigint":
        return utc_day(
            F.timestamp_micros(F.floor(value.cast("decimal(19,0)") / 1000).cast("long"))
        )
    return value.cast("date")
