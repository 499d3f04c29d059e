"""Column names, types and roles of the booking tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from bookspark.errors import MissingColumnsError

# Booking export schema, in column order. All columns except city are required.
EXPORT_TYPES = {
    "hotel": "string",
    "is_canceled": "int",
    "lead_time": "int",
    "arrival_date_year": "int",
    "arrival_date_month": "string",
    "arrival_date_week_number": "int",
    "arrival_date_day_of_month": "int",
    "stays_in_weekend_nights": "int",
    "stays_in_week_nights": "int",
    "adults": "int",
    "children": "int",
    "babies": "int",
    "meal": "string",
    "country": "string",
    "market_segment": "string",
    "distribution_channel": "string",
    "is_repeated_guest": "int",
    "previous_cancellations": "int",
    "previous_bookings_not_canceled": "int",
    "reserved_room_type": "string",
    "assigned_room_type": "string",
    "booking_changes": "int",
    "deposit_type": "string",
    "agent": "bigint",
    "company": "bigint",
    "days_in_waiting_list": "int",
    "customer_type": "string",
    "adr": "double",
    "required_car_parking_spaces": "int",
    "total_of_special_requests": "int",
    "reservation_status": "string",
    "reservation_status_date": "string",
    "city": "string",
}
EXPORT_COLUMNS = tuple(EXPORT_TYPES)
EXPECTED_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name != "city")

RAW_BOOKING_TYPES = {"row_id": "bigint", **EXPORT_TYPES}
BOOKING_TYPES = {
    "booking_id": "bigint",
    **EXPORT_TYPES,
    "reservation_status_date": "date",
    "arrival_date": "date",
}
DELIVERY_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "delivered_at": "timestamp",
    "content": "string",
}
UPDATE_TYPES = {
    "update_id": "bigint",
    "booking_id": "bigint",
    "changed_at": "timestamp",
    "received_at": "timestamp",
    "is_canceled": "int",
    "reservation_status": "string",
    "reservation_status_date": "date",
    "assigned_room_type": "string",
    "adr": "double",
}

LABEL_COLUMN = "is_canceled"

# These are known only after the stay, so using them as features causes target leakage.
OUTCOME_COLUMNS = ("reservation_status", "reservation_status_date")

# There is no guest ID, so a "customer" is always a group of bookings sharing these four values.
CUSTOMER_GROUP_COLUMNS = (
    "customer_type",
    "market_segment",
    "distribution_channel",
    "is_repeated_guest",
)
NIGHT_COLUMNS = ("stays_in_weekend_nights", "stays_in_week_nights")
ARRIVAL_PART_COLUMNS = (
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_day_of_month",
)


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def export_columns(raw_df: DataFrame) -> list[str]:
    """Return the export's source columns, which exclude ``row_id``."""
    return [name for name in raw_df.columns if name != "row_id"]


def missing_columns(raw_df: DataFrame) -> list[str]:
    """Return the expected columns missing from the export, in expected order."""
    return [name for name in EXPECTED_COLUMNS if name not in raw_df.columns]


def extra_columns(raw_df: DataFrame) -> list[str]:
    """Return the export's columns that are not in ``EXPECTED_COLUMNS``, in source order."""
    return [name for name in export_columns(raw_df) if name not in EXPECTED_COLUMNS]


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``df``."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"The {table_name} lacks these columns: {', '.join(missing)}"
        )
