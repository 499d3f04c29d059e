"""Row-level derived columns for bookings, shared by the batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookspark.functions.dates import compose_date, parse_iso_date
from bookspark.functions.text import fill_null_with_nan
from bookspark.schema import ARRIVAL_PART_COLUMNS, CUSTOMER_GROUP_COLUMNS, LABEL_COLUMN

HOTEL_TYPES = ("City Hotel", "Resort Hotel")

# Lead time bands keyed by inclusive upper bound in days; anything longer is "181+".
LEAD_TIME_BANDS = {7: "0-7", 30: "8-30", 90: "31-90", 180: "91-180"}

# Special request counts at or above this cap share one bucket.
SPECIAL_REQUESTS_CAP = 5


def nights_booked() -> Column:
    """Return weekend plus week nights as a bigint, so unvalidated values cannot overflow."""
    return F.col("stays_in_weekend_nights").cast("bigint") + F.col(
        "stays_in_week_nights"
    )


def total_stays() -> Column:
    """Return weekend plus week nights as an int, matching the table schema."""
    return nights_booked().try_cast("int")


def estimated_revenue() -> Column:
    """Return price times nights, counting a day-use booking as one night."""
    return F.col("adr") * F.greatest(nights_booked(), F.lit(1))


def has_valid_label() -> Column:
    """Return true if the label is 0 or 1, and false for anything else, including null."""
    return F.coalesce(F.col(LABEL_COLUMN).isin(0, 1), F.lit(False))


def parsed_arrival_date() -> Column:
    """Parse the arrival date from an export's year, month name and day columns."""
    return compose_date(*map(F.col, ARRIVAL_PART_COLUMNS))


def parsed_status_date() -> Column:
    """Parse an export's reservation status date."""
    return parse_iso_date(F.col("reservation_status_date").cast("string"))


def hotel_type() -> Column:
    """Derive the hotel type from the hotel name's prefix, defaulting to "Unknown"."""
    matches = [
        F.when(F.col("hotel").startswith(prefix), prefix) for prefix in HOTEL_TYPES
    ]
    return F.coalesce(*matches, F.lit("Unknown"))


def customer_group_key() -> Column:
    """Build a composite key from the four customer group columns, separated by "|"."""
    return F.concat_ws(
        "|", *(fill_null_with_nan(F.col(name)) for name in CUSTOMER_GROUP_COLUMNS)
    )


def lead_time_group() -> Column:
    """Return the lead time band, or null if the lead time is null or negative."""
    lead_time = F.col("lead_time")
    bands = [
        F.when(lead_time <= max_days, band)
        for max_days, band in LEAD_TIME_BANDS.items()
    ]
    return F.when(lead_time >= 0, F.coalesce(*bands, F.lit("181+")))


def special_request_group() -> Column:
    """Return the special request count as a string, with rare high counts in one bucket."""
    request_count = F.col("total_of_special_requests")
    return F.when(
        request_count >= SPECIAL_REQUESTS_CAP, f"{SPECIAL_REQUESTS_CAP}+"
    ).otherwise(request_count.cast("string"))
