"""Historical features aggregated over prior bookings by customer group, country, agent, hotel or city.

Bookings are ordered by arrival date, status date (nulls last) and booking id.
A booking is excluded from its own history, and a null key has no history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.functions.bookings import customer_group_key
from bookspark.operators.running_totals import RunningTotal, with_running_totals
from bookspark.schema import LABEL_COLUMN

CANCEL_KEYS = ("customer_group", "country", "agent", "hotel")
PRICE_KEYS = ("hotel", "city", "customer_group")
# Keys whose cardinality grows with the size of the table.
EXPANDING_WINDOW_KEYS = ("agent", "hotel")

MAX_DAY_SENTINEL = 2**31 - 1

# Relative tolerance for the floating-point error accumulated when averaging many equal prices.
FLOAT_TOLERANCE = 1e-10


def key_column(key: str) -> str:
    """Return the column name for a history key."""
    return "customer_group_key" if key == "customer_group" else key


def cancel_history_columns(keys: Sequence[str] = CANCEL_KEYS) -> list[str]:
    """Return the column names of the cancellation history features."""
    return [
        f"{key}_hist_{metric}"
        for key in keys
        for metric in ("booking_count", "cancel_rate")
    ]


def price_history_columns(keys: Sequence[str] = PRICE_KEYS) -> list[str]:
    """Return the column names of the price history features."""
    return [f"{key}_hist_avg_adr" for key in keys] + [
        f"price_to_{key}_hist_avg" for key in keys
    ]


def with_history_features(
    bookings: DataFrame,
    cancel_keys: Sequence[str] = (),
    price_keys: Sequence[str] = (),
    known: Column | None = None,
    global_stats: tuple[int, float | None] | None = None,
) -> DataFrame:
    """Add ``customer_group_key`` and the history features for the given keys in a single shuffle.

    Each cancel key gets the count and cancellation rate of prior bookings, both 0 if there are none.
    Each price key gets the mean price of prior bookings, falling back to the global mean, and the
    ratio of the booking's price to that mean. If ``known`` is given, only rows matching it count as
    history. Pass ``global_stats`` (row count, global mean price), if available, to avoid a scan.
    """
    known = F.lit(True) if known is None else known
    measures = {
        "_bookings": F.lit(1),
        "_cancelled": F.col(LABEL_COLUMN),
        "_paid": F.col("adr"),
    }
    key_measures = [
        (key, measure) for key in cancel_keys for measure in ("_bookings", "_cancelled")
    ]
    key_measures += [
        (key, measure) for key in price_keys for measure in ("_bookings", "_paid")
    ]
    key_measures.sort(key=lambda pair: pair[0] not in EXPANDING_WINDOW_KEYS)
    totals = [
        RunningTotal(f"{measure}_by_{key}", measure, (key_column(key),))
        for key, measure in dict.fromkeys(key_measures)
    ]
    measures_df = bookings.withColumn(
        "customer_group_key", customer_group_key()
    ).withColumns(
        {total.amount: F.when(known, measures[total.amount]) for total in totals}
    )
    mean_price = F.avg("_paid") if price_keys else F.lit(None)
    row_count, global_mean_price = (
        global_stats or measures_df.agg(F.count("*"), mean_price).first()
    )

    features = {}
    for key in cancel_keys:
        features |= _cancel_features(key)
    for key in price_keys:
        features |= _price_features(key, global_mean_price)
    totals_df = with_running_totals(measures_df, _booking_order(), totals, row_count)
    return totals_df.withColumns(features).drop(
        *measures, *(total.name for total in totals)
    )


def _booking_order() -> list[Column]:
    epoch_days = [
        F.coalesce(F.unix_date(name), F.lit(MAX_DAY_SENTINEL))
        for name in ("arrival_date", "reservation_status_date")
    ]
    return [*epoch_days, F.col("booking_id")]


def _history_count(key: str) -> Column:
    return F.when(F.isnotnull(key_column(key)), F.col(f"_bookings_by_{key}")).otherwise(
        0
    )


def _cancel_features(key: str) -> dict[str, Column]:
    prior_count = _history_count(key)
    return {
        f"{key}_hist_booking_count": prior_count,
        f"{key}_hist_cancel_rate": F.zeroifnull(
            F.try_divide(f"_cancelled_by_{key}", prior_count)
        ),
    }


def _price_features(key: str, global_mean_price: float | None) -> dict[str, Column]:
    """Build the price features; prices within tolerance of the mean tie at a ratio of exactly 1."""
    price = F.col("adr")
    raw_mean = F.coalesce(
        F.try_divide(f"_paid_by_{key}", _history_count(key)), F.lit(global_mean_price)
    )
    hist_mean = F.when(
        F.abs(raw_mean - price) <= FLOAT_TOLERANCE * price, price
    ).otherwise(raw_mean)
    return {
        f"{key}_hist_avg_adr": hist_mean,
        f"price_to_{key}_hist_avg": F.coalesce(
            F.try_divide(price, hist_mean), F.lit(1.0)
        ),
    }
