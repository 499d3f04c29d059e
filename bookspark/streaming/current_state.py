"""Streaming upsert jobs for hotel demand, booking status and cancellation notices."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookspark.features.demand import HOTEL_DAY, hotel_day_figures, with_occupancy
from bookspark.operators.lookup import build_range_filter, join_null_safe
from bookspark.sources.scratch import checkpoint_table
from bookspark.streaming.job import StreamJob, deduplicate_stream
from bookspark.streaming.tables import AppendTable, UpsertTable
from bookspark.warehouse.updates import (
    get_cancellation_notices,
    latest_status,
    compute_revenue_at_risk,
)

NOTICE_SCHEMA = (
    "hotel string, notice_date date, notice_count bigint, revenue_at_stake double"
)
NOTICE_MEASURES = ("notice_count", "revenue_at_stake")

# Adjacent ids tend to be updated together. The modulo caps the number of partitions.
BOOKING_ID_PARTITION = "pmod(booking_id div 10000000, 100000)"


def track_hotel_demand(bookings: DataFrame, output: str) -> StreamJob:
    """Upsert the daily hotel metrics affected by incoming bookings into ``hotel_days``.

    Occupancy is computed on read, because a new peak day changes it for all of a hotel's days.
    """
    daily_metrics_df = hotel_day_figures(bookings)
    changelog = AppendTable(f"{output}/hotel_days", daily_metrics_df.schema)
    table = UpsertTable(changelog, HOTEL_DAY, "unix_date(arrival_date)")
    return StreamJob(
        daily_metrics_df,
        table.upsert,
        lambda: with_occupancy(table.read(bookings.sparkSession)),
        output,
    )


def track_latest_status(updates: DataFrame, output: str) -> StreamJob:
    """Upsert each booking's most recent status into ``latest_status``."""
    latest_df = latest_status(updates)
    changelog = AppendTable(f"{output}/latest_status", latest_df.schema)
    table = UpsertTable(changelog, ["booking_id"], BOOKING_ID_PARTITION)
    return StreamJob(
        latest_df, table.upsert, partial(table.read, updates.sparkSession), output
    )


def track_cancellations(
    updates: DataFrame, bookings: DataFrame, output: str
) -> StreamJob:
    """Maintain notice counts and revenue at risk per hotel and day in ``daily_cancellations``.

    Notices are deduplicated using streaming state. Each batch adds its notices to the totals
    from before that batch, so replaying it after a restart is idempotent. A batch reads only
    the affected date partitions and the booking id ranges it references.
    """
    keys = ["hotel", "notice_date"]
    changelog = AppendTable(f"{output}/daily_cancellations", NOTICE_SCHEMA)
    table = UpsertTable(changelog, keys, "unix_date(notice_date)")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        notices_df = checkpoint_table(batch_df)
        pruned_bookings_df = bookings.filter(
            build_range_filter(notices_df, "booking_id")
        )
        increments_df = checkpoint_table(
            compute_revenue_at_risk(notices_df, pruned_bookings_df)
        )
        renames = {name: f"earlier_{name}" for name in NOTICE_MEASURES}
        previous_df = table.read_keys(
            increments_df, before=batch_id
        ).withColumnsRenamed(renames)
        joined_df = join_null_safe(increments_df, previous_df, keys)
        totals = {
            name: F.col(name) + F.zeroifnull(previous_col)
            for name, previous_col in renames.items()
        }
        table.upsert(joined_df.withColumns(totals).drop(*renames.values()), batch_id)

    new_notices_df = deduplicate_stream(get_cancellation_notices(updates))
    return StreamJob(
        new_notices_df, write_batch, partial(table.read, updates.sparkSession), output
    )
