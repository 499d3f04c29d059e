"""Change feed processing for late, duplicate and out-of-order updates to stored bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.functions.bookings import estimated_revenue
from bookspark.functions.dates import utc_day
from bookspark.operators.lookup import Lookup, broadcast_if_small, sparse_left_join
from bookspark.schema import LABEL_COLUMN, OUTCOME_COLUMNS

STATUS_COLUMNS = (LABEL_COLUMN, *OUTCOME_COLUMNS)
UPDATABLE_COLUMNS = (*STATUS_COLUMNS, "assigned_room_type", "adr")


def apply_updates(bookings_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return all bookings with the latest non-null update applied to each updatable column.

    The feed is aggregated to one row per booking before the join, so a booking with thousands of
    updates does not skew it. Most bookings without updates avoid the shuffle.
    """

    def latest_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), _recency_key())).alias(
            f"new_{name}"
        )

    changes_df = (
        updates_df.dropna(subset=["booking_id", "changed_at"])
        .select("update_id", "booking_id", "changed_at", *UPDATABLE_COLUMNS)
        .distinct()
        .groupBy("booking_id")
        .agg(
            *map(latest_non_null, UPDATABLE_COLUMNS),
            F.count("*").alias("update_count"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    return (
        sparse_left_join(
            bookings_df.drop("update_count", "last_changed_at"),
            changes_df,
            "booking_id",
        )
        .withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in UPDATABLE_COLUMNS}
        )
        .withColumn("update_count", F.zeroifnull("update_count"))
        .drop(*(f"new_{name}" for name in UPDATABLE_COLUMNS))
    )


def find_invalid_updates(bookings_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the deduplicated updates that cannot be applied, with a ``reason`` column."""
    missing_reason = F.when(F.isnull("booking_id"), "missing booking_id").when(
        F.isnull("changed_at"), "missing changed_at"
    )
    incomplete_df = updates_df.withColumn("reason", missing_reason).filter(
        F.isnotnull("reason")
    )
    complete_df = updates_df.dropna(subset=["booking_id", "changed_at"])
    # Force a sort-merge join: Spark underestimates the size of one column of a wide table and
    # would broadcast millions of ids.
    known_ids_df = bookings_df.select("booking_id").hint("merge")
    unknown_ids_df = (
        complete_df.select("booking_id")
        .distinct()
        .join(known_ids_df, "booking_id", "left_anti")
    )
    reason_lookup = Lookup(
        unknown_ids_df.withColumn("reason", F.lit("unknown booking_id")), ["booking_id"]
    )
    unmatched_df = reason_lookup.attach(complete_df, "update_id").filter(
        F.isnotnull("reason")
    )
    return incomplete_df.unionByName(unmatched_df).distinct()


def latest_status(updates_df: DataFrame) -> DataFrame:
    """Return each booking's latest update with a non-null status. Supports streaming input."""
    status_updates_df = updates_df.dropna(
        subset=["booking_id", "changed_at", "reservation_status"]
    )
    latest_update = F.max(F.struct("changed_at", "update_id", *STATUS_COLUMNS)).alias(
        "newest"
    )
    fields = [f"newest.{name}" for name in ("update_id", "changed_at", *STATUS_COLUMNS)]
    return (
        status_updates_df.groupBy("booking_id")
        .agg(latest_update)
        .select("booking_id", *fields)
    )


def get_cancellation_notices(updates_df: DataFrame) -> DataFrame:
    """Return the updates that cancel a booking, with their UTC date. Duplicates are not removed."""
    notices_df = updates_df.filter(F.col(LABEL_COLUMN) == 1).dropna(
        subset=["booking_id", "changed_at"]
    )
    notice_date = utc_day(F.col("changed_at"))
    return notices_df.select(
        "update_id", "booking_id", notice_date.alias("notice_date")
    )


def compute_revenue_at_risk(notices_df: DataFrame, bookings_df: DataFrame) -> DataFrame:
    """Count the notices for known bookings and sum the associated revenue, per hotel and day.

    ``notices_df`` must already be deduplicated.
    """
    notice_counts_df = notices_df.groupBy("booking_id", "notice_date").agg(
        F.count("*").alias("notices")
    )
    revenue_df = bookings_df.select(
        "booking_id", "hotel", estimated_revenue().alias("revenue")
    )
    return (
        revenue_df.join(broadcast_if_small(notice_counts_df), "booking_id")
        .groupBy("hotel", "notice_date")
        .agg(
            F.sum("notices").alias("notice_count"),
            F.sum(F.col("notices") * F.col("revenue")).alias("revenue_at_stake"),
        )
    )


def _recency_key() -> Column:
    return F.struct("changed_at", "update_id")
