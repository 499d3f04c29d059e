"""Jobs that maintain the booking table and its summary tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.errors import MissingInputError
from bookspark.functions.bookings import has_valid_label, total_stays
from bookspark.operators.reshape import union_all
from bookspark.plans.progress import read_progress_marker, write_note
from bookspark.quality.storage_types import downcast_integers
from bookspark.schema import (
    EXPECTED_COLUMNS,
    LABEL_COLUMN,
    UPDATE_TYPES,
    require_columns,
)
from bookspark.sources import files
from bookspark.sources.scratch import checkpoint_table
from bookspark.sources.tables import (
    publish_tables,
    read_bookings,
    read_parquet,
    read_table,
    write_table,
)
from bookspark.warehouse import summaries, updates

log = logging.getLogger(__name__)

SUMMARY_BUILDERS = {
    "customer_profile_table": summaries.customer_profile,
    "hotel_summary_table": summaries.hotel_summary,
    "time_dimension_table": summaries.time_dimension,
    "booking_behavior_by_arrival_date": summaries.daily_behavior,
}


def build_intermediate_tables(
    spark: SparkSession, bookings: str, output: str
) -> DataFrame:
    """Write the downcast ``cleaned`` table, the leakage-free modeling base and four summaries.

    Returns one row per output table, with its row, column, booking and cancellation counts.
    """
    bookings_df = read_bookings(spark, bookings)
    require_columns(bookings_df, [*EXPECTED_COLUMNS, "arrival_date"], "booking table")
    downcast_df = downcast_integers(
        bookings_df.withColumn("total_stays", total_stays())
    )
    tables = {
        "cleaned": downcast_df,
        "modeling_base": summaries.modeling_base(downcast_df),
    }
    metrics_df = checkpoint_table(summaries.group_figures(bookings_df))
    tables |= {
        name: build_summary(bookings_df, metrics_df)
        for name, build_summary in SUMMARY_BUILDERS.items()
    }
    published_tables = publish_tables(tables, output)
    return union_all(
        _describe_table(name, table) for name, table in published_tables.items()
    )


def apply_booking_updates(
    spark: SparkSession, bookings: str, feed: str, output: str
) -> DataFrame:
    """Write ``updated_bookings`` and ``quarantined_updates``, and return ``updated_bookings``.

    ``bookings`` may point to the ``updated_bookings`` of a previous run in the same output folder.
    """
    bookings_df = read_bookings(spark, bookings)
    updates_df = read_parquet(spark, feed)
    require_columns(updates_df, UPDATE_TYPES, "update feed")
    tables = {
        "updated_bookings": updates.apply_updates(bookings_df, updates_df),
        "quarantined_updates": updates.find_invalid_updates(bookings_df, updates_df),
    }
    return publish_tables(tables, output)["updated_bookings"]


def store_daily_summary(bookings: DataFrame, folder: str) -> DataFrame:
    """Fully rebuild the daily summary from a booking table and return the daily time series."""
    version, _ = _get_latest_version(bookings.sparkSession, folder)
    return _publish_version(
        summaries.daily_totals(bookings), folder, version + 1, deliveries=[]
    )


def refresh_daily_summary(cleaned: DataFrame, folder: str) -> DataFrame:
    """Incrementally add a cleaned export to the daily summary without rescanning past bookings.

    Rows without an arrival date or a valid label are excluded. Deliveries are identified by a
    content hash, so reprocessing one is a no-op.
    """
    spark = cleaned.sparkSession
    version, deliveries = _get_latest_version(spark, folder)
    if not version:
        raise MissingInputError(f"No daily summary is stored in {folder}")
    existing_totals = read_table(spark, folder, _version_name(version))
    delivery_df = cleaned.filter(has_valid_label() & F.isnotnull("arrival_date"))
    content_hash = F.sum(F.xxhash64("*").cast("decimal(38,0)"))
    delivery_id = "{}:{}".format(*delivery_df.agg(F.count("*"), content_hash).first())
    if delivery_id in deliveries:
        log.info("This delivery is already part of the daily summary")
        return summaries.daily_behavior_from_totals(existing_totals)
    updated_totals = summaries.add_daily_totals(
        existing_totals, summaries.daily_totals(delivery_df)
    )
    return _publish_version(
        updated_totals, folder, version + 1, [*deliveries, delivery_id]
    )


def _describe_table(name: str, table: DataFrame) -> DataFrame:
    if LABEL_COLUMN in table.columns:
        count_exprs = F.count("*"), F.zeroifnull(F.sum(LABEL_COLUMN))
    elif "booking_count" in table.columns:
        count_exprs = F.zeroifnull(F.sum("booking_count")), F.zeroifnull(
            F.sum("cancellation_count")
        )
    else:
        count_exprs = F.lit(None), F.lit(None)
    return table.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(table.columns)).alias("column_count"),
        count_exprs[0].cast("bigint").alias("booking_count"),
        count_exprs[1].cast("bigint").alias("cancellation_count"),
    )


def _version_name(version: int) -> str:
    return f"daily_totals_{version:08d}"


def _get_latest_version(spark: SparkSession, folder: str) -> tuple[int, list[str]]:
    """Return the latest published version number (0 if none) and the delivery IDs it includes."""
    for path in reversed(files.glob_paths(spark, f"{folder}/daily_totals_*.json")):
        if marker := read_progress_marker(spark, path):
            return marker["version"], marker["deliveries"]
    return 0, []


def _publish_version(
    totals_df: DataFrame, folder: str, version: int, deliveries: list[str]
) -> DataFrame:
    """Write a version, then its commit marker, so a failure leaves the previous version current."""
    name = _version_name(version)
    written_df = write_table(totals_df, folder, name)
    marker = {"version": version, "deliveries": deliveries}
    write_note(totals_df.sparkSession, f"{folder}/{name}.json", marker)
    return summaries.daily_behavior_from_totals(written_df)
