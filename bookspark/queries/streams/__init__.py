"""Queries that run a streaming job over all available data in a table and return its stored output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bookspark.schema import (
    BOOKING_TYPES,
    DELIVERY_TYPES,
    RAW_BOOKING_TYPES,
    UPDATE_TYPES,
)
from bookspark.sources.scratch import new_scratch_path
from bookspark.sources.tables import read_table, stream_parquet, table_path
from bookspark.streaming import current_state, intake


def stream_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered files as a stream and return file and record counts per delivery date."""
    files_stream = _read_table_stream(spark, folder, "booking_files", DELIVERY_TYPES)
    return intake.ingest_files(
        files_stream, new_scratch_path(spark, "ingest")
    ).catch_up()


def stream_validate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw export as a stream and return all failed checks for each row."""
    raw_stream = _read_table_stream(spark, folder, "raw_bookings", RAW_BOOKING_TYPES)
    return intake.validate_bookings(
        raw_stream, new_scratch_path(spark, "validate")
    ).catch_up()


def stream_dedup_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the raw export as a stream and return the distinct bookings."""
    raw_stream = _read_table_stream(spark, folder, "raw_bookings", RAW_BOOKING_TYPES)
    return intake.deduplicate_bookings(
        raw_stream, new_scratch_path(spark, "deduplicate")
    ).catch_up()


def stream_risk_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the raw export as a stream, using the stored bookings as history."""
    raw_stream = _read_table_stream(spark, folder, "raw_bookings", RAW_BOOKING_TYPES)
    bookings_df = read_table(spark, folder, "bookings")
    return intake.score_risk(
        raw_stream, bookings_df, new_scratch_path(spark, "risk")
    ).catch_up()


def stream_hotel_day_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bookings as a stream and return each hotel's demand per day."""
    bookings_stream = _read_table_stream(spark, folder, "bookings", BOOKING_TYPES)
    return current_state.track_hotel_demand(
        bookings_stream, new_scratch_path(spark, "demand")
    ).catch_up()


def stream_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the change feed and return the latest status of each booking in it."""
    updates_stream = _read_table_stream(spark, folder, "booking_updates", UPDATE_TYPES)
    return current_state.track_latest_status(
        updates_stream, new_scratch_path(spark, "status")
    ).catch_up()


def stream_daily_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the change feed and return cancellation events and revenue at risk per hotel and day."""
    updates_stream = _read_table_stream(spark, folder, "booking_updates", UPDATE_TYPES)
    bookings_df = read_table(spark, folder, "bookings")
    output_path = new_scratch_path(spark, "cancellations")
    return current_state.track_cancellations(
        updates_stream, bookings_df, output_path
    ).catch_up()


def _read_table_stream(
    spark: SparkSession, folder: str, name: str, types: Mapping[str, str]
) -> DataFrame:
    return stream_parquet(spark, table_path(folder, name), types)
