"""Queries over delivered files and the raw export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.plans.intake import check_export, clean_export, ingest_files
from bookspark.quality import checks, cleaning, deliveries, storage_types
from bookspark.sources.scratch import new_scratch_path
from bookspark.sources.tables import read_table, table_path


def ingest_booking_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered CSV files and return the accepted records as typed rows."""
    return ingest_files(
        _read_booking_files(spark, folder), new_scratch_path(spark, "ingest")
    ).accepted


def quarantined_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed records from loadable files, with their record number, reason and raw line."""
    return deliveries.get_quarantined_records(
        deliveries.parse_records(_read_booking_files(spark, folder))
    )


def file_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivered file's header against the expected columns."""
    return deliveries.describe_files(
        _read_booking_files(spark, folder).select("file_id", "content")
    )


def file_id_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find ID-like columns in the delivered files and check whether their values are unique."""
    return deliveries.find_id_candidates(_read_booking_files(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run completeness, consistency and uniqueness checks on the raw export."""
    return check_export(spark, table_path(folder, "raw_bookings"))


def export_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Classify raw export columns as expected, extra or missing, and report their completeness."""
    return checks.compare_schema(_read_raw_bookings(spark, folder))


def repeated_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of duplicate rows in the raw export, to help trace their source."""
    return checks.find_duplicate_rows(_read_raw_bookings(spark, folder))


def target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label distribution of the raw export."""
    return checks.target_distribution(_read_raw_bookings(spark, folder))


def clean_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw export and return the stored rows."""
    return clean_export(
        spark, table_path(folder, "raw_bookings"), new_scratch_path(spark, "clean")
    )


def rejected_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned rows rejected from the booking store, with the rejection reason."""
    return cleaning.get_rejected_rows(
        cleaning.clean(_read_raw_bookings(spark, folder))
    ).select("row_id", "reason")


def compact_type_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the narrowest lossless storage type for each booking column."""
    return storage_types.build_type_plan(read_table(spark, folder, "bookings"))


def _read_booking_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "booking_files")


def _read_raw_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_bookings")
