"""Ingestion jobs: load delivered files, and validate and clean raw exports."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookspark.quality import deliveries
from bookspark.quality.checks import build_quality_report, compare_schema
from bookspark.quality.cleaning import (
    get_valid_bookings,
    clean,
    build_cleaning_audit,
    compute_export_metrics,
    get_rejected_rows,
)
from bookspark.quality.outliers import OutlierRule
from bookspark.schema import (
    DELIVERY_TYPES,
    EXPECTED_COLUMNS,
    extra_columns,
    missing_columns,
    require_columns,
)
from bookspark.session import run_concurrently
from bookspark.sources.csv_files import read_export, write_csv_report, write_csv_table
from bookspark.sources.landing import read_landing_folder
from bookspark.sources.scratch import releasing_scratch, checkpoint_table
from bookspark.sources.tables import read_parquet, write_table, write_tables

log = logging.getLogger(__name__)

CLEANED_TABLE = "cleaned"


@dataclass(frozen=True)
class IngestionResult:
    """The persisted tables produced by ingesting a set of delivered files."""

    files: DataFrame
    rejected: DataFrame
    accepted: DataFrame
    quarantined: DataFrame


def ingest_files(delivered_df: DataFrame, output: str) -> IngestionResult:
    """Load CSV deliveries, one file per input row, into a typed table.

    Writes ``records``, partitioned into ``outcome=accepted`` (the booking table) and
    ``outcome=quarantined``; ``files``, with each file's missing and extra columns; and
    ``rejected_files``. Accepted and quarantined records are parsed in a single pass.
    """
    require_columns(delivered_df, DELIVERY_TYPES, "table of delivered files")
    return _write_ingestion_tables(
        deliveries.parse_records(delivered_df),
        deliveries.describe_files(delivered_df),
        output,
    )


def ingest_landing_folder(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Load every CSV file under the landing folder and return counts per delivery date.

    Writes the same tables as ``ingest_files``. Large files are split across multiple tasks.
    """
    with releasing_scratch(spark):
        files_df, records_df = read_landing_folder(spark, landing)
        parsed_df = deliveries.parse_lines(files_df, records_df)
        ingested = _write_ingestion_tables(
            parsed_df, deliveries.describe_headers(files_df), output
        )
    return deliveries.summarize_daily_deliveries(ingested.files, ingested.quarantined)


def check_export(
    spark: SparkSession, export: str, output: str | None = None
) -> DataFrame:
    """Return the data quality report for a raw export, logging any missing or extra columns.

    If ``output`` is set, also writes ``quality_report.csv`` and ``schema_differences.csv``.
    """
    raw_df = read_export(spark, export)
    _log_schema(raw_df)
    if output is None:
        return build_quality_report(raw_df)
    write_csv_report(compare_schema(raw_df), output, "schema_differences")
    return write_csv_report(build_quality_report(raw_df), output, "quality_report")


def clean_export(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Clean a raw export and return the persisted result.

    Writes the rows as ``cleaned.parquet`` and as ``cleaned.csv``, and the reports
    ``outlier_bounds.csv`` and ``cleaning_summary.csv``. Nothing is written if an expected
    column is missing.
    """
    raw_df = read_export(spark, export)
    require_columns(raw_df, EXPECTED_COLUMNS, "raw export")
    _log_schema(raw_df)
    rule = OutlierRule.fit(raw_df)
    log.info("Keeping prices in %s and stays in %s", rule.price, rule.stay)
    metrics_df = checkpoint_table(compute_export_metrics(raw_df, rule))
    accepted_count = metrics_df.first().after_stay_cleaning_rows
    cleaned_df, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                clean(raw_df, rule, accepted_count), output, CLEANED_TABLE
            ),
            lambda: write_csv_report(
                rule.report(raw_df, metrics_df), output, "outlier_bounds"
            ),
        ],
    )
    audit_df = build_cleaning_audit(raw_df, rule, cleaned_df, metrics_df)
    run_concurrently(
        spark,
        [
            partial(write_csv_table, cleaned_df, f"{output}/{CLEANED_TABLE}.csv"),
            partial(write_csv_report, audit_df, output, "cleaning_summary"),
        ],
    )
    return cleaned_df


def admit_bookings(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Split cleaned rows into valid ``bookings`` and ``rejected`` rows with a rejection reason."""
    cleaned_df = read_parquet(spark, cleaned)
    tables = {
        "bookings": get_valid_bookings(cleaned_df),
        "rejected": get_rejected_rows(cleaned_df),
    }
    return write_tables(tables, output)["bookings"]


def _write_ingestion_tables(
    parsed_df: DataFrame, files_df: DataFrame, output: str
) -> IngestionResult:
    records_df, files_df = run_concurrently(
        parsed_df.sparkSession,
        [
            partial(
                write_table, parsed_df, output, "records", partition_by=["outcome"]
            ),
            partial(write_table, files_df, output, "files"),
        ],
    )
    return IngestionResult(
        files=files_df,
        rejected=write_table(
            deliveries.get_rejected_files(files_df), output, "rejected_files"
        ),
        accepted=deliveries.get_accepted_records(records_df),
        quarantined=deliveries.get_quarantined_records(records_df),
    )


def _log_schema(raw_df: DataFrame) -> None:
    if missing := missing_columns(raw_df):
        log.warning("The export lacks expected columns: %s", ", ".join(missing))
    if extra := extra_columns(raw_df):
        log.info("The export has extra columns: %s", ", ".join(extra))
