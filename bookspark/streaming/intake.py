"""Streaming jobs for file ingestion, row validation, deduplication and risk scoring."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookspark.features.risk import RiskProfile
from bookspark.quality import deliveries
from bookspark.quality.checks import with_failed_checks
from bookspark.quality.cleaning import fill_missing_values
from bookspark.schema import EXPORT_COLUMNS
from bookspark.session import run_concurrently
from bookspark.streaming.job import StreamJob, deduplicate_stream
from bookspark.streaming.lines import decode_lines, encode_lines
from bookspark.streaming.tables import AppendTable

DELIVERY_COUNT_COLUMNS = (
    "file_count",
    "rejected_file_count",
    "accepted_count",
    "quarantined_count",
)
SCORE_SCHEMA = "row_id bigint, lead_time_score double, cancellation_risk_score double"


def ingest_files(files: DataFrame, output: str) -> StreamJob:
    """Ingest CSV files as they arrive. The result has file and record counts per delivery date.

    Appends to ``accepted``, ``quarantined``, ``rejected_files`` and ``tally``.
    """
    spark = files.sparkSession
    summary_schema = ", ".join(
        ["delivery_date date", *(f"{name} bigint" for name in DELIVERY_COUNT_COLUMNS)]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = deliveries.parse_records(batch_df).persist()
        file_metadata_df = deliveries.describe_files(batch_df)
        quarantined_df = deliveries.get_quarantined_records(records_df)
        outputs = {
            "accepted": deliveries.get_accepted_records(records_df),
            "quarantined": quarantined_df,
            "rejected_files": deliveries.get_rejected_files(file_metadata_df),
            "tally": deliveries.summarize_daily_deliveries(
                file_metadata_df, quarantined_df
            ),
        }
        try:
            _append_outputs(outputs, output, batch_id)
        finally:
            records_df.unpersist()

    def read_result() -> DataFrame:
        grouped_by_date = (
            AppendTable(f"{output}/tally", summary_schema)
            .read(spark)
            .groupBy("delivery_date")
        )
        return grouped_by_date.agg(
            *(F.sum(name).alias(name) for name in DELIVERY_COUNT_COLUMNS)
        )

    return StreamJob(files, write_batch, read_result, output)


def validate_bookings(raw: DataFrame, output: str) -> StreamJob:
    """Run the consistency checks on incoming rows. The result lists each row's failed checks.

    Appends valid rows to ``passed``, and invalid rows with their failed checks to ``quarantined``.
    """
    checked_df = with_failed_checks(raw)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.size("failed_checks") == 0
        valid_df = batch_df.filter(is_valid).drop("failed_checks")
        invalid_df = batch_df.filter(~is_valid)
        _append_outputs(
            {"passed": valid_df, "quarantined": invalid_df}, output, batch_id
        )

    def read_result() -> DataFrame:
        invalid_df = AppendTable(f"{output}/quarantined", checked_df.schema).read(
            raw.sparkSession
        )
        return invalid_df.select(
            "row_id", F.explode("failed_checks").alias("failed_check")
        )

    return StreamJob(checked_df, write_batch, read_result, output)


def deduplicate_bookings(raw: DataFrame, output: str) -> StreamJob:
    """Fill missing values and append the first occurrence of each booking to ``bookings``."""
    filled_df = fill_missing_values(raw).select(*EXPORT_COLUMNS)
    deduplicated_df = decode_lines(
        deduplicate_stream(encode_lines(filled_df)), filled_df.schema
    )
    table = AppendTable(f"{output}/bookings", deduplicated_df.schema)
    return StreamJob(
        deduplicated_df, table.write, partial(table.read, raw.sparkSession), output
    )


def score_risk(raw: DataFrame, bookings: DataFrame, output: str) -> StreamJob:
    """Append rule-based risk scores for new rows to ``scores``, using ``bookings`` as history."""
    risk_profile = RiskProfile.fit(bookings)
    table = AppendTable(f"{output}/scores", SCORE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(risk_profile.score(batch_df), batch_id)

    return StreamJob(raw, write_batch, partial(table.read, raw.sparkSession), output)


def _append_outputs(outputs: dict[str, DataFrame], folder: str, batch_id: int) -> None:
    write_tasks = [
        partial(AppendTable(f"{folder}/{name}", df.schema).write, df, batch_id)
        for name, df in outputs.items()
    ]
    run_concurrently(next(iter(outputs.values())).sparkSession, write_tasks)
