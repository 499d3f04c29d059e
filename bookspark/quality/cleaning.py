"""Clean a raw export and validate the resulting rows for the booking table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.functions.bookings import (
    has_valid_label,
    parsed_arrival_date,
    parsed_status_date,
    total_stays,
)
from bookspark.operators.reshape import unpivot_metrics
from bookspark.operators.shuffles import aggregate_by
from bookspark.quality.outliers import OutlierRule
from bookspark.schema import (
    CUSTOMER_GROUP_COLUMNS,
    EXPECTED_COLUMNS,
    LABEL_COLUMN,
    export_columns,
    quoted,
    require_columns,
)

# In these columns, null means "none" rather than "unknown".
ZERO_FILL_COLUMNS = ("children", "agent", "company")

# A booking needs these columns to join to the warehouse dimensions.
REQUIRED_BOOKING_COLUMNS = ("hotel", "arrival_date", *CUSTOMER_GROUP_COLUMNS)


def fill_missing_values(raw_df: DataFrame) -> DataFrame:
    """Fill nulls in ``children``, ``agent`` and ``company`` with 0."""
    return raw_df.withColumns({name: F.zeroifnull(name) for name in ZERO_FILL_COLUMNS})


def drop_duplicate_rows(raw_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Deduplicate on all export columns, keeping the row with the smallest ``row_id``.

    Uses an aggregation rather than a window so that heavily duplicated rows are combined before
    the shuffle.
    """
    min_row_id = F.min("row_id").alias("row_id")
    deduplicated_df = aggregate_by(
        raw_df, export_columns(raw_df), min_row_id, row_count=row_count
    )
    return deduplicated_df.select(*map(quoted, raw_df.columns))


def parse_dates(raw_df: DataFrame) -> DataFrame:
    """Parse ``reservation_status_date`` and add ``arrival_date``; unparseable dates become null."""
    return raw_df.withColumns(
        {
            "reservation_status_date": parsed_status_date(),
            "arrival_date": parsed_arrival_date(),
        }
    )


def clean(
    raw_df: DataFrame,
    rule: OutlierRule | None = None,
    accepted_count: int | None = None,
) -> DataFrame:
    """Fill nulls, remove price and stay outliers, deduplicate and parse dates, in that order.

    The outlier rule is fitted on ``raw_df`` unless one is provided. Extra columns are preserved.
    Pass ``accepted_count``, if known, to skip counting the rows that pass the rule.
    """
    require_columns(raw_df, ["row_id", *EXPECTED_COLUMNS], "raw export")
    filtered_df = fill_missing_values(raw_df).filter(
        (rule or OutlierRule.fit(raw_df)).accepts()
    )
    deduplicated_df = drop_duplicate_rows(filtered_df, accepted_count)
    return parse_dates(deduplicated_df.withColumn("total_stays", total_stays()))


def compute_export_metrics(raw_df: DataFrame, rule: OutlierRule) -> DataFrame:
    """Compute the export metrics for the outlier report and audit as one row, in a single scan."""
    row_count = F.count("*")
    return raw_df.agg(
        rule.step_figures(),
        row_count.alias("raw_rows"),
        *(
            (row_count - F.count(name)).alias(f"{name}_filled")
            for name in ZERO_FILL_COLUMNS
        ),
        row_count.alias("after_missing_fill_rows"),
        F.count_if(rule.accepts_price()).alias("after_adr_cleaning_rows"),
        F.count_if(rule.accepts()).alias("after_stay_cleaning_rows"),
    )


def build_cleaning_audit(
    raw_df: DataFrame,
    rule: OutlierRule,
    cleaned_df: DataFrame,
    metrics_df: DataFrame | None = None,
) -> DataFrame:
    """Count filled nulls, rows after each step and unparseable dates, as ``metric`` and ``value``.

    Pass the materialized result of ``compute_export_metrics`` as ``metrics_df`` to avoid
    rescanning the export.
    """
    row_count = F.count("*")
    raw_metrics = (
        compute_export_metrics(raw_df, rule) if metrics_df is None else metrics_df
    ).drop("steps")
    cleaned_metrics = cleaned_df.agg(
        row_count.alias("after_dedup_rows"),
        row_count.alias("final_rows"),
        (raw_metrics.select("raw_rows").scalar() - row_count).alias(
            "removed_rows_total"
        ),
        *(
            (row_count - F.count(name)).alias(f"{name}_missing_after_convert")
            for name in ("reservation_status_date", "arrival_date")
        ),
    )
    return unpivot_metrics(raw_metrics).unionByName(unpivot_metrics(cleaned_metrics))


def rejection_reason() -> Column:
    """Return a column with the reasons a cleaned row fails validation, or null if it is valid."""
    reasons = [
        F.when(F.isnull(name), f"missing {name}") for name in REQUIRED_BOOKING_COLUMNS
    ]
    reasons.append(F.when(~has_valid_label(), f"invalid {LABEL_COLUMN}"))
    return F.nullif(F.concat_ws("; ", *reasons), F.lit(""))


def get_rejected_rows(cleaned_df: DataFrame) -> DataFrame:
    """Return the cleaned rows that fail validation, each with its rejection ``reason``."""
    return cleaned_df.withColumn("reason", rejection_reason()).filter(
        F.isnotnull("reason")
    )


def get_valid_bookings(cleaned_df: DataFrame) -> DataFrame:
    """Return valid rows with ``row_id`` renamed to ``booking_id``, adding ``city`` if missing."""
    valid_df = cleaned_df.dropna(subset=list(REQUIRED_BOOKING_COLUMNS)).filter(
        has_valid_label()
    )
    if "city" not in valid_df.columns:
        valid_df = valid_df.withColumn("city", F.lit(None).cast("string"))
    # A booking_id in the export is not guaranteed to be unique, so treat it as an extra column.
    valid_df = valid_df.withColumnRenamed("booking_id", "export_booking_id")
    return valid_df.withColumnRenamed("row_id", "booking_id")
