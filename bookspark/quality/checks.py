"""Completeness, consistency and uniqueness checks for a raw export.

Row-level rules are defined once and shared: the quality report counts their failures, and the
streaming validator quarantines failing rows. Checks whose columns are missing are skipped.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.functions.bookings import (
    has_valid_label,
    nights_booked,
    parsed_arrival_date,
    parsed_status_date,
)
from bookspark.operators.reshape import cast_array, item_at_position, melt
from bookspark.schema import (
    ARRIVAL_PART_COLUMNS,
    EXPECTED_COLUMNS,
    LABEL_COLUMN,
    NIGHT_COLUMNS,
    export_columns,
    extra_columns,
    missing_columns,
    quoted,
)

NON_NEGATIVE_COLUMNS = ("adr", "adults", "children", "babies", *NIGHT_COLUMNS)

# Matches a column named "id" or ending in "_id", case-insensitively.
ID_NAME_PATTERN = r"(^|_)[iI][dD]$"


@dataclass(frozen=True)
class RowRule:
    """A row-level validation rule: ``name`` tags failing rows and ``metric`` labels their count."""

    name: str
    metric: str
    fails: Column


def get_row_rules(columns: Sequence[str]) -> Iterator[RowRule]:
    """Yield the consistency rules that apply to a table with the given columns."""
    available_columns = set(columns)
    if LABEL_COLUMN in available_columns:
        yield RowRule("target_invalid", "target_invalid_count", ~has_valid_label())
    for name in NON_NEGATIVE_COLUMNS:
        if name in available_columns:
            yield RowRule(f"{name}_negative", f"{name}_negative_count", F.col(name) < 0)
    if available_columns.issuperset(NIGHT_COLUMNS):
        yield RowRule(
            "total_stays_le_0", "total_stays_le_0_count", nights_booked() <= 0
        )
    if "reservation_status_date" in available_columns:
        yield RowRule(
            "reservation_status_date_unreadable",
            "reservation_status_date_failures",
            parsed_status_date().isNull(),
        )
    if available_columns.issuperset(ARRIVAL_PART_COLUMNS):
        yield RowRule(
            "arrival_date_unreadable",
            "arrival_date_failures",
            parsed_arrival_date().isNull(),
        )


def with_failed_checks(raw_df: DataFrame) -> DataFrame:
    """Add ``failed_checks``, an array of the names of the rules that each row violates."""
    failed_rule_names = [
        F.when(rule.fails, rule.name).otherwise("")
        for rule in get_row_rules(raw_df.columns)
    ]
    return raw_df.withColumn(
        "failed_checks", F.array_remove(F.array(*failed_rule_names), "")
    )


def id_candidate_columns(raw_df: DataFrame) -> list[str]:
    """Return the export columns whose names suggest a booking identifier."""
    return [name for name in export_columns(raw_df) if re.search(ID_NAME_PATTERN, name)]


def build_quality_report(raw_df: DataFrame) -> DataFrame:
    """Compute all quality metrics in one scan, as rows of ``section``, ``metric`` and ``value``.

    Identical rows are grouped and counted first, which detects duplicates and combines heavily
    repeated rows map-side. All other metrics are then aggregated from those counts.
    """
    columns = export_columns(raw_df)
    id_candidates = id_candidate_columns(raw_df)
    distinct_df = raw_df.groupBy(*map(quoted, columns)).agg(
        F.count("*").alias("_copies")
    )
    row_count = F.zeroifnull(F.sum("_copies"))
    sections = {
        "completeness": {
            "row_count": row_count,
            "column_count": F.lit(len(columns)),
            "expected_column_count": F.lit(len(EXPECTED_COLUMNS)),
            "missing_column_count": F.lit(len(missing_columns(raw_df))),
            "extra_column_count": F.lit(len(extra_columns(raw_df))),
            "is_empty": row_count == 0,
            **{f"{name}_missing_count": _count_nulls(name) for name in columns},
        },
        "consistency": _build_consistency_metrics(columns),
        "uniqueness": {
            "duplicate_row_count": row_count - F.count("*"),
            "id_candidate_count": F.lit(len(id_candidates)),
            **{
                f"{name}_is_unique": _count_distinct_values(name) == row_count
                for name in id_candidates
            },
        },
    }
    metric_keys = [
        (section, metric) for section, metrics in sections.items() for metric in metrics
    ]
    metrics_df = distinct_df.agg(
        *(
            sections[section][metric].alias(f"{section}_{metric}")
            for section, metric in metric_keys
        )
    )
    return melt(metrics_df, cast_array(metrics_df.columns, "bigint")).select(
        item_at_position(section for section, _ in metric_keys).alias("section"),
        item_at_position(metric for _, metric in metric_keys).alias("metric"),
        "value",
    )


def compare_schema(raw_df: DataFrame) -> DataFrame:
    """Return the ``status``, data type and non-null count of each expected or actual column.

    The status is "expected", "extra" or "missing".
    """
    actual_columns = export_columns(raw_df)
    column_status = dict.fromkeys(actual_columns, "expected") | dict.fromkeys(
        extra_columns(raw_df), "extra"
    )
    column_status |= dict.fromkeys(missing_columns(raw_df), "missing")
    count_exprs = [
        f"count({quoted(name) if name in actual_columns else 'NULL'})"
        for name in column_status
    ]
    counts_df = raw_df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(count_exprs)}) AS filled"
    )
    return melt(counts_df, F.col("filled"), keep=["row_count"]).select(
        item_at_position(column_status).alias("column_name"),
        item_at_position(column_status.values()).alias("status"),
        item_at_position(map(dict(raw_df.dtypes).get, column_status)).alias(
            "data_type"
        ),
        "row_count",
        F.col("value").alias("filled_count"),
    )


def find_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Return the size and first and last row ID of each group identical in all export columns."""
    groups_df = raw_df.groupBy(*map(quoted, export_columns(raw_df))).agg(
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.count("*").alias("copy_count"),
    )
    return groups_df.filter("copy_count > 1").select(
        "first_row_id", "last_row_id", "copy_count"
    )


def target_distribution(raw_df: DataFrame) -> DataFrame:
    """Return the count, share and validity of each observed label value, including null."""
    total_count = F.expr("sum(booking_count) OVER ()")
    counts_df = raw_df.groupBy(LABEL_COLUMN).agg(F.count("*").alias("booking_count"))
    return counts_df.withColumns(
        {
            "booking_share": F.col("booking_count") / total_count,
            "is_valid": has_valid_label(),
        }
    )


def _build_consistency_metrics(columns: Sequence[str]) -> dict[str, Column]:
    metrics = {
        rule.metric: F.zeroifnull(F.sum(F.when(rule.fails, F.col("_copies"))))
        for rule in get_row_rules(columns)
    }
    if LABEL_COLUMN in columns:
        metrics["target_missing_count"] = _count_nulls(LABEL_COLUMN)
    if set(columns).issuperset(NIGHT_COLUMNS):
        metrics["total_stays_max"] = F.max(nights_booked())
    return metrics


def _count_distinct_values(column_name: str) -> Column:
    """Count distinct values, wrapping the column in a struct so that null counts as a value."""
    return F.count_distinct(F.struct(quoted(column_name)))


def _count_nulls(column_name: str) -> Column:
    return F.expr(
        f"coalesce(sum(_copies) FILTER (WHERE {quoted(column_name)} IS NULL), 0)"
    )
