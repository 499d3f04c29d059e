"""Jobs that build the warehouse, merge bookings into it and export its reports."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.errors import ConfigurationError, IntegrityError
from bookspark.operators.reshape import union_all
from bookspark.plans.progress import Stage, run_stages
from bookspark.schema import BOOKING_TYPES, LABEL_COLUMN, require_columns
from bookspark.session import run_concurrently
from bookspark.sources import files
from bookspark.sources.csv_files import write_csv_report
from bookspark.sources.tables import (
    publishing,
    read_bookings,
    read_table,
    table_path,
    write_table,
)
from bookspark.warehouse.constraints import require_sound
from bookspark.warehouse.loading import (
    rebalance_by_arrival_month,
    extend_dimension,
    collect_dimension_keys,
    classify_merge_actions,
    build_facts,
    upsert_facts,
)
from bookspark.warehouse.model import (
    DATE_DIM,
    DIMENSIONS,
    FACT_ID_COLUMNS,
    FACT_PARTITION_COLUMNS,
    FACT_TABLE,
    Dimension,
    Warehouse,
)
from bookspark.warehouse.reports import load_catalogue, run_reports

log = logging.getLogger(__name__)

MERGE_LOG = "merge_log"


def build_warehouse(spark: SparkSession, bookings: str, output: str) -> Warehouse:
    """Write the three dimensions and the fact table, validate keys, and register the analysis view.

    An existing warehouse is replaced only after validation passes. Row and column counts for
    each table are written to ``table_sizes.csv``.
    """
    bookings_df = _read_bookings(spark, bookings)
    with publishing(spark, output) as staging_dir:
        write_checked_warehouse(bookings_df, staging_dir)
    warehouse = Warehouse.read(spark, output)
    warehouse.register()
    return warehouse


def write_checked_warehouse(bookings: DataFrame, folder: str) -> Warehouse:
    """Build a warehouse from the bookings in an empty folder, raising on a constraint violation."""
    dimensions = _write_dimensions(bookings, None, folder)
    facts_df = _write_fact_table(build_facts(bookings, dimensions), dimensions, folder)
    warehouse = Warehouse({FACT_TABLE: facts_df, **dimensions})
    run_concurrently(
        bookings.sparkSession,
        [
            partial(require_sound, warehouse),
            lambda: write_csv_report(table_sizes(warehouse), folder, "table_sizes"),
        ],
    )
    return warehouse


def merge_into_warehouse(
    spark: SparkSession, bookings: str, stored: str, output: str
) -> Warehouse:
    """Upsert bookings into a new copy of the ``stored`` warehouse, preserving existing IDs.

    The existing warehouse is not modified. The ``merge_log`` table records whether each fact row
    was inserted, replaced or kept. An interrupted job resumes from the first incomplete stage.
    """
    if files.is_same_path(spark, stored, output):
        raise ConfigurationError(
            "The merged warehouse needs another folder than the stored one"
        )
    bookings_df = _read_bookings(spark, bookings)
    existing = Warehouse.read(spark, stored)
    dimension_names = [dimension.table for dimension in DIMENSIONS]

    def write_facts() -> None:
        dimensions = {name: read_table(spark, output, name) for name in dimension_names}
        actions = classify_merge_actions(existing.facts, bookings_df)
        upserted_df = upsert_facts(existing.facts, bookings_df, dimensions, actions)
        merged_df = _write_fact_table(upserted_df, dimensions, output)
        log_entries = actions.attach(
            merged_df.select(*FACT_ID_COLUMNS, LABEL_COLUMN, "adr")
        ).fillna({"action": "kept"})
        merge_log_df = write_table(log_entries, output, MERGE_LOG)
        has_null_id = " OR ".join(f"{name} IS NULL" for name in FACT_ID_COLUMNS)
        if (
            unmatched_count := merge_log_df.filter("action != 'kept'")
            .filter(has_null_id)
            .count()
        ):
            raise IntegrityError(
                f"{unmatched_count} bookings do not find all three dimensions"
            )

    def get_output_paths(*tables: str) -> list[str]:
        return [table_path(output, name) for name in tables]

    stages = [
        Stage(
            "dimensions",
            partial(_write_dimensions, bookings_df, existing, output),
            get_output_paths(*dimension_names),
        ),
        Stage("facts", write_facts, get_output_paths(FACT_TABLE, MERGE_LOG)),
    ]
    input_paths = [bookings, *(table_path(stored, name) for name in existing.tables)]
    run_stages(spark, stages, input_paths, output)
    return Warehouse.read(spark, output)


def read_period(
    spark: SparkSession,
    warehouse: str,
    first: date,
    last: date,
    hotel_id: int | None = None,
    hotel_type: str | None = None,
) -> DataFrame:
    """Read bookings arriving from ``first`` to ``last``, pruning partitions for other months."""
    return Warehouse.read(spark, warehouse).arrivals(first, last, hotel_id, hotel_type)


def export_reports(
    spark: SparkSession, warehouse: str, output: str, catalogue: str | None = None
) -> DataFrame:
    """Run every query in the report catalogue and write each result as ``<name>.csv``.

    Returns one row per exported file, with its row count and its booking and cancellation totals.
    """
    statements = load_catalogue(catalogue)
    reports = run_reports(Warehouse.read(spark, warehouse), statements)

    def export_report(name: str) -> DataFrame:
        report_df = write_csv_report(reports[name], output, name)
        log.info("Exported report %s", name)
        totals = [
            F.zeroifnull(
                F.sum(metric if metric in report_df.columns else F.lit(0))
            ).alias(metric)
            for metric in ("booking_count", "cancellation_count")
        ]
        row_count = F.count("*").alias("row_count")
        return report_df.agg(F.lit(name).alias("report_name"), row_count, *totals)

    return union_all(
        run_concurrently(spark, [partial(export_report, name) for name in reports])
    )


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row and column counts of each warehouse table."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.drop(*FACT_PARTITION_COLUMNS).columns)).alias("column_count"),
        )
        for name, df in warehouse.tables.items()
    )


def _read_bookings(spark: SparkSession, path: str) -> DataFrame:
    bookings_df = read_bookings(spark, path)
    require_columns(bookings_df, BOOKING_TYPES, "booking table")
    return bookings_df.select(*BOOKING_TYPES)


def _write_fact_table(
    facts_df: DataFrame, dimensions: Mapping[str, DataFrame], output: str
) -> DataFrame:
    rebalanced_df = rebalance_by_arrival_month(facts_df, dimensions[DATE_DIM.table])
    return write_table(rebalanced_df, output, FACT_TABLE, FACT_PARTITION_COLUMNS)


def _write_dimensions(
    bookings: DataFrame, stored: Warehouse | None, output: str
) -> dict[str, DataFrame]:
    dimension_keys = collect_dimension_keys(bookings)

    def write_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        existing_df = stored and stored.tables[dimension.table]
        dimension_df = extend_dimension(
            dimension, dimension_keys[dimension.table], existing_df
        )
        return dimension.table, write_table(dimension_df, output, dimension.table)

    write_tasks = [partial(write_dimension, dimension) for dimension in DIMENSIONS]
    return dict(run_concurrently(bookings.sparkSession, write_tasks))
