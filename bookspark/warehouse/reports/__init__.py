"""The catalogue of SQL reports: one Spark SQL file per report, named after it.

To add a report, add a file. It may query the views that ``Warehouse.register`` creates, or
``{totals_by_<column>}`` for any column of the analysis view. That aggregate table contains the
grouping column, a ``bookings`` count, and ``<measure>_sum`` and ``<measure>_count`` for each of
``MEASURE_COLUMNS``. All aggregate tables that a catalogue needs are computed in a single scan of
the fact table.

Average prices are reduced to nine decimal places before being rounded to cents, so that Spark's
nondeterministic summation order cannot change how an exact half rounds between runs.
"""

import re
from collections.abc import Mapping, Sequence
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookspark.errors import MissingInputError
from bookspark.sources.scratch import checkpoint_table
from bookspark.warehouse.model import Warehouse

MEASURE_COLUMNS = (
    "is_canceled",
    "adr",
    "lead_time",
    "total_stays",
    "total_of_special_requests",
)

_TOTALS_PLACEHOLDER_PATTERN = re.compile(r"\{totals_by_(\w+)}")


def load_catalogue(folder: str | None = None) -> dict[str, str]:
    """Load SQL statements by report name from a local folder, defaulting to the built-in reports."""
    sql_dir = Path(folder) if folder else resources.files(__name__)
    entries = (
        sorted(sql_dir.iterdir(), key=lambda entry: entry.name)
        if sql_dir.is_dir()
        else []
    )
    catalogue = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }
    if not catalogue:
        raise MissingInputError(
            f"The report catalogue is empty: no .sql file in {sql_dir}"
        )
    return catalogue


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run one built-in report against a warehouse."""
    return run_reports(warehouse, {name: load_catalogue()[name]})[name]


def run_reports(
    warehouse: Warehouse, statements: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Run several reports against a warehouse and return the results keyed by report name."""
    view_df = warehouse.register()
    group_columns = {
        name: set(_TOTALS_PLACEHOLDER_PATTERN.findall(sql))
        for name, sql in statements.items()
    }
    totals = _aggregate_totals(view_df, sorted(set().union(*group_columns.values())))
    return {
        name: view_df.sparkSession.sql(
            sql, **{f"totals_by_{col}": totals[col] for col in group_columns[name]}
        )
        for name, sql in statements.items()
    }


def _aggregate_totals(
    view_df: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    agg_exprs = [F.count("*").alias("bookings")] + [
        F.expr(f"{agg_name}({measure}) AS {measure}_{agg_name}")
        for measure in MEASURE_COLUMNS
        for agg_name in ("sum", "count")
    ]
    if len(columns) < 2:
        return {column: view_df.groupBy(column).agg(*agg_exprs) for column in columns}
    grouped_by = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in columns)
    )
    grouping_sets = view_df.groupingSets([[column] for column in columns], *columns)
    totals_df = checkpoint_table(
        grouping_sets.agg(grouped_by.alias("grouped_by"), *agg_exprs)
    )
    agg_columns = totals_df.columns[-len(agg_exprs) :]
    return {
        column: totals_df.filter(F.col("grouped_by") == column).select(
            column, *agg_columns
        )
        for column in columns
    }
