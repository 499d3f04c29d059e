"""The star schema: booking facts, three dimensions, and the wide view that analysts query."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.functions.bookings import hotel_type, total_stays
from bookspark.functions.dates import calendar_fields
from bookspark.operators.lookup import left_join_stored
from bookspark.schema import CUSTOMER_GROUP_COLUMNS, EXPORT_COLUMNS
from bookspark.session import run_concurrently
from bookspark.sources.tables import read_table


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: surrogate key, natural key and derived attributes.

    ``first_seen`` is a SQL aggregate over each natural key's bookings. It determines the order in
    which new surrogate keys are assigned.
    """

    table: str
    id: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    first_seen: str = "min(booking_id)"
    attributes: Callable[[], dict[str, Column]] = dict


def _date_attributes() -> dict[str, Column]:
    fields = calendar_fields(F.col("arrival_date"))
    return {name: field.cast("int") for name, field in fields.items()}


HOTEL_DIM = Dimension(
    table="hotel_dim",
    id="hotel_id",
    key=("hotel", "city"),
    required=("hotel",),
    attributes=lambda: {"hotel_type": hotel_type()},
)
CUSTOMER_DIM = Dimension(
    table="customer_dim",
    id="customer_id",
    key=CUSTOMER_GROUP_COLUMNS,
    required=CUSTOMER_GROUP_COLUMNS,
)
DATE_DIM = Dimension(
    table="date_dim",
    id="date_id",
    key=("arrival_date",),
    required=("arrival_date",),
    first_seen="min(unix_date(arrival_date))",
    attributes=_date_attributes,
)
DIMENSIONS = (HOTEL_DIM, CUSTOMER_DIM, DATE_DIM)

FACT_TABLE = "booking_facts"
TABLES = (FACT_TABLE, *(dimension.table for dimension in DIMENSIONS))
FACT_ID_COLUMNS = ("booking_id", *(dimension.id for dimension in DIMENSIONS))
FACT_MEASURES = tuple(
    name
    for name in EXPORT_COLUMNS
    if name not in HOTEL_DIM.key + CUSTOMER_DIM.key
    and not name.startswith("arrival_date")
)

# The fact table is partitioned by arrival year and month; 0 represents an unknown date.
FACT_PARTITION_COLUMNS = ("year_of_arrival", "month_of_arrival")

ANALYSIS_VIEW = "booking_analysis_view"
VIEW_CALENDAR_ALIASES = {
    "year": "arrival_year",
    "month": "arrival_month_number",
    "week": "arrival_week_number",
    "day": "arrival_day_of_month",
}


def fact_partition_exprs() -> dict[str, Column]:
    """Return the expressions that derive the partition columns from ``arrival_date``."""
    exprs = (
        F.zeroifnull(extract_fn("arrival_date")) for extract_fn in (F.year, F.month)
    )
    return dict(zip(FACT_PARTITION_COLUMNS, exprs))


@dataclass(frozen=True)
class Warehouse:
    """The fact table and three dimension tables of a warehouse, keyed by table name."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Read the warehouse from a folder, raising a clear error if a table is missing."""
        read_tasks = [partial(read_table, spark, folder, name) for name in TABLES]
        return cls(dict(zip(TABLES, run_concurrently(spark, read_tasks))))

    @property
    def facts(self) -> DataFrame:
        """The fact table without its partition columns."""
        return self.tables[FACT_TABLE].drop(*FACT_PARTITION_COLUMNS)

    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's surrogate key, natural key and recomputed attributes."""
        keys_df = self.tables[dimension.table].select(dimension.id, *dimension.key)
        return keys_df.withColumns(dimension.attributes())

    def joined(self) -> DataFrame:
        """Join the facts to all three dimensions, keeping the ids and dropping unmatched facts.

        Skewed join keys are salted when a dimension is too large to broadcast. The redundant
        predicate tying the partition columns to the date enables partition pruning for any filter
        on the date.
        """
        df = self.tables[FACT_TABLE]
        for dimension in (DATE_DIM, CUSTOMER_DIM, HOTEL_DIM):
            dim_df = self.members(dimension).withColumn("_member", F.col(dimension.id))
            df = left_join_stored(df, dim_df, dimension.id).filter(
                "_member IS NOT NULL"
            )
            df = df.drop("_member")
        for name, partition_expr in fact_partition_exprs().items():
            if name in df.columns:
                df = df.filter(F.col(name) == partition_expr).drop(name)
        return df.withColumn("total_stays", total_stays())

    def analysis_view(self) -> DataFrame:
        """Return the denormalized view for analysts, without the dimension ids."""
        dimension_columns = [
            name
            for dimension in (HOTEL_DIM, DATE_DIM, CUSTOMER_DIM)
            for name in (*dimension.key, *dimension.attributes())
        ]
        view_df = self.joined().select(
            "booking_id", *dimension_columns, *FACT_MEASURES, "total_stays"
        )
        return view_df.withColumnsRenamed(VIEW_CALENDAR_ALIASES)

    def arrivals(
        self,
        start_date: date,
        end_date: date,
        hotel_id: int | None = None,
        hotel_type: str | None = None,
    ) -> DataFrame:
        """Return the joined facts arriving in an inclusive date range, with optional hotel filters.

        If the fact table is partitioned, only the months that overlap the range are read.
        """
        facts_df, (year_col, month_col) = (
            self.tables[FACT_TABLE],
            FACT_PARTITION_COLUMNS,
        )
        if year_col in facts_df.columns:
            month_bounds = (
                12 * bound.year + bound.month for bound in (start_date, end_date)
            )
            facts_df = facts_df.filter(
                (12 * F.col(year_col) + F.col(month_col)).between(*month_bounds)
            )
        if hotel_id is not None:
            facts_df = facts_df.filter(F.col(HOTEL_DIM.id) == hotel_id)
        joined_df = Warehouse({**self.tables, FACT_TABLE: facts_df}).joined()
        if hotel_type is not None:
            joined_df = joined_df.filter(F.col("hotel_type") == hotel_type)
        return joined_df.filter(F.col("arrival_date").between(start_date, end_date))

    def register(self) -> DataFrame:
        """Create temp views for each ``warehouse_<table>`` and the analysis view; return the latter."""
        for name, df in {**self.tables, FACT_TABLE: self.facts}.items():
            df.createOrReplaceTempView(f"warehouse_{name}")
        view_df = self.analysis_view()
        view_df.createOrReplaceTempView(ANALYSIS_VIEW)
        return view_df
