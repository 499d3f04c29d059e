"""Queries that build, update, validate and report on the warehouse and the summary tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.operators.reshape import union_all
from bookspark.plans import file_load, star_schema, summary_tables
from bookspark.quality.cleaning import clean
from bookspark.sources.scratch import new_scratch_path, materialize
from bookspark.sources.tables import read_bookings, read_table, table_path
from bookspark.warehouse import constraints
from bookspark.warehouse.loading import extend_dimension
from bookspark.warehouse.model import (
    CUSTOMER_DIM,
    DATE_DIM,
    FACT_ID_COLUMNS,
    HOTEL_DIM,
    Warehouse,
)
from bookspark.warehouse.reports import run_report
from bookspark.warehouse.updates import UPDATABLE_COLUMNS, find_invalid_updates


def build_intermediate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the compact bookings, modelling base and four summary tables, and return their metadata."""
    bookings_path = table_path(folder, "bookings")
    output_path = new_scratch_path(spark, "summaries")
    return summary_tables.build_intermediate_tables(spark, bookings_path, output_path)


def refresh_daily_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily booking summary, then incrementally refresh it with the cleaned raw export."""
    output_path = new_scratch_path(spark, "daily")
    summary_tables.store_daily_summary(_bookings(spark, folder), output_path)
    cleaned_df = materialize(clean(read_table(spark, folder, "raw_bookings")))
    return summary_tables.refresh_daily_summary(cleaned_df, output_path)


def apply_booking_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to the bookings and return the updatable columns."""
    bookings_path = table_path(folder, "bookings")
    updates_path = table_path(folder, "booking_updates")
    output_path = new_scratch_path(spark, "updates")
    updated_df = summary_tables.apply_booking_updates(
        spark, bookings_path, updates_path, output_path
    )
    return updated_df.select(
        "booking_id", *UPDATABLE_COLUMNS, "update_count", "last_changed_at"
    )


def unusable_booking_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the updates that cannot be applied to any booking, with the reason."""
    updates_df = read_table(spark, folder, "booking_updates")
    invalid_df = find_invalid_updates(_bookings(spark, folder), updates_df)
    return invalid_df.select("update_id", "booking_id", "reason")


def hotel_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hotel dimension by name and city, with surrogate keys in first-seen order."""
    return extend_dimension(HOTEL_DIM, _bookings(spark, folder))


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer group dimension, with surrogate keys in first-seen order."""
    return extend_dimension(CUSTOMER_DIM, _bookings(spark, folder))


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the arrival date dimension, with calendar attributes and surrogate keys in date order."""
    return extend_dimension(DATE_DIM, _bookings(spark, folder))


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from the bookings and return its fact table joined to its dimensions."""
    output_path = new_scratch_path(spark, "warehouse")
    warehouse = star_schema.build_warehouse(
        spark, table_path(folder, "bookings"), output_path
    )
    return warehouse.joined().selectExpr(
        *FACT_ID_COLUMNS,
        *HOTEL_DIM.key,
        "hotel_type",
        "arrival_date",
        "week AS arrival_week_number",
        "day_of_week",
        "is_weekend",
        "is_canceled",
        "adr",
        "total_stays",
    )


def build_warehouse_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from the delivered files and return the load outcome of each record."""
    files_df = read_table(spark, folder, "booking_files")
    return file_load.load_warehouse_from_files(
        files_df, new_scratch_path(spark, "warehouse")
    )


def read_arrival_period(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse and query arrivals for a month, resort year end and the busiest hotel's summer."""
    output_path = new_scratch_path(spark, "warehouse")
    warehouse = star_schema.build_warehouse(
        spark, table_path(folder, "bookings"), output_path
    )
    hotel_counts_df = warehouse.facts.groupBy(HOTEL_DIM.id).count()
    busiest_hotel_id = hotel_counts_df.agg(
        F.max_by(HOTEL_DIM.id, F.struct("count", -F.col(HOTEL_DIM.id)))
    ).first()[0]
    requests = {
        "one_month": (date(2024, 2, 1), date(2024, 2, 29), None, None),
        "resort_year_end": (
            date(2023, 12, 20),
            date(2024, 1, 10),
            None,
            "Resort Hotel",
        ),
        "busiest_hotel_summer": (
            date(2024, 6, 15),
            date(2024, 9, 15),
            busiest_hotel_id,
            None,
        ),
    }
    hotel_columns = [HOTEL_DIM.id, *HOTEL_DIM.key, "hotel_type"]
    stay_columns = [
        "arrival_date",
        "market_segment",
        "is_canceled",
        "lead_time",
        "adr",
        "total_stays",
    ]
    return union_all(
        warehouse.arrivals(*request).select(
            F.lit(name).alias("request_name"),
            "booking_id",
            *hotel_columns,
            *stay_columns,
        )
        for name, request in requests.items()
    )


def merge_bookings_into_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the bookings into a copy of the stored warehouse and return the per-fact merge log."""
    bookings_path = table_path(folder, "bookings")
    output_path = new_scratch_path(spark, "merged")
    star_schema.merge_into_warehouse(spark, bookings_path, folder, output_path)
    return read_table(spark, output_path, star_schema.MERGE_LOG)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each key constraint in the stored warehouse."""
    return constraints.constraint_violations(Warehouse.read(spark, folder))


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows that have no matching dimension row and so are excluded from reports."""
    return constraints.orphan_facts(Warehouse.read(spark, folder))


def analysis_view(spark: SparkSession, folder: str) -> DataFrame:
    """Join the stored facts to their dimensions and register the result as booking_analysis_view."""
    return Warehouse.read(spark, folder).register()


def export_sql_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Export every report in the catalogue as CSV and return the file metadata."""
    return star_schema.export_reports(spark, folder, new_scratch_path(spark, "reports"))


def booking_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary metrics for the stored warehouse."""
    return run_report(Warehouse.read(spark, folder), "booking_overview")


def cancel_rate_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking count, cancellation rate and mean price by hotel."""
    return run_report(Warehouse.read(spark, folder), "cancel_rate_by_hotel")


def market_segment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking share, cancellation rate and mean price by market segment."""
    return run_report(Warehouse.read(spark, folder), "market_segment_share")


def distribution_channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking share, cancellation rate and mean price by distribution channel."""
    return run_report(Warehouse.read(spark, folder), "distribution_channel_share")


def room_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking share, cancellation rate and mean price by reserved room type."""
    return run_report(Warehouse.read(spark, folder), "room_type_distribution")


def meal_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking share, cancellation rate and mean price by meal plan."""
    return run_report(Warehouse.read(spark, folder), "meal_distribution")


def deposit_type_cancel_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking count, cancellation rate and mean price by deposit type."""
    return run_report(Warehouse.read(spark, folder), "deposit_type_cancel_rate")


def country_booking_behavior_top20(spark: SparkSession, folder: str) -> DataFrame:
    """Return cancellation, price and lead time metrics for the top 20 countries by booking count."""
    return run_report(Warehouse.read(spark, folder), "country_booking_behavior_top20")


def lead_time_cancel_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cancellation rate by lead time."""
    return run_report(Warehouse.read(spark, folder), "lead_time_cancel_rate")


def repeated_guest_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Compare booking metrics for repeat and new guests."""
    return run_report(Warehouse.read(spark, folder), "repeated_guest_behavior")


def monthly_booking_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking, cancellation, price and lead time metrics by month."""
    return run_report(Warehouse.read(spark, folder), "monthly_booking_trend")


def quarterly_booking_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking, cancellation and price metrics by quarter."""
    return run_report(Warehouse.read(spark, folder), "quarterly_booking_trend")


def cancellation_rate_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cancellation rate by year and month, over all fact rows that have a date."""
    return run_report(Warehouse.read(spark, folder), "cancellation_rate_time_trend")


def _bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_bookings(spark, table_path(folder, "bookings"))
