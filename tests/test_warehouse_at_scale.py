"""Tests for warehouse scan counts, skew handling, partition pruning and date normalisation."""

from datetime import date, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bookspark import cli
from bookspark.plans import star_schema
from bookspark.sources.tables import read_bookings, read_table, table_path
from bookspark.warehouse.constraints import constraint_violations, orphan_facts
from bookspark.warehouse.model import FACT_TABLE, Warehouse
from bookspark.warehouse.reports import load_catalogue, run_report, run_reports
from tests.builders import make_booking, write_test_tables
from tests.comparing import assert_same_rows, get_physical_plan

DATE_STORAGE_FORMATS = {
    "text": lambda dates: dates.cast(pa.string()),
    "text with a time": lambda dates: pc.strftime(dates, "%Y-%m-%d 23:30:00"),
    "timestamp": lambda dates: pc.add(
        dates.cast(pa.timestamp("us")), timedelta(hours=23.5)
    ),
    "instant": lambda dates: pc.add(
        dates.cast(pa.timestamp("us", "UTC")), timedelta(hours=23.5)
    ),
    "nanoseconds": lambda dates: dates.cast(pa.timestamp("ns")),
}


@pytest.fixture(scope="module")
def crowded_folder(spark, tmp_path_factory):
    """Build a skewed warehouse of 900 bookings over 90 days, a third of them in one hotel."""
    rows = [
        make_booking(
            n,
            hotel=f"Hotel {n % 3 and n}",
            arrival_date=date(2024, 1, 1) + timedelta(n // 10),
        )
        for n in range(900)
    ]
    data_dir = write_test_tables(tmp_path_factory.mktemp("crowded"), {"bookings": rows})
    star_schema.build_warehouse(spark, table_path(data_dir, "bookings"), data_dir)
    return data_dir


def count_fact_scans(df) -> int:
    return get_physical_plan(df).count(f"{FACT_TABLE}.parquet")


def store_dates_as(date_format, data_dir, tmp_path) -> str:
    bookings = pq.read_table(table_path(data_dir, "bookings"))
    for name in ("arrival_date", "reservation_status_date"):
        index = bookings.schema.get_field_index(name)
        bookings = bookings.set_column(
            index, name, DATE_STORAGE_FORMATS[date_format](bookings[name])
        )
    pq.write_table(bookings, tmp_path / "copy.parquet")
    return str(tmp_path / "copy.parquet")


def test_reports_and_constraint_checks_scan_fact_table_once(spark, odd_folder, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    warehouse = Warehouse.read(spark, odd_folder)
    catalogue = load_catalogue()
    assert {count_fact_scans(run_report(warehouse, name)) for name in catalogue} == {1}
    assert count_fact_scans(constraint_violations(warehouse)) == 1
    batched_reports = run_reports(warehouse, catalogue)
    still_scanning = [
        name for name, report in batched_reports.items() if count_fact_scans(report)
    ]
    assert still_scanning == ["cancellation_rate_time_trend"]


def test_skewed_join_key_is_spread_across_partitions_without_broadcast(
    spark, crowded_folder, setting
):
    warehouse = Warehouse.read(spark, crowded_folder)
    hotels_df = warehouse.tables["hotel_dim"].where("hotel != 'Hotel 0'")
    without_hot_key = Warehouse({**warehouse.tables, "hotel_dim": hotels_df})

    def build_queries():
        return warehouse.analysis_view().where("booking_id % 3 = 0"), orphan_facts(
            without_hot_key
        )

    expected_tables = [df.toArrow() for df in build_queries()]
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    for df, expected in zip(build_queries(), expected_tables):
        actual = df.withColumn("task", F.spark_partition_id()).toArrow()
        assert_same_rows(actual.drop_columns("task"), expected)
        assert (
            len(actual) == 300 and pd.Series(actual["task"]).value_counts().max() < 150
        )


def test_date_filters_prune_month_partitions(
    spark, crowded_folder, tmp_path, monkeypatch, capsys
):
    bookings_path = table_path(crowded_folder, "bookings")
    output_dir = str(tmp_path)
    warehouse = star_schema.build_warehouse(spark, bookings_path, output_dir)
    # Deliberately corrupt the March partition so that any query that reads it fails.
    for file in tmp_path.glob(f"{FACT_TABLE}.parquet/*/month_of_arrival=3/*.parquet"):
        file.write_bytes(b"unreadable on purpose")

    assert len(warehouse.arrivals(date(2024, 1, 31), date(2024, 2, 1)).collect()) == 20
    assert (
        len(warehouse.analysis_view().where("arrival_date < '2024-02-01'").collect())
        == 310
    )
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    period_args = "--first 2024-02-29 --last 2024-02-29 --hotel-id 1"
    assert cli.main(f"period --warehouse {output_dir} {period_args}".split()) == 0
    assert capsys.readouterr().out.count("Hotel 0") == 3


@pytest.mark.parametrize("form", DATE_STORAGE_FORMATS)
def test_dates_are_normalised_on_read(spark, odd_folder, tmp_path, form):
    loaded_df = read_bookings(spark, store_dates_as(form, odd_folder, tmp_path))
    assert_same_rows(loaded_df, read_table(spark, odd_folder, "bookings"))
