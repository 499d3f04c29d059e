"""Tests for warehouse builds, merges, report exports and summary table maintenance."""

from datetime import date

import pytest

from bookspark.errors import (
    ConfigurationError,
    IntegrityError,
    MissingColumnsError,
    MissingInputError,
)
from bookspark.plans import star_schema, summary_tables
from bookspark.sources import files
from bookspark.sources.tables import read_table, table_path
from bookspark.warehouse.model import ANALYSIS_VIEW, DIMENSIONS, TABLES, Warehouse
from bookspark.warehouse.updates import apply_updates
from tests.builders import make_booking, table, update, write_test_tables
from tests.comparing import assert_same_rows, read_report, run_statement


def test_analysis_view_matches_source_bookings(
    spark, small_folder, odd_folder, tmp_path
):
    for folder in (small_folder, odd_folder):
        star_schema.build_warehouse(
            spark, table_path(folder, "bookings"), str(tmp_path)
        )
    view_df = spark.table(ANALYSIS_VIEW)
    bookings_df = read_table(spark, odd_folder, "bookings")
    common_columns = [name for name in view_df.columns if name in bookings_df.columns]

    assert (len(view_df.columns), len(common_columns)) == (39, 31)
    assert_same_rows(view_df.select(common_columns), bookings_df.select(common_columns))
    table_sizes = read_report(tmp_path / "table_sizes.csv")
    assert table_sizes[0] == {
        "table_name": "booking_facts",
        "row_count": "600",
        "column_count": "28",
    }


@pytest.mark.parametrize(
    ("rows", "finding"),
    [
        ([make_booking(1), make_booking(1)], "booking_facts primary_key"),
        ([make_booking(1, hotel=None)], "hotel_dim not_null:hotel"),
        ([make_booking(1, arrival_date=None)], "date_dim not_null:arrival_date"),
    ],
)
def test_build_fails_on_constraint_violation(spark, tmp_path, rows, finding):
    folder = write_test_tables(tmp_path, {"bookings": rows})
    with pytest.raises(IntegrityError, match=finding):
        star_schema.build_warehouse(
            spark, table_path(folder, "bookings"), f"{folder}/out"
        )


def test_merge_preserves_existing_dimension_members_and_is_idempotent(
    spark, odd_folder, tmp_path
):
    bookings_path = table_path(odd_folder, "bookings")
    fingerprint_before = files.compute_fingerprint(spark, [odd_folder])
    first_merge = star_schema.merge_into_warehouse(
        spark, bookings_path, odd_folder, f"{tmp_path}/1"
    )
    second_merge = star_schema.merge_into_warehouse(
        spark, bookings_path, f"{tmp_path}/1", f"{tmp_path}/2"
    )

    assert files.compute_fingerprint(spark, [odd_folder]) == fingerprint_before
    for dimension in DIMENSIONS:
        existing_df = Warehouse.read(spark, odd_folder).members(dimension)
        assert existing_df.exceptAll(first_merge.members(dimension)).isEmpty()
    for name in TABLES:
        assert_same_rows(second_merge.tables[name], first_merge.tables[name])


def test_merge_resumes_after_failure(spark, odd_folder, tmp_path, monkeypatch):
    merge_args = (spark, table_path(odd_folder, "bookings"), odd_folder, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(star_schema, "upsert_facts", lambda *_: 1 / 0)
        star_schema.merge_into_warehouse(*merge_args)
    monkeypatch.delattr(star_schema, "extend_dimension")
    merged = star_schema.merge_into_warehouse(*merge_args)

    expected = run_statement("merge_bookings_into_warehouse", odd_folder).drop_columns(
        "action"
    )
    assert_same_rows(merged.facts.select(expected.column_names), expected)


def test_merge_rejects_overwriting_its_input(spark, odd_folder):
    with pytest.raises(ConfigurationError):
        star_schema.merge_into_warehouse(
            spark, "unused", odd_folder, f"file://{odd_folder}/"
        )


def test_export_requires_warehouse_and_catalogue(spark, small_folder, tmp_path):
    with pytest.raises(MissingInputError, match="booking_facts"):
        star_schema.export_reports(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(MissingInputError, match="catalogue is empty"):
        star_schema.export_reports(
            spark, small_folder, str(tmp_path), catalogue=str(tmp_path)
        )


def test_export_supports_custom_catalogue(spark, small_folder, tmp_path):
    (tmp_path / "kinds.sql").write_text(
        f"SELECT DISTINCT hotel_type FROM {ANALYSIS_VIEW}"
    )
    export_summary_df = star_schema.export_reports(
        spark, small_folder, str(tmp_path), str(tmp_path)
    )
    assert export_summary_df.collect() == [("kinds", 3, 0, 0)]


def test_intermediate_tables_require_arrival_date(spark, odd_folder, tmp_path):
    raw_path = table_path(odd_folder, "raw_bookings")
    with pytest.raises(MissingColumnsError, match="arrival_date"):
        summary_tables.build_intermediate_tables(spark, raw_path, str(tmp_path))


def test_apply_updates_uses_latest_non_null_value_per_column(spark):
    update_rows = [
        update(9, 1, hour=0, adr=50.0, assigned_room_type="OLD"),
        update(2, 1, hour=5, adr=70.0),
        update(1, 1, hour=5, adr=60.0, is_canceled=1),
        update(1, 1, hour=5, adr=60.0, is_canceled=1),
        update(3, 1, hour=None, adr=999.0),
    ]
    updates_df = table(spark, "booking_updates", update_rows)
    updated_df = apply_updates(table(spark, "bookings", [make_booking(1)]), updates_df)
    actual_df = updated_df.select(
        "adr", "is_canceled", "assigned_room_type", "update_count"
    )
    assert actual_df.collect() == [(70.0, 1, "OLD", 3)]
    assert_same_rows(apply_updates(updated_df, updates_df), updated_df)


def test_every_update_is_applied_or_quarantined(spark, odd_folder, tmp_path):
    input_paths = table_path(odd_folder, "bookings"), table_path(
        odd_folder, "booking_updates"
    )
    summary_tables.apply_booking_updates(spark, *input_paths, str(tmp_path))
    updated_df = summary_tables.apply_booking_updates(
        spark, *input_paths, str(tmp_path)
    )
    quarantined_df = read_table(spark, str(tmp_path), "quarantined_updates")
    assert (updated_df.count(), len(updated_df.columns)) == (600, 37)
    assert (
        updated_df.groupBy().sum("update_count").first()[0] + quarantined_df.count()
        == 150
    )


def test_daily_summary_applies_each_batch_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    def make_batch(*rows):
        return table(spark, "bookings", rows)

    folder = str(tmp_path)
    first_batch_df = make_batch(
        make_booking(1, adr=50.0, lead_time=None), make_booking(2, is_canceled=7)
    )
    second_batch_df = make_batch(make_booking(1, arrival_date=date(2025, 1, 1)))
    with pytest.raises(MissingInputError):
        summary_tables.refresh_daily_summary(first_batch_df, folder)
    summary_tables.store_daily_summary(make_batch(make_booking(1)), folder)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(summary_tables, "write_note", lambda *_: 1 / 0)
        summary_tables.refresh_daily_summary(first_batch_df, folder)
    for batch_df in (first_batch_df, first_batch_df, second_batch_df, first_batch_df):
        summary_df = summary_tables.refresh_daily_summary(batch_df, folder)

    actual_df = summary_df.orderBy("arrival_date").select(
        "booking_count", "avg_adr", "avg_lead_time"
    )
    assert actual_df.collect() == [(2, 75.0, 10.0), (1, 100.0, 10.0)]
