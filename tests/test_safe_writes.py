"""Test that jobs preserve their input, publish only valid output and clean up scratch data."""

from pathlib import Path

import pytest

from bookspark.errors import ConfigurationError, IntegrityError
from bookspark.plans import file_load, star_schema, summary_tables
from bookspark.session import run_concurrently
from bookspark.sources import files, scratch
from bookspark.sources.tables import read_table, table_path, write_table
from bookspark.warehouse.model import Warehouse
from tests.builders import (
    make_booking,
    to_csv_text,
    make_delivery,
    make_raw_row,
    table,
    write_test_tables,
)
from tests.comparing import assert_same_rows


def test_in_place_update_is_idempotent(spark, odd_folder, tmp_path):
    updates_path = table_path(odd_folder, "booking_updates")
    output_dir = str(tmp_path)
    first_result, second_result = (
        summary_tables.apply_booking_updates(
            spark, bookings_path, updates_path, output_dir
        ).toArrow()
        for bookings_path in (
            table_path(odd_folder, "bookings"),
            table_path(output_dir, "updated_bookings"),
        )
    )
    assert_same_rows(second_result, first_result)
    (backup_dir,) = tmp_path.glob("_replaced/*")
    assert_same_rows(
        read_table(spark, str(backup_dir), "updated_bookings"), first_result
    )


def test_writing_summaries_to_input_directory_preserves_bookings(
    spark, odd_folder, tmp_path
):
    bookings_df = read_table(spark, odd_folder, "bookings")
    output_dir = str(tmp_path)
    write_table(bookings_df, output_dir, "cleaned")
    summary_tables.build_intermediate_tables(
        spark, table_path(output_dir, "cleaned"), output_dir
    )
    assert_same_rows(
        read_table(spark, output_dir, "cleaned").to(bookings_df.schema), bookings_df
    )


def test_write_table_rejects_overwriting_its_input(spark, tmp_path):
    folder = str(tmp_path / "with space")
    stored_df = write_table(spark.range(5), folder, "numbers")
    with pytest.raises(ConfigurationError, match="is an input"):
        write_table(stored_df.filter("id > 1"), f"file://{folder}/", "numbers")
    assert read_table(spark, folder, "numbers").count() == 5


def test_failed_build_preserves_existing_warehouse(spark, odd_folder, tmp_path):
    output_dir = str(tmp_path / "warehouse")
    star_schema.build_warehouse(spark, table_path(odd_folder, "bookings"), output_dir)
    paths_before = sorted(Path(output_dir).rglob("*"))
    duplicates_dir = write_test_tables(
        tmp_path, {"bookings": [make_booking(1), make_booking(1)]}
    )
    with pytest.raises(IntegrityError):
        star_schema.build_warehouse(
            spark, table_path(duplicates_dir, "bookings"), output_dir
        )

    assert sorted(Path(output_dir).rglob("*")) == paths_before
    assert Warehouse.read(spark, output_dir).analysis_view().count() == 600


def test_file_load_reports_every_record_and_publishes_only_if_valid(
    spark, tmp_path, monkeypatch
):
    edge_cases = [
        {"adults": "two"},
        {"adr": 9e3},
        {"stays_in_week_nights": 90},
        {},
        {"hotel": None},
    ]
    csv_text = to_csv_text(
        [
            make_raw_row(0),
            *(make_raw_row(0, **overrides) for overrides in edge_cases),
            make_raw_row(0, hotel="Other"),
        ]
    )
    files_df = table(
        spark,
        "booking_files",
        [make_delivery(9, to_csv_text([make_raw_row(0)])), make_delivery(2, csv_text)],
    )
    outcomes_df = file_load.load_warehouse_from_files(files_df, str(tmp_path))
    assert sorted(row[:5] for row in outcomes_df.collect()) == [
        (2, 1, "loaded", 1, 1),
        (2, 2, "quarantined", None, None),
        (2, 3, "adr_dropped", None, None),
        (2, 4, "stays_dropped", None, None),
        (2, 5, "repeat", None, None),
        (2, 6, "rejected", None, None),
        (2, 7, "loaded", 2, 2),
        (9, 1, "repeat", None, None),
    ]

    fingerprint_before = files.compute_fingerprint(spark, [str(tmp_path)])
    monkeypatch.setattr(star_schema, "require_sound", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        file_load.load_warehouse_from_files(
            files_df.filter("file_id = 9"), str(tmp_path)
        )
    assert files.compute_fingerprint(spark, [str(tmp_path)]) == fingerprint_before


def test_releasing_scratch_deletes_only_its_own_directories(spark):
    def list_scratch_dirs():
        return set(
            files.glob_paths(spark, f"{scratch.get_shared_folder(spark)}/stage-*")
        )

    outer_df = scratch.materialize(spark.range(3))
    dirs_before = list_scratch_dirs()
    with scratch.releasing_scratch(spark):
        run_concurrently(spark, [lambda: scratch.materialize(spark.range(3))] * 2)
        assert len(list_scratch_dirs() - dirs_before) == 2
    assert list_scratch_dirs() == dirs_before and outer_df.count() == 3
