"""Test file ingestion and the validation, profiling and cleaning of a raw export."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bookspark.errors import MissingColumnsError, MissingInputError
from bookspark.plans import intake
from bookspark.quality import cleaning, deliveries, storage_types
from bookspark.queries import intake as queries
from bookspark.schema import EXPORT_COLUMNS
from bookspark.sources.tables import read_table
from tests.builders import (
    to_csv_text,
    make_delivery,
    make_edge_case_tables,
    make_raw_row,
    table,
)
from tests.comparing import assert_same_rows, read_report


def test_every_record_is_accepted_quarantined_or_in_a_rejected_file(spark, tmp_path):
    # The malformed records are synthetic test data.
    mixed_csv = to_csv_text(
        [make_raw_row(0), make_raw_row(0, adr="88,50", adults="two")],
        [*EXPORT_COLUMNS, "remarks"],
    )
    contents = [
        mixed_csv + "\nshort,line\n",
        to_csv_text([make_raw_row(0)], EXPORT_COLUMNS[1:]),
        None,
    ]
    files_df = table(
        spark,
        "booking_files",
        [make_delivery(*id_and_content) for id_and_content in enumerate(contents)],
    )
    intake.ingest_files(files_df, str(tmp_path))
    result = intake.ingest_files(files_df, str(tmp_path))

    assert result.accepted.select("file_id", "record_no").collect() == [(0, 1)]
    assert sorted(result.quarantined.select("record_no", "reason").collect()) == [
        (2, "unreadable number: adults|adr"),
        (3, "too few fields"),
    ]
    assert sorted(
        result.rejected.select("file_id", "record_count", "reason").collect()
    ) == [
        (1, 1, "missing columns: hotel"),
        (2, 0, "no header"),
    ]
    assert result.files.where("is_valid").first().extra_columns == "city|remarks"


def test_large_file_is_parsed_in_parallel_and_preserves_record_numbers(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    record_count = 5 * deliveries.RECORDS_PER_CHUNK + 1
    content = to_csv_text(
        [make_raw_row(0, lead_time=i + 1) for i in range(record_count)]
    )
    records_df = deliveries.parse_records(
        table(spark, "booking_files", [make_delivery(1, content)])
    )
    actual = records_df.select(
        "record_no", "lead_time", F.spark_partition_id()
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, n) for n in range(1, record_count + 1)
    ]
    assert len({row[2] for row in actual}) > 1


def test_landing_folder_files_are_ingested_independently(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        to_csv_text([make_raw_row(0), make_raw_row(1)]), encoding="utf-8-sig"
    )
    (tmp_path / "in" / "b.csv").write_text(
        to_csv_text([make_raw_row(0)], delimiter=";")
    )
    summary_df = intake.ingest_landing_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert summary_df.groupBy().sum().first() == (2, 1, 2, 0)


def test_splitting_large_landing_file_preserves_record_numbers(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "20k")
    input_files = [
        file for file in make_edge_case_tables()["booking_files"][:9] if file["content"]
    ]
    (tmp_path / "in put").mkdir()
    for file in input_files:
        (tmp_path / "in put" / file["file_name"]).write_bytes(file["content"].encode())
    assert (tmp_path / "in put" / "0.csv").stat().st_size > 100_000
    intake.ingest_landing_folder(spark, str(tmp_path / "in put"), f"{tmp_path}/split")
    intake.ingest_files(table(spark, "booking_files", input_files), f"{tmp_path}/whole")

    def read_ingested(folder):
        files_df = read_table(spark, f"{tmp_path}/{folder}", "files").drop(
            "delivered_at"
        )
        normalized_df = files_df.withColumn(
            "file_name", F.substring_index("file_name", "/", -1)
        )
        records_df = read_table(spark, f"{tmp_path}/{folder}", "records")
        return normalized_df.join(records_df, "file_id", "full").drop("file_id")

    assert_same_rows(read_ingested("split"), read_ingested("whole"))


def test_check_export_skips_and_reports_missing_columns(spark, tmp_path, caplog):
    export_df = table(spark, "raw_bookings", [make_raw_row(1), make_raw_row(2)]).drop(
        "adr", "stays_in_week_nights"
    )
    export_df.withColumn("Order.No_ID", F.lit("a")).write.parquet(
        str(tmp_path / "export")
    )
    report_df = intake.check_export(spark, str(tmp_path / "export"), str(tmp_path))
    metrics = {row.metric: row.value for row in report_df.collect()}

    assert not {"adr_negative_count", "total_stays_max"} & set(metrics)
    assert (metrics["missing_column_count"], metrics["extra_column_count"]) == (2, 2)
    assert (metrics["id_candidate_count"], metrics["duplicate_row_count"]) == (1, 1)
    assert metrics["Order.No_ID_is_unique"] == 0
    assert "stays_in_week_nights, adr" in caplog.text
    schema_diff = read_report(tmp_path / "schema_differences.csv")
    status_by_column = {row["column_name"]: row["status"] for row in schema_diff}
    assert (status_by_column["adr"], status_by_column["Order.No_ID"]) == (
        "missing",
        "extra",
    )
    assert status_by_column["meal"] == "expected"


def test_check_export_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError):
        intake.check_export(spark, str(tmp_path / "export.csv"))


def test_clean_export_raises_on_missing_column_before_writing(spark, tmp_path):
    table(spark, "raw_bookings", [make_raw_row(1)]).drop("meal").write.parquet(
        str(tmp_path / "export")
    )
    with pytest.raises(MissingColumnsError, match="meal"):
        intake.clean_export(spark, str(tmp_path / "export"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_clean_deduplicates_after_filling_nulls(spark):
    rows = [
        make_raw_row(5, agent=None),
        make_raw_row(2, agent=0),
        make_raw_row(3, agent=0, meal="breakfast"),
    ]
    export_df = table(spark, "raw_bookings", rows).withColumn("remarks", F.lit("kept"))
    cleaned_df = cleaning.clean(export_df).select("row_id", "remarks")
    assert sorted(cleaned_df.collect()) == [(2, "kept"), (3, "kept")]


def reference_trim_outliers(prices):
    passes = []
    while len(prices):
        q1, q3 = np.quantile(prices, [0.25, 0.75])
        lower = max(0, q1 - 1.5 * (q3 - q1))
        upper = q3 + 1.5 * (q3 - q1)
        inliers = prices[(prices >= lower - 1e-9) & (prices <= upper + 1e-9)]
        counts = (len(prices), len(prices) - len(inliers), len(inliers))
        passes.append((len(passes) + 1, q1, q3, lower, upper, *counts))
        prices = inliers if len(inliers) < len(prices) else []
    return passes


def test_downcast_integers_preserves_values(spark):
    schema = "a bigint, b bigint, c int, d bigint, e int, price double"
    rows = [(-128, 128, -32769, 2**31, None, 0.1), (127, 0, 0, 0, None, 1e300)]
    downcast_df = storage_types.downcast_integers(spark.createDataFrame(rows, schema))
    expected_types = ["tinyint", "smallint", "int", "bigint", "tinyint", "double"]
    assert [data_type for _, data_type in downcast_df.dtypes] == expected_types
    assert downcast_df.collect() == rows


def test_each_cleaned_row_is_either_valid_or_rejected(spark, odd_folder):
    cleaned_df = cleaning.clean(read_table(spark, odd_folder, "raw_bookings"))
    valid_df = cleaning.get_valid_bookings(cleaned_df).selectExpr(
        "booking_id AS row_id"
    )
    combined_df = valid_df.union(
        cleaning.get_rejected_rows(cleaned_df).select("row_id")
    )
    assert_same_rows(combined_df, cleaned_df.select("row_id"))
