"""Test applying a change feed that is too large to broadcast."""

from pyspark.sql import functions as F

from bookspark.operators import lookup
from bookspark.sources.tables import write_table
from bookspark.warehouse.updates import apply_updates
from tests.comparing import assert_same_rows

STATUS_EXPRS = (
    "0 AS is_canceled",
    "'Departed' AS reservation_status",
    "'A' AS assigned_room_type",
)


def test_bookings_without_updates_are_not_shuffled(
    spark, monkeypatch, setting, tmp_path
):
    source_df = spark.range(-10_000, 10_000).selectExpr(
        "int(nullif(id, 1)) AS booking_id",
        *STATUS_EXPRS,
        "DATE '2024-01-01' AS reservation_status_date",
        "80D AS adr",
    )
    bookings_df = write_table(source_df, str(tmp_path), "bookings")
    updates_df = spark.range(-10_000, 11_000, 10).selectExpr(
        "id AS update_id",
        "id AS booking_id",
        "timestamp_seconds(id) AS changed_at",
        *STATUS_EXPRS,
        "date(NULL) AS reservation_status_date",
        "95D AS adr",
    )
    expected = apply_updates(bookings_df, updates_df).toArrow()

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10_000)
    setting("spark.sql.autoBroadcastJoinThreshold", "0")
    result_df = apply_updates(bookings_df, updates_df)
    assert_same_rows(result_df, expected)
    # input_file_name() is empty after a shuffle, so a non-empty name marks an unshuffled row.
    file_names = result_df.withColumn("file", F.input_file_name()).toPandas().file
    assert (file_names != "").mean() > 0.8
