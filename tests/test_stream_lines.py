"""Test that streaming deduplication losslessly serializes each booking to a single string key."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bookspark.quality.cleaning import fill_missing_values
from bookspark.schema import EXPORT_COLUMNS, RAW_BOOKING_TYPES
from bookspark.sources.tables import stream_parquet
from bookspark.streaming.intake import deduplicate_bookings
from bookspark.streaming.job import StreamJob, deduplicate_stream
from bookspark.streaming.tables import AppendTable
from tests.builders import make_raw_row, table
from tests.comparing import assert_same_rows

# Synthetic values that could collide when concatenated into a string, including control characters.
NEAR_DUPLICATE_ROWS = [
    *(
        {"meal": text}
        for text in (None, "", " ", "null", "\x1e", "\x1f", "\0", '"a,\n\\', "é")
    ),
    *({"city": text} for text in (None, "", "testville", "Testville ")),
    {"meal": "a\x1fb", "country": "c"},
    {"meal": "a", "country": "b\x1fc", "adults": None},
    {"meal": "a", "country": "b\x1fc"},
    {"meal": "a", "country": None},
    {"meal": None, "country": "a"},
    *({"lead_time": days} for days in (None, 0, -(2**31))),
    *({"agent": agent} for agent in (None, 0, 2**63 - 1)),
    *({"adr": price} for price in (None, 0.0, -0.0, float("nan"), float("inf"))),
    dict.fromkeys(EXPORT_COLUMNS),
]


@pytest.fixture
def arriving(spark, tmp_path):
    df = table(
        spark,
        "raw_bookings",
        [
            make_raw_row(n, **overrides)
            for n, overrides in enumerate(NEAR_DUPLICATE_ROWS)
        ]
        * 2,
    )
    # Synthetic invalid UTF-8 values; the last pair would be valid UTF-8 if concatenated.
    for meal, country in [(b"\xff", b""), (b"\xfe", b""), (b"\xc3", b"\xa9")]:
        malformed_columns = {
            "meal": F.lit(meal).cast("string"),
            "country": F.lit(country).cast("string"),
        }
        df = df.union(
            table(spark, "raw_bookings", [make_raw_row(0)] * 2).withColumns(
                malformed_columns
            )
        )
    df.repartition(2).write.parquet(f"{tmp_path}/in")
    return stream_parquet(spark, f"{tmp_path}/in", RAW_BOOKING_TYPES, files_per_batch=1)


def test_deduplication_shuffles_serialized_rows_and_round_trips_values(
    spark, arriving, tmp_path, capsys
):
    job = deduplicate_bookings(arriving, str(tmp_path))
    query = job.start()
    query.awaitTermination()
    query.explain()
    (exchange,) = (
        plan_line
        for plan_line in capsys.readouterr().out.splitlines()
        if "Exchange" in plan_line
    )
    assert "_line" in exchange and "hotel" not in exchange

    expected_df = (
        fill_missing_values(spark.read.parquet(f"{tmp_path}/in"))
        .select(*EXPORT_COLUMNS)
        .distinct()
    )
    binary_columns = {name: F.col(name).cast("binary") for name in ("meal", "country")}
    assert_same_rows(
        job.result().withColumns(binary_columns),
        expected_df.withColumns(binary_columns),
    )


def test_restart_fails_on_incompatible_multi_column_state_schema(
    spark, arriving, tmp_path
):
    deduplicated_df = deduplicate_stream(
        fill_missing_values(arriving).select(*EXPORT_COLUMNS)
    )
    sink = AppendTable(f"{tmp_path}/bookings", deduplicated_df.schema)
    multi_column_job = StreamJob(
        deduplicated_df, sink.write, partial(sink.read, spark), str(tmp_path)
    )
    row_count = multi_column_job.catch_up().count()
    table(spark, "raw_bookings", [make_raw_row(99, meal="")]).write.parquet(
        f"{tmp_path}/in", mode="append"
    )
    with pytest.raises(StreamingQueryException, match="KEY_SCHEMA_NOT_COMPATIBLE"):
        deduplicate_bookings(arriving, str(tmp_path)).catch_up()
    assert sink.read(spark).count() == row_count
