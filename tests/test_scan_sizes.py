"""A task that has to buffer the bookings it reads gets few of them, however small their files."""

import pyarrow.parquet as pq
import pytest

from bookspark.operators import running_totals, shuffles
from bookspark.queries import features
from bookspark.sources.tables import read_table, table_path
from tests.builders import make_booking, write_test_tables
from tests.comparing import assert_same_rows, run_statement

ROW_COUNT = 1200
ROWS_PER_TASK = 100
ROWS_PER_FILE = 40
MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@pytest.fixture(autouse=True)
def one_scan_task_for_many_slices(spark, monkeypatch, setting):
    monkeypatch.setattr(running_totals, "MAX_SLICE_ROWS", ROWS_PER_TASK)
    monkeypatch.setattr(shuffles, "MAX_ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(shuffles, "UNBUFFERED_TASKS", 4)
    setting("spark.sql.files.openCostInBytes", "1")
    spark.conf.set(MIN_PARTITIONS_SETTING, "1")
    yield
    spark.conf.unset(MIN_PARTITIONS_SETTING)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up bookings in many part files; a third share their hotel and agent."""
    rows = [
        make_booking(
            n,
            hotel=f"City Hotel {n % 200 if n % 3 else 0}",
            agent=n % 350 if n % 3 else 0,
            country=f"C{n % 10}" if n % 10 else None,
            is_canceled=int(n % 7 < 3),
            lead_time=n % 90,
            adr=50.0 + n % 83,
        )
        for n in range(ROW_COUNT)
    ]
    whole = write_test_tables(tmp_path_factory.mktemp("whole"), {"bookings": rows})
    bookings = pq.read_table(table_path(whole, "bookings"))
    parts = str(tmp_path_factory.mktemp("parts"))
    for start in range(0, ROW_COUNT, ROWS_PER_FILE):
        pq.write_to_dataset(
            bookings.slice(start, ROWS_PER_FILE), table_path(parts, "bookings")
        )
    return parts


def assert_correct_with_small_scan_tasks(query, spark, folder, monkeypatch) -> None:
    in_small_tasks, in_large_tasks = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    limit = 2 * ROWS_PER_TASK

    def counted(batches):
        batches = list(batches)
        size = sum(batch.num_rows for batch in batches)
        (in_small_tasks if size < limit else in_large_tasks).add(size)
        yield from batches

    bookings = read_table(spark, folder, "bookings")
    watched = bookings.mapInArrow(counted, bookings.schema)
    monkeypatch.setattr(features, "_bookings", lambda *_: watched)
    found = query(spark, folder)
    # The passes so far have only counted and sampled, which buffers nothing.
    in_small_tasks.value = in_large_tasks.value = 0
    assert_same_rows(found, run_statement(query.__name__, folder))
    assert in_large_tasks.value == 0 and in_small_tasks.value >= ROW_COUNT


def test_scans_are_split_only_for_buffered_shuffles_and_never_less_than_before(spark):
    def scan_tasks(row_count: int, fed_tasks: int) -> int:
        shuffles.configure_scan_partitions(spark, row_count, fed_tasks)
        return int(spark.conf.get(MIN_PARTITIONS_SETTING))

    assert scan_tasks(ROW_COUNT, 4) == 1
    assert scan_tasks(ROW_COUNT, 5) == 12
    assert scan_tasks(10 * ROW_COUNT, 50) == 120
    assert scan_tasks(ROW_COUNT, 5) == 120


def test_cancel_histories_read_their_bookings_in_small_tasks(
    spark, folder, monkeypatch
):
    assert_correct_with_small_scan_tasks(
        features.cancel_history_features, spark, folder, monkeypatch
    )


def test_price_histories_read_their_bookings_in_small_tasks(spark, folder, monkeypatch):
    assert_correct_with_small_scan_tasks(
        features.price_history_features, spark, folder, monkeypatch
    )
