"""Test that the outputs of a job share scans of the input table."""

import pytest
from bookspark.plans import star_schema, summary_tables
from bookspark.sources.scratch import materialize
from bookspark.sources.tables import read_table
from tests.builders import make_booking, table

# Synthetic bookings with null keys, an empty string, a duplicate ID and a row with only an ID.
EDGE_CASE_BOOKINGS = [
    make_booking(1, hotel=None, city=None),
    make_booking(2, city=None, adr=None, is_canceled=1),
    make_booking(3, hotel="", customer_type=None),
    make_booking(4, arrival_date=None, lead_time=None),
    make_booking(5, market_segment="Phone"),
    make_booking(5, market_segment="Phone", adr=60.0),
    {"booking_id": 6},
]


class ScanCountingTable:
    """DataFrame wrapper that counts scans using an accumulator."""

    def __init__(self, df):
        rows_read = df.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        self._seen, self._size = rows_read, df.count()
        self.rows = df.mapInArrow(count_rows, df.schema)

    @property
    def scans(self) -> float:
        return self._seen.value / self._size


def test_four_summaries_share_a_scan(spark, odd_folder, tmp_path, monkeypatch):
    bookings = ScanCountingTable(read_table(spark, odd_folder, "bookings"))
    monkeypatch.setattr(summary_tables, "read_bookings", lambda *_: bookings.rows)
    summary_tables.build_intermediate_tables(spark, odd_folder, str(tmp_path))
    # The other three scans compute the integer ranges and write the two row-level tables.
    assert bookings.scans == 4


def test_three_dimensions_share_a_scan(spark, odd_folder, tmp_path):
    bookings = ScanCountingTable(read_table(spark, odd_folder, "bookings"))
    star_schema._write_dimensions(bookings.rows, None, str(tmp_path))
    assert bookings.scans == 1
