"""Tests for query results against hand-computed rows, and for their sort order."""

from datetime import date

import pytest

from bookspark.plans.star_schema import export_reports
from bookspark.queries.catalogue import get_named_queries
from bookspark.schema import CUSTOMER_GROUP_COLUMNS
from tests.builders import make_booking, write_test_tables

FACT_COLUMNS = (
    "hotel_id customer_id date_id is_canceled adr lead_time stays_in_week_nights meal "
    "reserved_room_type deposit_type country total_of_special_requests"
).split()
FACT_ROWS = [
    (1, 1, 1, 1, 100.0, 7, 2, "HB", "B", "Refundable", "XAA", 0),
    (3, 1, 2, 0, 50.0, 8, 2, "HB", "B", "Refundable", "XBB", 1),
    (1, 1, 2, 1, 60.0, 200, 2, "BB", "A", "Non Refund", "XBB", 2),
    (2, 2, 3, None, 90.5, None, 6, "HB", "B", "Refundable", None, 3),
    (99, 1, 1, 0, 20.0, 1),
    (1, None, None, 1, 500.0, 1),
]
HOTEL_ROWS = [
    ("Resort Hotel A", "North"),
    ("City Hotel B", "South"),
    ("Resort Hotel A", "South"),
]
CUSTOMER_ROWS = [("Individual", "Web", "Trade", 0), ("Party", "Group", "Direct", 1)]
DATE_ROWS = [(date(2023, 12, 31),), (date(2024, 1, 15),), (date(2024, 4, 1),)]

EXPECTED_REPORTS = {
    "booking_overview": [(4, 2, 0.6667, 75.13, 71.67, 4.0)],
    "cancel_rate_by_hotel": [
        ("Resort Hotel A", 3, 2, 0.6667, 70.0),
        ("City Hotel B", 1, None, None, 90.5),
    ],
    "market_segment_share": [
        ("Web", 3, 0.75, 2, 0.6667, 70.0),
        ("Group", 1, 0.25, None, None, 90.5),
    ],
    "distribution_channel_share": [
        ("Trade", 3, 0.75, 2, 0.6667, 70.0),
        ("Direct", 1, 0.25, None, None, 90.5),
    ],
    "room_type_distribution": [
        ("B", 3, 0.75, 1, 0.5, 80.17),
        ("A", 1, 0.25, 1, 1.0, 60.0),
    ],
    "meal_distribution": [
        ("HB", 3, 0.75, 1, 0.5, 80.17),
        ("BB", 1, 0.25, 1, 1.0, 60.0),
    ],
    "deposit_type_cancel_rate": [
        ("Refundable", 3, 1, 0.5, 80.17),
        ("Non Refund", 1, 1, 1.0, 60.0),
    ],
    "country_booking_behavior_top20": [
        ("XBB", 2, 1, 0.5, 55.0, 104.0),
        ("XAA", 1, 1, 1.0, 100.0, 7.0),
    ],
    "lead_time_cancel_rate": [
        ("0-7", 1, 1, 1.0, 100.0),
        ("8-30", 1, 0, 0.0, 50.0),
        ("181+", 2, 1, 1.0, 75.25),
    ],
    "repeated_guest_behavior": [
        ("repeated_guest", 1, None, None, 90.5, 3.0),
        ("new_guest", 3, 2, 0.6667, 70.0, 1.0),
    ],
    "monthly_booking_trend": [
        ("2023-12", 1, 1, 1.0, 100.0, 7.0),
        ("2024-01", 2, 1, 0.5, 55.0, 104.0),
        ("2024-04", 1, None, None, 90.5, None),
    ],
    "quarterly_booking_trend": [
        (2023, 4, 1, 1, 1.0, 100.0),
        (2024, 1, 2, 1, 0.5, 55.0),
        (2024, 2, 1, None, None, 90.5),
    ],
    "cancellation_rate_time_trend": [
        (2023, 12, 2, 1, 0.5, 60.0, 4.0),
        (2024, 1, 2, 1, 0.5, 55.0, 104.0),
        (2024, 4, 1, None, None, 90.5, None),
    ],
}


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    def make_records(id_column, columns, rows):
        return [
            {id_column: n, **dict(zip(columns, row))}
            for n, row in enumerate(rows, start=1)
        ]

    facts = [
        make_booking(**row)
        for row in make_records("booking_id", FACT_COLUMNS, FACT_ROWS)
    ]
    tables = {
        "booking_facts": facts,
        "hotel_dim": make_records("hotel_id", ["hotel", "city"], HOTEL_ROWS),
        "customer_dim": make_records(
            "customer_id", CUSTOMER_GROUP_COLUMNS, CUSTOMER_ROWS
        ),
        "date_dim": make_records("date_id", ["arrival_date"], DATE_ROWS),
    }
    return write_test_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture
def on_bookings(spark, tmp_path):
    """Return a helper that runs a query on bookings with IDs from 1 and sorts the result."""

    def run_query(name, *overrides):
        rows = [
            make_booking(n, **fields) for n, fields in enumerate(overrides, start=1)
        ]
        data_dir = write_test_tables(tmp_path, {"bookings": rows})
        return sorted(get_named_queries()[name](spark, data_dir).collect())

    return run_query


def test_orphan_facts(spark, warehouse):
    assert sorted(get_named_queries()["orphan_facts"](spark, warehouse).collect()) == [
        (5, 99, 1, 1, True, False, False),
        (6, 1, None, None, False, True, True),
    ]


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("category_cardinality", "n_unique", True),
    ],
)
def test_query_results_are_sorted(spark, odd_folder, name, column, descending):
    values = [
        row[column] for row in get_named_queries()[name](spark, odd_folder).collect()
    ]
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)
