"""Builders for test rows and tables. All data is synthetic, including the corrupted records."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bookspark.schema import (
    BOOKING_TYPES,
    CUSTOMER_GROUP_COLUMNS,
    DELIVERY_TYPES,
    EXPORT_COLUMNS,
    RAW_BOOKING_TYPES,
    UPDATE_TYPES,
)
from bookspark.warehouse.model import DIMENSIONS, FACT_ID_COLUMNS, FACT_MEASURES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
FEATURE_NOTE_TEXT_COLUMNS = (
    "feature_name",
    "feature_category",
    "source",
    "description",
    "leakage_or_limit_note",
)
TABLE_TYPES = {
    "bookings": BOOKING_TYPES,
    "raw_bookings": RAW_BOOKING_TYPES,
    "booking_files": DELIVERY_TYPES,
    "booking_updates": UPDATE_TYPES,
    "booking_facts": {
        name: BOOKING_TYPES.get(name, "bigint")
        for name in FACT_ID_COLUMNS + FACT_MEASURES
    },
    "feature_notes": {
        "note_id": "bigint",
        **dict.fromkeys(FEATURE_NOTE_TEXT_COLUMNS, "string"),
    },
} | {
    dimension.table: {
        dimension.id: "bigint",
        **{key: BOOKING_TYPES[key] for key in dimension.key},
    }
    for dimension in DIMENSIONS
}
BASE_TIMESTAMP = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)

DEFAULT_ROW = dict.fromkeys(EXPORT_COLUMNS, 0) | {
    "hotel": "City Hotel - Test",
    "lead_time": 10,
    "arrival_date_year": 2024,
    "arrival_date_month": "March",
    "arrival_date_week_number": 10,
    "arrival_date_day_of_month": 4,
    "stays_in_weekend_nights": 1,
    "stays_in_week_nights": 2,
    "adults": 2,
    "meal": "Breakfast",
    "country": "XAA",
    "market_segment": "Web",
    "distribution_channel": "Agency",
    "reserved_room_type": "STD",
    "assigned_room_type": "STD",
    "deposit_type": "No Deposit",
    "agent": 7,
    "customer_type": "Individual",
    "adr": 100.0,
    "reservation_status": "Departed",
    "reservation_status_date": "2024-03-07",
    "city": "Testville",
}


def make_raw_row(row_id: int, **overrides) -> dict:
    """Build a raw export row from default values and overrides."""
    return {"row_id": row_id, **DEFAULT_ROW, **overrides}


def make_booking(booking_id: int, **overrides) -> dict:
    """Build a booking store row from default values and overrides."""
    dates = {
        "reservation_status_date": date(2024, 3, 7),
        "arrival_date": date(2024, 3, 4),
    }
    return {"booking_id": booking_id, **DEFAULT_ROW, **dates, **overrides}


def update(
    update_id: int, booking_id: int | None, hour: int | None = 0, **overrides
) -> dict:
    """Build an update whose ``changed_at`` is ``hour`` hours after ``BASE_TIMESTAMP``."""
    changed_at = None if hour is None else BASE_TIMESTAMP + timedelta(hours=hour)
    ids = {"update_id": update_id, "booking_id": booking_id}
    return {**ids, "changed_at": changed_at, "received_at": BASE_TIMESTAMP, **overrides}


def make_delivery(file_id: int, content: str | None, hour: int = 0) -> dict:
    """Build a row for a file delivered ``hour`` hours after ``BASE_TIMESTAMP``."""
    metadata = {"file_id": file_id, "file_name": f"{file_id}.csv"}
    return {
        **metadata,
        "delivered_at": BASE_TIMESTAMP + timedelta(hours=hour),
        "content": content,
    }


def to_csv_text(
    rows: Sequence[Mapping], columns: Sequence[str] = EXPORT_COLUMNS, **dialect
) -> str:
    """Serialize rows to CSV text with a header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def to_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_TYPES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(to_arrow_table(name, rows))


def write_test_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write the tables to a folder as Parquet and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all standard tables with nulls, ties, unusual text and skew (a third of rows alike)."""
    rng = random.Random(7)
    bookings = [_make_edge_case_booking(rng, 5 * i - 40) for i in range(400)]
    bookings += [bookings[3] | {"booking_id": 2**40 + i} for i in range(200)]
    raw_rows = [_make_edge_case_raw_row(rng, i) for i in range(300)]
    raw_rows += [
        make_raw_row(1000 + i, agent=rng.choice([0, None])) for i in range(150)
    ]
    rng.shuffle(bookings)
    return {
        "bookings": bookings,
        "raw_bookings": raw_rows,
        "booking_files": _make_edge_case_files(raw_rows),
        "booking_updates": _make_edge_case_updates(rng),
        "booking_facts": [_make_edge_case_fact(rng) for _ in range(200)] * 2,
        "hotel_dim": _make_edge_case_dimension_rows(
            bookings, "hotel_id", ("hotel", "city")
        ),
        "customer_dim": _make_edge_case_dimension_rows(
            bookings, "customer_id", CUSTOMER_GROUP_COLUMNS
        ),
        "date_dim": _make_edge_case_dimension_rows(
            bookings, "date_id", ("arrival_date",)
        ),
        "feature_notes": [
            {
                "note_id": i,
                "feature_name": name,
                "feature_category": 'a,"b"\n' * (i % 2),
            }
            for i, name in enumerate(
                ["meal", "meal", "lead time", "agent", "été", "", " "]
            )
        ],
    }


def _make_edge_case_booking(rng: random.Random, booking_id: int) -> dict:
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    arrival = date(2022, 12, 29) + timedelta(
        days=rng.choice([0, 3, 4, 40, 41, 130, 250, 427])
    )
    hotels = [
        "City Hotel A",
        "city hotel A",
        " City Hotel A",
        'Resort Hotel "Ö", 岚',
        "I" * 2000,
    ]
    return make_booking(
        booking_id,
        hotel=rng.choice(hotels),
        city=rng.choice(["North", "South, Upper", "岚汀", None]),
        is_canceled=int(rng.random() < 0.4),
        lead_time=maybe_null(
            rng.choice([-3, 0, 7, 8, 30, 180, 181, rng.randrange(400)])
        ),
        arrival_date=arrival,
        arrival_date_month=arrival.strftime("%B"),
        reservation_status_date=rng.choice(
            [arrival, arrival - timedelta(days=9), None]
        ),
        stays_in_weekend_nights=rng.randrange(2),
        stays_in_week_nights=rng.randrange(4),
        adults=maybe_null(rng.choice([-1, 1, 2, 50])),
        babies=maybe_null(rng.randrange(2)),
        meal=rng.choice(
            ["Breakfast", "breakfast", "Breakfast ", "", "nan", "?!", None]
        ),
        country=rng.choice(["XAA", "XAA", "xaa", "XBB", None, f"Y{booking_id}"]),
        market_segment=rng.choice(["Web", "Desk/Phone", "Group"]),
        customer_type=rng.choice(["Individual", "Party"]),
        is_repeated_guest=rng.randrange(2),
        reserved_room_type=rng.choice(["STD", "std", None]),
        assigned_room_type=rng.choice(["STD"] * 12 + [None] * 12 + [f"R{booking_id}"]),
        deposit_type=rng.choice(
            ["No Deposit", "Non Refund", "non refund", "Refundable", None]
        ),
        agent=rng.choice([0, 0, 7, 2**35]),
        adr=rng.choice([0.0, 80.0, rng.randrange(4000) / 4]),
        total_of_special_requests=maybe_null(rng.choice([0, 1, 5, 12])),
    )


def _make_edge_case_raw_row(rng: random.Random, row_id: int) -> dict:
    row = _make_edge_case_booking(rng, row_id) | {
        "is_canceled": rng.choice([0, 0, 0, 1, 1, 1, 2]),
        "adr": rng.choice(
            [-5.0, 0.0, 9e9, *(rng.randrange(200, 600) / 4 for _ in range(9))]
        ),
        "stays_in_week_nights": rng.choice(
            [-4, 2**31 - 1, *range(4), *range(4), *range(4)]
        ),
        "arrival_date_year": rng.choice([2024] * 12 + [2023, 24, 20240]),
        "arrival_date_month": rng.choice(
            ["February", "JULY", "april"] * 4 + [" May", "Sep"]
        ),
        "arrival_date_day_of_month": rng.choice([1, 15, 28, 29] * 3 + [0, 31, 32]),
        "reservation_status_date": rng.choice(
            [
                "2024-02-29",
                "2023-02-29",
                "2024-2-3",
                " 2024-02-03",
                "2024-02-03T10:00",
                "pending",
            ]
        ),
    }
    values = {
        name: None if rng.random() < 0.02 else row[name] for name in EXPORT_COLUMNS
    }
    return {"row_id": row_id, **values}


def _make_edge_case_files(rows: Sequence[dict]) -> list[dict]:
    malformed_rows = [
        make_raw_row(0, adults=text)
        for text in ("2.0", "1.5", "two", " 2", "9" * 10, "N/A")
    ]
    rows_with_ids = [
        make_raw_row(0, ID=i, Order_ID=["", "NULL", "a"][i % 3]) for i in range(6)
    ]
    contents = [
        to_csv_text(rows),
        "\N{BYTE ORDER MARK}"
        + to_csv_text(rows[:5], EXPORT_COLUMNS[::-1], quoting=csv.QUOTE_ALL),
        "\n\n"
        + to_csv_text(malformed_rows, lineterminator="\n\n")
        + "too,few\n"
        + to_csv_text(rows[:1]),
        to_csv_text(rows_with_ids, [*EXPORT_COLUMNS[:-1], "ID", "Order_ID", "paid"])
        + "short\n",
        to_csv_text(rows[:3], EXPORT_COLUMNS[1:]),
        to_csv_text(rows[:3], delimiter=";"),
        to_csv_text([], [*EXPORT_COLUMNS, "booking_id"]),
        "",
        None,
    ]
    return [make_delivery(i, text, hour=5 * i) for i, text in enumerate(contents * 2)]


def _make_edge_case_updates(rng: random.Random) -> list[dict]:
    updates = [
        update(
            i,
            rng.choice([10, 10, 10, 5 * rng.randrange(30), 11, None]),
            rng.choice([None, 0, 0, 11, 12, 40]),
            is_canceled=rng.choice([0, 1, None]),
            reservation_status=rng.choice(["Canceled", "Reinstated", None]),
            adr=rng.choice([None, float(i)]),
        )
        for i in range(150)
    ]
    return updates + updates[::3] + updates[:1] * 100


def _make_edge_case_fact(rng: random.Random) -> dict:
    foreign_keys = {
        dimension.id: rng.choice([*range(1, 8)] * 2 + [99, None])
        for dimension in DIMENSIONS
    }
    label = {"is_canceled": rng.choice([0, 1, None])}
    return _make_edge_case_booking(rng, rng.randrange(100)) | foreign_keys | label


def _make_edge_case_dimension_rows(
    bookings: Sequence[dict], id_column: str, key_columns: Sequence[str]
) -> list[dict]:
    natural_keys = [{name: row[name] for name in key_columns} for row in bookings[:5]]
    return [
        {id_column: i, **row}
        for i, row in enumerate([*natural_keys, natural_keys[0], {}], start=1)
    ]
