"""Test that history features use a single shuffle when safe and match the two-shuffle plan."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from bookspark.features.history import CANCEL_KEYS, PRICE_KEYS, with_history_features
from bookspark.operators import running_totals
from bookspark.operators.running_totals import RunningTotal, with_running_totals
from bookspark.queries import modeling
from tests.builders import make_booking, table, write_test_tables
from tests.comparing import assert_same_rows, get_physical_plan, run_statement

# Synthetic bookings with low-cardinality keys. A third share the same hotel and agent, and some
# have a null country.
BOOKINGS = [
    make_booking(
        n,
        hotel=f"City Hotel {n % 20 if n % 3 else 0}",
        agent=n % 25 if n % 3 else 0,
        country=f"C{n % 10}" if n % 10 else None,
        is_canceled=int(n % 7 < 3),
        arrival_date=date(2024, 1, 1) + timedelta(n % 50),
    )
    for n in range(600)
]


def count_full_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange shufflepartitionidpassthrough")


def test_train_only_history_shuffles_bookings_once(spark, tmp_path):
    folder = write_test_tables(tmp_path, {"bookings": BOOKINGS})
    actual_df = modeling.train_only_cancel_history(spark, folder)
    assert count_full_shuffles(actual_df) == 1
    assert_same_rows(actual_df, run_statement("train_only_cancel_history", folder))


def test_shuffle_strategies_match_with_null_keys_and_duplicate_ids(spark, monkeypatch):
    edge_cases = [
        make_booking(700, hotel=None, agent=None),
        make_booking(701, hotel=""),
        {"booking_id": 702},
    ]
    bookings_df = table(
        spark, "bookings", [*BOOKINGS, *BOOKINGS[:40], *edge_cases, *edge_cases]
    ).coalesce(1)
    one_shuffle_df = with_history_features(bookings_df, CANCEL_KEYS, PRICE_KEYS)
    monkeypatch.setattr(running_totals, "_sums_are_few", lambda *_: False)
    two_shuffle_df = with_history_features(bookings_df, CANCEL_KEYS, PRICE_KEYS)
    assert (
        count_full_shuffles(one_shuffle_df),
        count_full_shuffles(two_shuffle_df),
    ) == (1, 2)
    assert_same_rows(one_shuffle_df, two_shuffle_df)


@pytest.mark.parametrize(
    ("hotels", "scan_tasks", "place", "shuffles"),
    [
        pytest.param(101, 20, "id", 1, id="few sums"),
        pytest.param(20_000, 20, "id", 2, id="a hotel for each row"),
        pytest.param(101, 1, "id", 2, id="one large scan task"),
        pytest.param(101, 8, "id", 1, id="stored in order"),
        pytest.param(101, 8, "xxhash64(id)", 2, id="stored in no order"),
    ],
)
def test_map_side_aggregation_is_used_only_when_task_size_stays_bounded(
    spark, monkeypatch, hotels, scan_tasks, place, shuffles
):
    monkeypatch.setattr(running_totals, "MAX_SLICE_ROWS", 1000)
    df = spark.range(0, 20_000, 1, scan_tasks).selectExpr(
        "id", f"id % {hotels} hotel", "1 one"
    )
    actual_df = with_running_totals(
        df, [F.expr(place)], [RunningTotal("earlier", "one", ("hotel",))]
    )
    assert count_full_shuffles(actual_df) == shuffles
