"""Test features against hand-computed cases and check their invariants."""

import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from bookspark.features import history
from bookspark.modeling.split import SPLIT_COLUMN, TRAIN, with_split
from bookspark.queries.features import approx_percentile_scores
from bookspark.sources.tables import read_table
from tests.builders import make_booking, table
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.fixture
def bookings(spark, odd_folder):
    return read_table(spark, odd_folder, "bookings")


def compute_cancel_history(df, **options):
    features_df = history.with_history_features(df, history.CANCEL_KEYS, **options)
    return features_df.select("booking_id", *history.cancel_history_columns())


def test_history_is_ordered_by_arrival_then_status_date_then_id(spark):
    rows = [
        make_booking(1, reservation_status_date=None, adr=30.0),
        make_booking(3, is_canceled=0, adr=90.0),
        make_booking(2, is_canceled=1, adr=0.0),
        make_booking(4, is_canceled=1, adr=0.0, arrival_date=date(2024, 1, 1)),
        make_booking(5, country=None, city=None, adr=30.0),
    ]
    result_df = history.with_history_features(
        table(spark, "bookings", rows), ["country"], ["city"]
    )
    columns = history.cancel_history_columns(
        ["country"]
    ) + history.price_history_columns(["city"])
    assert result_df.orderBy("booking_id").select(columns).collect() == [
        (3, 2 / 3, 30.0, 1.0),
        (1, 1.0, 0.0, 1.0),
        (2, 1.0, 0.0, 1.0),
        (0, 0.0, 30.0, 0.0),
        (0, 0.0, 30.0, 1.0),
    ]


def test_constant_price_equals_its_historical_mean(spark):
    bookings_df = table(
        spark,
        "bookings",
        [make_booking(booking_id, adr=100.1) for booking_id in range(3000)],
    )
    result_df = history.with_history_features(bookings_df, price_keys=["hotel"])
    assert set(
        result_df.select(history.price_history_columns(["hotel"])).collect()
    ) == {(100.1, 1)}


def test_later_bookings_do_not_leak_into_earlier_history(bookings):
    early_df = bookings.where("arrival_date < '2023-03-01'")
    history_with_later_df = compute_cancel_history(bookings).join(
        early_df, "booking_id", "left_semi"
    )
    assert_same_rows(compute_cancel_history(early_df), history_with_later_df)


def test_held_out_labels_do_not_leak_into_train_only_history(bookings):
    split_df = with_split(bookings)
    is_train = F.col(SPLIT_COLUMN) == TRAIN
    masked_df = split_df.withColumn(
        "is_canceled", F.when(is_train, F.col("is_canceled")).otherwise(1)
    )
    assert_same_rows(
        compute_cancel_history(masked_df, known=is_train),
        compute_cancel_history(split_df, known=is_train),
    )


def test_all_seven_histories_share_one_shuffle(bookings, capsys):
    history.with_history_features(
        bookings, history.CANCEL_KEYS, history.PRICE_KEYS
    ).explain()
    plan = capsys.readouterr().out
    assert plan.partition("Union")[0].count("Exchange") == 1
    assert not re.search("Join|SinglePartition", plan)


def test_approx_percentile_scores_are_close_to_exact_ranks(spark, odd_folder):
    scores_pdf = approx_percentile_scores(spark, odd_folder).toPandas()
    for name, values in [
        ("lead_time", scores_pdf.lead_time),
        ("revenue", scores_pdf.estimated_revenue),
    ]:
        percentiles = scores_pdf[f"{name}_pct"]
        np.testing.assert_allclose(percentiles, values.rank(pct=True), atol=0.003)
        np.testing.assert_array_equal(
            scores_pdf[f"{name}_quintile"], np.ceil(5 * percentiles).clip(1)
        )


def test_agent_and_hotel_balance_rows_are_filtered_before_later_sorts(bookings):
    plan = get_physical_plan(
        history.with_history_features(bookings, history.CANCEL_KEYS)
    )
    plan_nodes = re.findall(
        r"- (Filter NOT \(_scope|Sort \[[a-z_]+)", plan.partition("Exchange")[0]
    )
    keys = ["agent", "hotel", "customer_group_key", "country"]
    assert plan_nodes[::-1] == [
        node for key in keys for node in (f"Sort [{key}", "Filter NOT (_scope")
    ]
