"""Tests for the stratified split, categorical encoders and modelling dataset."""

import hashlib
import re
from itertools import product

import pytest

from bookspark.errors import IntegrityError
from bookspark.functions.bookings import customer_group_key
from bookspark.modeling import encoders, split
from bookspark.modeling.preprocessing import PLAIN_INPUTS, InputRoles, Preprocessor
from bookspark.modeling.split import SPLIT_COLUMN, SPLITS
from bookspark.sources.tables import read_table
from tests.builders import make_booking, table
from tests.comparing import assert_same_rows, run_statement


@pytest.fixture
def bookings(spark, odd_folder):
    df = read_table(spark, odd_folder, "bookings")
    return df.withColumn("customer_group_key", customer_group_key())


@pytest.mark.parametrize(
    ("size", "quotas"),
    [(1, (0, 0, 1)), (2, (1, 0, 1)), (9, (6, 2, 1)), (30, (21, 6, 3))],
)
def test_split_sizes_are_exact(spark, size, quotas):
    df = spark.range(size).selectExpr("id AS booking_id", "1 AS is_canceled")
    counts = dict(split.with_split(df).groupBy(SPLIT_COLUMN).count().collect())
    assert tuple(counts.get(name, 0) for name in SPLITS) == quotas


def test_split_is_exact_when_hash_prefixes_collide(bookings, odd_folder, monkeypatch):
    monkeypatch.setattr(split, "PREFIX_DIGITS", 1)
    actual_df = split.with_split(bookings.repartition(5)).select(
        "booking_id", "is_canceled", SPLIT_COLUMN
    )
    assert_same_rows(actual_df, run_statement("stratified_split", odd_folder))


def test_split_rejects_non_binary_labels(spark):
    with pytest.raises(IntegrityError, match="not 0 or 1 in 1 bookings"):
        split.with_split(
            table(
                spark, "bookings", [make_booking(1), make_booking(2, is_canceled=None)]
            )
        )


@pytest.mark.parametrize("size", [1, 40, 499, 500, 501])
def test_sample_selects_rows_with_smallest_hashes(spark, size):
    sample_df = split.deterministic_sample(spark.range(500).toDF("booking_id"), size)
    ids_by_hash = sorted(
        range(500), key=lambda n: hashlib.md5(b"sample:42:%d" % n).hexdigest()
    )
    assert [row.booking_id for row in sample_df.collect()] == ids_by_hash[:size]


def test_transform_uses_parameters_fitted_on_training_data(spark):
    roles = InputRoles(
        numeric=["adr", "adults"], target_encoded=["country"], one_hot=["meal"]
    )
    train_rows = [
        make_booking(1, is_canceled=1, adr=10.0, country=None, meal="Half Board"),
        make_booking(2, is_canceled=0, adr=30.0, country="XAA", meal="half board"),
    ]
    unseen_rows = [
        make_booking(3, adr=40.0, country=None, meal="Half/Board!"),
        make_booking(4, adr=20.0, country="NEW", meal="Supper"),
    ]
    preprocessor = Preprocessor.fit(table(spark, "bookings", train_rows), roles)
    transformed_df = preprocessor.transform(
        table(spark, "bookings", unseen_rows), ["booking_id"]
    )

    assert [
        feature.name for feature in preprocessor.features if not feature.varies
    ] == ["adults_scaled"]
    assert transformed_df.columns[1:] == [
        "adr_scaled",
        "country_target_encoded",
        "meal_Half_Board",
        "meal_half_board__2",
    ]
    assert sorted(transformed_df.collect()) == [
        (3, 2.0, 11 / 21, 1, 0),
        (4, 0.0, 0.5, 0, 0),
    ]


def test_categories_with_same_sanitized_name_share_one_indicator(spark):
    meal_expr = (
        "concat('BB', translate(string(id), '0123456789', ' !#$%&*+-/')) AS meal"
    )
    df = spark.range(25_000).selectExpr(
        "id AS booking_id", "0 AS is_canceled", meal_expr
    )
    df = df.union(spark.range(1).selectExpr("-1", "0", "'HB'"))
    preprocessor = Preprocessor.fit(df, InputRoles([], [], ["meal"]))
    encoded_df = encoders.with_active_indicators(df, df, ["meal"])

    assert preprocessor.one_hot.indicators == {"meal": ["meal_BB", "meal_HB"]}
    assert (
        preprocessor.transform(df, ["booking_id"]).groupBy().sum("meal_BB").first()[0]
        == 25_000
    )
    counts_df = encoded_df.groupBy("active_features", "feature_count").count()
    assert sorted(counts_df.collect()) == [("meal_BB", 2, 25_000), ("meal_HB", 2, 1)]


@pytest.mark.parametrize("source", ["meal", "meal plan", "_meal"])
def test_one_hot_sets_indicator_matching_sanitized_name(spark, source):
    values = [
        None,
        "nan",
        *("".join(s) for n in range(5) for s in product("a_ /é", repeat=n)),
    ]
    rows = [(booking_id, 0, value) for booking_id, value in enumerate(values)]
    df = spark.createDataFrame(
        rows, f"booking_id long, is_canceled int, `{source}` string"
    )
    preprocessor = Preprocessor.fit(
        df.filter("booking_id % 7 = 0"), InputRoles([], [], [source])
    )

    for booking_id, *indicators in preprocessor.transform(df, ["booking_id"]).collect():
        raw_name = (
            f"{source}_{'nan' if values[booking_id] is None else values[booking_id]}"
        )
        sanitized_name = re.sub("[^a-z_]+", "_", raw_name).strip("_")
        assert indicators == [
            int(feature.name == sanitized_name) for feature in preprocessor.kept
        ]


def test_preprocessor_save_load_round_trip(spark, bookings, tmp_path):
    preprocessor = Preprocessor.fit(bookings.filter("booking_id < 900"), PLAIN_INPUTS)
    preprocessor.save(str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    assert_same_rows(
        *(model.transform(bookings, ["booking_id"]) for model in (loaded, preprocessor))
    )
