"""Queries that split, encode and scale the bookings, and evaluate feature importance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.features.history import (
    CANCEL_KEYS,
    cancel_history_columns,
    with_history_features,
)
from bookspark.functions.bookings import customer_group_key
from bookspark.modeling import preprocessing, split
from bookspark.modeling.encoders import Scaler, TargetEncoder, with_active_indicators
from bookspark.modeling.preprocessing import PLAIN_INPUTS
from bookspark.modeling.split import SPLIT_COLUMN, TRAIN, filter_train_rows
from bookspark.plans import end_to_end, scoring
from bookspark.quality.cleaning import clean
from bookspark.schema import LABEL_COLUMN
from bookspark.sources.files import require_input
from bookspark.sources.scratch import new_scratch_path, materialize
from bookspark.sources.tables import read_bookings, read_table, table_path


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each booking's label and its train, validation or test assignment."""
    return _read_bookings_with_split(spark, folder).select(
        "booking_id", LABEL_COLUMN, SPLIT_COLUMN
    )


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, share and cancellation rate of each split."""
    return split.split_balance(_read_bookings_with_split(spark, folder))


def training_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of at most 30,000 training rows."""
    train_df = filter_train_rows(_read_bookings_with_split(spark, folder)).select(
        "booking_id", LABEL_COLUMN, "lead_time", "adr"
    )
    return split.deterministic_sample(train_df)


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each categorical feature's cardinality in the training set and its encoding method."""
    return preprocessing.category_cardinality(
        filter_train_rows(_read_bookings_with_split(spark, folder)), PLAIN_INPUTS
    )


def missing_numeric_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values of each numeric feature per split."""
    return split.count_nulls_by_split(
        _read_bookings_with_split(spark, folder), PLAIN_INPUTS.numeric
    )


def target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode country, agent, hotel and customer group using smoothed training set rates."""
    bookings_df = _read_bookings_with_split(spark, folder)
    encoder = TargetEncoder.fit(
        filter_train_rows(bookings_df), PLAIN_INPUTS.target_encoded
    )
    encoded_columns = [f"{name}_target_encoded" for name in encoder.names]
    return encoder.encode(bookings_df).select(
        "booking_id", SPLIT_COLUMN, *encoded_columns
    )


def target_encoding_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fitted target encoding of each category, with its training set counts."""
    encoder = TargetEncoder.fit(
        filter_train_rows(_read_bookings_with_split(spark, folder)),
        PLAIN_INPUTS.target_encoded,
    )
    column_names = [
        "feature_name",
        "value",
        "train_count",
        "cancellation_count",
        "encoded_value",
    ]
    return encoder.mapping.toDF(*column_names)


def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each booking's active one-hot features, using categories seen in the training set."""
    bookings_df = _read_bookings_with_split(spark, folder)
    encoded_df = with_active_indicators(
        bookings_df, filter_train_rows(bookings_df), PLAIN_INPUTS.one_hot
    )
    return encoded_df.select(
        "booking_id", SPLIT_COLUMN, "active_features", "feature_count"
    )


def standard_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise each booking's numeric features using training set statistics."""
    bookings_df = _read_bookings_with_split(spark, folder)
    scaled_columns = Scaler.fit(
        filter_train_rows(bookings_df), PLAIN_INPUTS.numeric
    ).scaled()
    return bookings_df.withColumns(scaled_columns).select(
        "booking_id", SPLIT_COLUMN, *scaled_columns
    )


def train_only_cancel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cancellation history features using only training rows as history, to avoid leakage."""
    features_df = with_history_features(
        _read_bookings_with_split(spark, folder),
        CANCEL_KEYS,
        known=F.col(SPLIT_COLUMN) == TRAIN,
    )
    return features_df.select("booking_id", SPLIT_COLUMN, *cancel_history_columns())


def forest_cancel_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each complete booking's cancellation probability with a random forest on base features."""
    bookings_df = _bookings(spark, folder)
    return scoring.evaluate_model(bookings_df, new_scratch_path(spark, "scores"))


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the base features by random forest feature importance."""
    return scoring.CancellationModel.fit(
        _read_bookings_with_split(spark, folder)
    ).importance(spark)


def score_new_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the random forest, then score the cleaned raw export with the saved model."""
    model_path = new_scratch_path(spark, "model")
    scoring.train_model(_bookings(spark, folder), model_path)
    cleaned_df = materialize(clean(read_table(spark, folder, "raw_bookings")))
    return scoring.score_export(
        cleaned_df, model_path, new_scratch_path(spark, "scores")
    )


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline from raw export to modelling data and return each output's row count."""
    export_path = table_path(folder, "raw_bookings")
    output_path = new_scratch_path(spark, "stages")
    return end_to_end.run_all_stages(spark, export_path, output_path)


def _bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_bookings(spark, table_path(folder, "bookings"))


def _read_bookings_with_split(spark: SparkSession, folder: str) -> DataFrame:
    bookings_df = _bookings(spark, folder)
    return split.with_split(bookings_df).withColumn(
        "customer_group_key", customer_group_key()
    )
