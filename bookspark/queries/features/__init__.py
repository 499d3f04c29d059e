"""Queries for booking feature groups, the full feature table and exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.features import history
from bookspark.functions.bookings import estimated_revenue
from bookspark.operators.approximate_ranks import with_approximate_percentiles
from bookspark.operators.lookup import Lookup
from bookspark.sources.scratch import new_scratch_path, materialize
from bookspark.sources.tables import read_bookings, table_path


def cancel_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prior booking count and cancellation rate for each booking's four grouping keys."""
    features_df = history.with_history_features(
        _bookings(spark, folder), cancel_keys=history.CANCEL_KEYS
    )
    return features_df.select("booking_id", *history.cancel_history_columns())


def price_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each booking's price with prior prices for its hotel, city and customer group."""
    features_df = history.with_history_features(
        _bookings(spark, folder), price_keys=history.PRICE_KEYS
    )
    return features_df.select("booking_id", *history.price_history_columns())


def approx_percentile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each booking's approximate percentile rank and quintile by lead time and by revenue."""
    revenue = estimated_revenue().alias("estimated_revenue")
    bookings_df = _bookings(spark, folder).select("booking_id", "lead_time", revenue)
    percentile_columns = {
        "lead_time_pct": "lead_time",
        "revenue_pct": "estimated_revenue",
    }
    return with_approximate_percentiles(bookings_df, percentile_columns).selectExpr(
        "*",
        "int(ceil(5 * lead_time_pct)) AS lead_time_quintile",
        "int(ceil(5 * revenue_pct)) AS revenue_quintile",
    )


def _bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_bookings(spark, table_path(folder, "bookings"))
